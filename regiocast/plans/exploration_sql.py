"""DuckDB SQL equivalents of the exploratory analysis jobs on the regional panel."""

from regiocast.plans.exploration import CATEGORY_COLUMNS
from regiocast.plans.sql_parts import (
    KEY_FIGURE_ROWS,
    nan_to_null,
    union_per_column,
    strip_whitespace,
)
from regiocast.sources.tables import SCHEMAS
from regiocast.vocabulary import MEASURES

_LABELS = f"SELECT clientenrelatief AS x FROM {KEY_FIGURE_ROWS} WHERE x IS NOT NULL"
_CELLS = f"UNPIVOT (SELECT id, {', '.join(MEASURES)} FROM {KEY_FIGURE_ROWS}) ON * EXCLUDE (id)"
_MISSING_COUNTS = f"""
    SELECT '{{c}}' AS column_name, count(*) - count({{c}}) AS num_missing,
           num_missing / count(*) AS perc_missing
    FROM {KEY_FIGURE_ROWS}"""

SORTED_PANEL = f"""
SELECT codering, jaar, clientenrelatief, row_number() OVER (ORDER BY codering, jaar) AS key_place,
       row_number() OVER (ORDER BY clientenrelatief DESC NULLS LAST, codering, jaar) AS rate_place
FROM {KEY_FIGURE_ROWS}"""

PREVIEW = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, row_number() OVER (ORDER BY {order_by})::INT AS place,
           codering, jaar, gemeentenaam, aantalinwoners, clientenrelatief
    FROM {KEY_FIGURE_ROWS} QUALIFY place <= 5"""
    for kind, order_by in (
        ("head", "codering, jaar"),
        ("sample", f"md5('7|' || {strip_whitespace('codering')} || '|' || jaar)"),
    )
)

MISSING_PROFILE = f"""
SELECT *, row_number() OVER (ORDER BY num_missing DESC, column_name)::INT AS place
FROM ({union_per_column(SCHEMAS["key_figures"], _MISSING_COUNTS)}) WHERE num_missing > 0"""

PANEL_SUMMARY = f"""
WITH gaps AS ({union_per_column(MEASURES, _MISSING_COUNTS)})
SELECT count(*) AS n_rows, {len(SCHEMAS["key_figures"])} AS n_columns,
       count(DISTINCT codering) AS n_regions,
       array_to_string(list_sort(list(DISTINCT jaar)), ',') AS periods, max(jaar) AS max_jaar,
       (SELECT count(*)::INT FROM gaps WHERE perc_missing > 0.25) AS n_sparse_columns,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
        FROM gaps WHERE perc_missing = 1) AS empty_columns,
       count(*) - count(clienten) AS missing_clienten,
       count(*) - count(clientenrelatief) AS missing_clientenrelatief,
       max(clientenrelatief) AS max_label
FROM {KEY_FIGURE_ROWS}"""

PANEL_COVERAGE = """
SELECT n_years, count(*) AS n_regions
FROM (SELECT count(*) AS n_years FROM key_figures GROUP BY codering) GROUP BY n_years"""

DISTINCT_CATEGORIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category,
           replace(lower({column}), ' ', '_') AS slug, count(*) AS n_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in CATEGORY_COLUMNS.items()
    for column in columns
)

LABEL_HISTOGRAM = f"""
WITH rates AS ({_LABELS}),
bins AS (
    SELECT unnest(range(10)) AS bin_no, low, high FROM (
        SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high
        FROM rates HAVING count(*) > 0))
SELECT 'ten' AS binning, bin_no, low + bin_no * (high - low) / 10 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 10 AS upper_edge,
       (SELECT count(*) FROM rates WHERE least(floor(10 * (x - low) / (high - low)), 9) = bin_no)
           AS n_values
FROM bins
UNION ALL
SELECT 'half', bin_no, bin_no / 2, bin_no / 2 + 0.5, count(*)
FROM (SELECT floor(2 * x)::BIGINT AS bin_no FROM rates) GROUP BY bin_no"""

LABEL_DENSITY = f"""
WITH terms AS (
    SELECT x, unnest(range(500))::INT AS point_no, min(x) OVER () AS low, max(x) OVER () AS high,
           avg(x) OVER () AS centre, stddev_pop(x) OVER () AS spread,
           stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS width
    FROM ({_LABELS})),
curves AS (
    SELECT point_no, any_value(at_x) AS grid_value,
           avg(exp(-0.5 * pow((at_x - x) / width, 2)) / (width * sqrt(2 * pi()))) AS smooth,
           avg(exp(-0.5 * pow((at_x - centre) / spread, 2)) / (spread * sqrt(2 * pi()))) AS fitted
    FROM (SELECT *, low + point_no * (high - low) / 500 AS at_x FROM terms WHERE low < high)
    GROUP BY point_no)
SELECT point_no, grid_value, if(smooth < 1e-12, 0, smooth) AS kernel_density,
       if(fitted < 1e-12, 0, fitted) AS normal_density
FROM curves"""

LABEL_SCATTER_BINS = f"""
SELECT name AS column_name, jaar,
       if(low = high, 0, least(floor(20 * (value - low) / (high - low)), 19))::BIGINT AS bin_no,
       count(*) AS n_rows, avg(value) AS mean_value, avg(clientenrelatief) AS mean_label,
       stddev_pop(clientenrelatief) AS label_deviation
FROM (
    SELECT *, min(value) OVER (PARTITION BY name) AS low,
           max(value) OVER (PARTITION BY name) AS high
    FROM ({_CELLS}) JOIN {KEY_FIGURE_ROWS} USING (id)
    WHERE clientenrelatief IS NOT NULL AND name NOT IN ('clienten', 'clientenrelatief'))
GROUP BY 1, 2, 3"""

TARGET_CORRELATION = f"""
SELECT name AS column_name, {nan_to_null("corr(value, clientenrelatief)")} AS r,
       count(clientenrelatief) AS n_pairs, row_number() OVER (ORDER BY r, name)::INT AS place
FROM ({_CELLS}) JOIN {KEY_FIGURE_ROWS} USING (id) GROUP BY name HAVING abs(r) > 0.4"""

CORRELATION_MATRIX = f"""
WITH cells AS (FROM ({_CELLS}) WHERE name IN (SELECT column_name FROM ({TARGET_CORRELATION})))
SELECT a.name AS column_a, b.name AS column_b, {nan_to_null("corr(a.value, b.value)")} AS r,
       count(*) AS n_pairs
FROM cells a JOIN cells b USING (id) GROUP BY 1, 2"""

MEAN_AGE = f"""
SELECT codering, jaar,
       7.5 * k0tot15jaar + 20 * k15tot25jaar + 35 * k25tot45jaar + 55 * k45tot65jaar
           + 75 * k65jaarofouder AS age_sum,
       age_sum / nullif(aantalinwoners, 0) AS mean_age
FROM {KEY_FIGURE_ROWS}"""
