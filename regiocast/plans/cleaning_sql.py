"""DuckDB SQL equivalents of the regional panel cleaning jobs."""

from regiocast.plans.cleaning import CATEGORICAL_COLUMNS
from regiocast.plans.sql_parts import (
    KEY_FIGURE_ROWS,
    each,
    union_per_column,
    strip_whitespace,
)
from regiocast.sources.tables import SCHEMAS
from regiocast.vocabulary import COUNTS, COUNTS_BY_BASE, KEY_FIGURES, MEASURES

_COLUMN_TYPES = SCHEMAS["key_figures"]


def _select_with_keys(projection: str) -> str:
    return f"SELECT codering, jaar, {projection} FROM {KEY_FIGURE_ROWS}"


NUMERIC_TEXT_AUDIT = union_per_column(
    (name for name, dtype in _COLUMN_TYPES.items() if dtype == "string"),
    rf"""
    SELECT '{{c}}' AS column_name, count(*) - count(cell) AS n_null,
           count(*) FILTER (is_number) AS n_numeric, count(*) FILTER (NOT is_number) AS n_bad,
           min(cell) FILTER (NOT is_number) AS first_bad,
           sum(TRY_CAST(cell AS DOUBLE)) FILTER (is_number) AS numeric_sum, n_bad = 0 AS convertible
    FROM (SELECT {strip_whitespace("{c}")} AS cell,
                 regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number
          FROM key_figures)""",
)

_NARROW_INTEGER = """
    SELECT '{c}' AS column_name,
           CASE count({c}) WHEN count(TRY_CAST({c} AS TINYINT)) THEN 'tinyint'
                WHEN count(TRY_CAST({c} AS SMALLINT)) THEN 'smallint'
                WHEN count(TRY_CAST({c} AS INT)) THEN 'int' ELSE 'bigint' END AS narrow_type,
           min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, 0 AS n_changed
    FROM key_figures"""
_NARROW_DOUBLE = f"""
    SELECT '{{c}}', 'float', min({{c}}), max({{c}}), count(*) FILTER ({{c}}::FLOAT::DOUBLE <> {{c}})
    FROM {KEY_FIGURE_ROWS}"""

NARROWING_AUDIT = f"{union_per_column(('id', 'jaar'), _NARROW_INTEGER)} UNION ALL {union_per_column(MEASURES, _NARROW_DOUBLE)}"

_NULL_SHARES = " UNION ALL ".join(
    f"""
    SELECT {position} AS number, '{name}' AS column_name, '{dtype}' AS stored_as,
           avg(({name} IS NULL)::INT) AS null_share
    FROM {KEY_FIGURE_ROWS}"""
    for position, (name, dtype) in enumerate(_COLUMN_TYPES.items())
)

USABLE_COLUMNS = f"""
SELECT column_name, kind, null_share, kept,
       CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY number)::INT END AS place
FROM (
    SELECT *, CASE WHEN column_name IN ('codering', 'jaar') THEN 'key'
                   WHEN stored_as = 'string' THEN 'text' ELSE 'numeric' END AS kind,
           kind = 'key' OR kind = 'numeric' AND null_share <= 0.25 AS kept
    FROM ({_NULL_SHARES}))"""

_BASE_BY_COUNT = {
    count: base for base, counts in COUNTS_BY_BASE.items() for count in counts
}
_SHARES = [
    f"{c} / nullif({_BASE_BY_COUNT[c]}, 0) AS relative_{c}"
    for c in COUNTS
    if c in _BASE_BY_COUNT
]

RELATIVE_COLUMNS = _select_with_keys(", ".join([*COUNTS, *_SHARES]))

_LOW, _HIGH = (
    f"{agg_func}({{c}}) FILTER (jaar <= 2019) OVER ()" for agg_func in ("min", "max")
)

RANGE_SCALED = _select_with_keys(
    each(
        KEY_FIGURES,
        f"({{c}} - {_LOW}) / coalesce(nullif({_HIGH} - {_LOW}, 0), 1) AS {{c}}",
    )
)
MEAN_FILLED = _select_with_keys(
    each(KEY_FIGURES, "coalesce({c}, avg({c}) OVER ()) AS {c}")
)
MEDIAN_FILLED = _select_with_keys(
    each(COUNTS, "coalesce({c}, median({c}) OVER ()) AS {c}")
)

_CATEGORY_CELL = f"""
    SELECT codering, jaar, '{{c}}' AS column_name,
           coalesce({strip_whitespace("{c}")}, 'Missing') AS category
    FROM key_figures"""

CATEGORY_NUMBERS = f"""
WITH cells AS ({union_per_column(CATEGORICAL_COLUMNS, _CATEGORY_CELL)}),
categories AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS category_no
    FROM (SELECT column_name, category FROM cells WHERE jaar <= 2019
          UNION SELECT column_name, 'Missing' FROM cells))
SELECT cells.*, category_no, n_categories
FROM cells LEFT JOIN categories USING (column_name, category)
JOIN (SELECT column_name, count(*) AS n_categories FROM categories GROUP BY column_name)
USING (column_name)"""
