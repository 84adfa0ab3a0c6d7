"""DuckDB reference queries for time series gap filling and projection."""

from regiocast.plans.series import PROJECTED_COUNTS
from regiocast.plans.sql_parts import (
    KEY_FIGURE_ROWS,
    each,
    interpolate_columns,
    line,
    nearest_non_null_exprs,
    select_with_series_windows,
    union_per_column,
)
from regiocast.vocabulary import (
    COUNTS,
    MEASURES,
    OCCASIONAL_MEASURES,
    RATES,
    REGION_TEXT_COLUMNS,
    REGIONAL_TARGETS,
)


def _build_series_query(projection: str, table: str = KEY_FIGURE_ROWS) -> str:
    return select_with_series_windows(
        table, "codering", f"codering, jaar, {projection}"
    )


def _nearest_fill_expr(column: str) -> str:
    prev_value, prev_pos, next_value, next_pos = nearest_non_null_exprs(column)
    return f"CASE WHEN pos - {prev_pos} <= {next_pos} - pos THEN {prev_value} WHEN pos - {prev_pos} > {next_pos} - pos THEN {next_value} END"


def _limited_fill_exprs(column: str) -> str:
    prev_value, prev_pos, next_value, next_pos = nearest_non_null_exprs(column)
    conditions = {
        "forward_1": f"pos - {prev_pos} = 1",
        "backward_1": f"{next_pos} - pos = 1",
        "both_1": f"pos - {prev_pos} = 1 OR {next_pos} - pos = 1",
        "inside_only": f"{prev_pos} + {next_pos} IS NOT NULL",
        "outside_only": f"{prev_pos} + {next_pos} IS NULL",
    }
    return ", ".join(
        f"coalesce({column}, if({condition}, coalesce({line(column)}, {prev_value}, {next_value}), NULL)) AS {name}"
        for name, condition in conditions.items()
    )


LINEAR_FILL = _build_series_query(interpolate_columns(MEASURES))
FILL_BY_YEAR = _build_series_query(interpolate_columns(COUNTS, axis="jaar"))
NEAREST_FILL = _build_series_query(each(RATES, _nearest_fill_expr("{c}") + " AS {c}"))
LIMITED_FILL = _build_series_query(_limited_fill_exprs("aantalinwoners"))
FORWARD_FILL = _build_series_query(
    each(
        (*REGION_TEXT_COLUMNS, *OCCASIONAL_MEASURES),
        nearest_non_null_exprs("{c}")[0] + " AS {c}",
    )
)

SPINE_EXTENSION = _build_series_query(
    f"is_future, {interpolate_columns((*COUNTS, *RATES, *REGIONAL_TARGETS))}",
    f"""(
    SELECT *, false AS is_future FROM {KEY_FIGURE_ROWS}
    UNION ALL BY NAME
    SELECT codering, jaar + unnest([1, 2, 3]) AS jaar, true AS is_future FROM key_figures
    WHERE key_figures.jaar = (SELECT max(jaar) FROM key_figures))""",
)

RATIO_PROJECTION = f"""
SELECT codering, own.jaar, own.aantalinwoners,
       {each(PROJECTED_COUNTS, "own.aantalinwoners * (base.{c} / base.size) AS {c}")}
FROM {KEY_FIGURE_ROWS} own LEFT JOIN (
    SELECT *, nullif(aantalinwoners, 0) AS size FROM {KEY_FIGURE_ROWS} WHERE jaar = 2019
) base USING (codering)"""

RATIO_STABILITY = union_per_column(
    PROJECTED_COUNTS,
    f"""
    SELECT codering, '{{c}}' AS measure_name, count(*)::INT AS n_years, avg(ratio) AS mean_ratio,
           if(var_pop(ratio) < 1e-20, 0, var_pop(ratio)) AS variance_ratio
    FROM (SELECT *, {{c}} / nullif(aantalinwoners, 0) AS ratio FROM {KEY_FIGURE_ROWS})
    WHERE jaar BETWEEN 2017 AND 2019 AND ratio IS NOT NULL GROUP BY codering""",
)

PROJECTION_BACKTEST = union_per_column(
    PROJECTED_COUNTS,
    f"""
    SELECT '{{c}}' AS measure_name, years_ahead, count(*) AS n_cases,
           sqrt(avg(projected ** 2)) AS rmse_projected, sqrt(avg(carried ** 2)) AS rmse_carried
    FROM (
        SELECT later.jaar - base.jaar AS years_ahead, base.{{c}} - later.{{c}} AS carried,
               later.aantalinwoners * base.{{c}} / nullif(base.aantalinwoners, 0) - later.{{c}}
                   AS projected
        FROM {KEY_FIGURE_ROWS} base JOIN {KEY_FIGURE_ROWS} later USING (codering))
    WHERE years_ahead > 0 AND projected IS NOT NULL GROUP BY years_ahead""",
)
