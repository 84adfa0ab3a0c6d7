"""SQL fragments shared by the ``*_sql`` modules.

Those modules reimplement jobs as plain DuckDB SQL over views named after the source tables. No job
runs that SQL; the tests use it as the reference for each job's output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from regiocast.vocabulary import CARE_TARGETS, MEASURES


def each(columns: Iterable[str], template: str, separator: str = ", ") -> str:
    """Render ``template`` once per column, substituting ``{c}``, and join with ``separator``."""
    return separator.join(template.replace("{c}", column) for column in columns)


def union_per_column(columns: Iterable[str], template: str) -> str:
    """Render the query ``template`` once per column and combine the results with UNION ALL."""
    return each(columns, template, " UNION ALL ")


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in ``expr``."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def year(expr: str) -> str:
    """Return SQL that parses ``expr`` as a year, or yields null unless it is exactly four digits."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}') THEN TRY_CAST({expr} AS INT) END"


def select_nan_as_null(table: str, columns: Sequence[str]) -> str:
    """Return a subquery over ``table`` that replaces NaN with null in ``columns``."""
    return f"(SELECT * REPLACE ({each(columns, nan_to_null('{c}') + ' AS {c}')}) FROM {table})"


def select_with_series_windows(table: str, partition_key: str, projection: str) -> str:
    """Select from ``table`` with row number ``pos`` and the ``earlier`` and ``later`` windows."""
    window_spec = f"PARTITION BY {partition_key} ORDER BY jaar"
    return f"""
        SELECT {projection} FROM (SELECT *, row_number() OVER ({window_spec}) AS pos FROM {table})
        WINDOW earlier AS ({window_spec} ROWS UNBOUNDED PRECEDING),
               later AS ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def nearest_non_null_exprs(column: str, axis: str = "pos") -> tuple[str, str, str, str]:
    """Return SQL for the previous non-null value and its ``axis`` position, then for the next."""
    non_null_pos = f"CASE WHEN {column} IS NOT NULL THEN {axis} END"
    return (
        f"last_value({column} IGNORE NULLS) OVER earlier",
        f"max({non_null_pos}) OVER earlier",
        f"first_value({column} IGNORE NULLS) OVER later",
        f"min({non_null_pos}) OVER later",
    )


def line(column: str, axis: str = "pos") -> str:
    """Return SQL that interpolates linearly between the non-null values around a gap."""
    prev_value, prev_pos, next_value, next_pos = nearest_non_null_exprs(column, axis)
    return f"{prev_value} + ({next_value} - {prev_value}) * ({axis} - {prev_pos}) / nullif({next_pos} - {prev_pos}, 0)"


def interpolate_columns(columns: Sequence[str], axis: str = "pos") -> str:
    """Return a select list that interpolates interior gaps and forward-fills trailing gaps."""
    fill_expr = (
        f"coalesce({{c}}, {line('{c}', axis)}, {nearest_non_null_exprs('{c}')[0]})"
    )
    return each(columns, fill_expr + " AS {c}")


KEY_FIGURE_ROWS = select_nan_as_null("key_figures", MEASURES)
CARE_ROWS = f"""(
    SELECT *, {strip_whitespace("codering")} AS codering_regio FROM {select_nan_as_null("care_use", CARE_TARGETS)}
    WHERE codering IS NOT NULL)"""


def qualify_latest(keys: str) -> str:
    """Return a QUALIFY clause that keeps the most recently published care record per key."""
    newest_first = "ORDER BY gepubliceerd_op DESC, id DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} {newest_first}) = 1"
