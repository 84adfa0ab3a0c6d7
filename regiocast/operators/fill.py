"""Filling missing values in each entity's time series by interpolation or forward/backward fill."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, TimestampType

from regiocast.functions.sql import quote, quote_all
from regiocast.operators.columns import nan_to_null_exprs, require_columns
from regiocast.panel import Panel

METHODS = ("linear", "axis", "nearest", "carry")
DIRECTIONS = ("forward", "backward", "both")
AREAS = (None, "inside", "outside")

# Target number of cells (eight bytes each) for one task to sort.
CELLS_PER_TASK = 1 << 22

_PRECEDING_FRAME = "ROWS UNBOUNDED PRECEDING"


@dataclass(frozen=True)
class FillRule:
    """Specifies how to fill the missing values of one column.

    Attributes:
        method: ``linear`` interpolates between the surrounding non-null values by row position;
            ``axis`` interpolates by the period column, a number, date or timestamp. Both repeat
            the first or last non-null value at the edges. ``nearest`` copies the closest value
            by row position, the earlier one on ties, in interior gaps only. ``carry`` propagates
            the last non-null value in ``direction``. The last two support any column type.
        direction: fill gaps that follow a non-null value (``forward``), that precede one
            (``backward``), or ``both``.
        limit: fill at most this many rows away from that non-null value.
        area: fill only between non-null values (``inside``) or only beyond them (``outside``).
    """

    method: str = "linear"
    direction: str = "forward"
    limit: int | None = None
    area: str | None = None

    def __post_init__(self) -> None:
        for value, choices in (
            (self.method, METHODS),
            (self.direction, DIRECTIONS),
            (self.area, AREAS),
        ):
            if value not in choices:
                raise ValueError(f"{value!r} is not one of {choices}")
        if self.limit is not None and self.limit < 1:
            raise ValueError("The limit of a fill must be at least 1")


class _Anchor(NamedTuple):
    """SQL for the previous or next non-null value, its row number and its axis position."""

    value: str
    row: str
    axis: str


def repartition_by_entity(df: DataFrame, panel: Panel) -> DataFrame:
    """Repartition by entity into enough partitions to keep each task small. Triggers a row count.

    This replaces the shuffle in :func:`fill_gaps`, which otherwise uses the session's shuffle
    partition count regardless of the number of rows and columns.
    """
    n_partitions = math.ceil(df.count() * len(df.columns) / CELLS_PER_TASK)
    if n_partitions <= 1:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        math.ceil(n_partitions / n_cores) * n_cores, *quote_all(panel.entity)
    )


def fill_gaps(
    df: DataFrame,
    panel: Panel,
    rules: Mapping[str, FillRule],
    *,
    descending: bool = False,
) -> DataFrame:
    """Fill each column in ``rules`` according to its rule, leaving existing values unchanged.

    Null and NaN both count as missing, and each entity is filled independently. With ``descending``
    the series is ordered from last period to first. All columns share one shuffle and one sort.
    """
    require_columns(df, panel.keys)
    window = _series_window_sql(panel, "DESC" if descending else "ASC")
    indexed_df = df.selectExpr("*", f"row_number() OVER ({window}) AS _row")
    if any(rule.method == "axis" for rule in rules.values()):
        indexed_df = indexed_df.selectExpr("*", f"{_axis(df, panel)} AS _axis")

    # Look ahead with lead() because Spark evaluates a frame that ends at UNBOUNDED FOLLOWING in
    # quadratic time. Skipping the current row is safe, since only missing values use an anchor.
    anchor_exprs = []
    projection = {name: quote(name) for name in df.columns}
    for i, (name, value) in enumerate(nan_to_null_exprs(df, list(rules)).items()):
        before, after = (
            _Anchor(*(f"_{side}_{i}_{field}" for field in _Anchor._fields))
            for side in ("before", "after")
        )
        rule = rules[name]
        fill_expr = f"IF({_can_fill_sql(rule, before, after)}, {_fill_value_sql(rule, before, after)}, NULL)"
        projection[name] = f"coalesce({value}, {fill_expr}) AS {quote(name)}"
        sources = (
            value,
            *(
                f"IF({value} IS NULL, NULL, {position_col})"
                for position_col in ("_row", "_axis")
            ),
        )
        anchor_exprs += [
            f"{window_func}({source}) IGNORE NULLS OVER ({window} {frame}) AS {alias}"
            for anchor, window_func, frame in (
                (before, "last", _PRECEDING_FRAME),
                (after, "lead", ""),
            )
            for alias, source in zip(anchor, sources)
            if alias in fill_expr
        ]
    return indexed_df.selectExpr("*", *anchor_exprs).selectExpr(*projection.values())


def _series_window_sql(panel: Panel, sort_order: str) -> str:
    partition_by = ", ".join(quote_all(panel.entity))
    order_by = ", ".join(
        f"{quote(name)} {sort_order}" for name in (panel.period, *panel.within)
    )
    return f"PARTITION BY {partition_by} ORDER BY {order_by}"


def _axis(df: DataFrame, panel: Panel) -> str:
    period = quote(panel.period)
    data_type = df.schema[panel.period].dataType
    if isinstance(data_type, NumericType):
        return period
    if isinstance(data_type, TimestampType):
        return f"unix_micros({period})"
    timestamp = f"CAST({period} AS TIMESTAMP_NTZ)"
    return f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6))"


def _fill_value_sql(rule: FillRule, before: _Anchor, after: _Anchor) -> str:
    if rule.method == "carry":
        if rule.direction == "both":
            return (
                f"IF({_within_limit_sql(rule, before)}, {before.value}, {after.value})"
            )
        return before.value if rule.direction == "forward" else after.value
    if rule.method == "nearest":
        return (
            f"CASE _row - {before.row} <= {after.row} - _row "
            f"WHEN true THEN {before.value} WHEN false THEN {after.value} END"
        )
    if rule.method == "axis":
        current = "_axis"
        start = before.axis
        end = after.axis
    else:
        current = "_row"
        start = before.row
        end = after.row
    numerator = f"(double({after.value}) - {before.value}) * ({current} - {start})"
    interpolated = f"{before.value} + {numerator} / ({end} - {start})"
    return f"coalesce({interpolated}, {before.value}, {after.value})"


def _can_fill_sql(rule: FillRule, before: _Anchor, after: _Anchor) -> str:
    anchors = {"forward": [before], "backward": [after], "both": [before, after]}[
        rule.direction
    ]
    within_limit = " OR ".join(_within_limit_sql(rule, anchor) for anchor in anchors)
    if rule.area is None:
        return within_limit
    is_inside = f"({before.value} IS NOT NULL AND {after.value} IS NOT NULL)"
    return f"({within_limit}) AND {is_inside if rule.area == 'inside' else 'NOT ' + is_inside}"


def _within_limit_sql(rule: FillRule, anchor: _Anchor) -> str:
    if rule.limit is None:
        return f"{anchor.value} IS NOT NULL"
    return f"abs(_row - {anchor.row}) <= {rule.limit}"
