"""Medians of many columns at once, in bounded memory.

Spark's built-in ``median`` holds all distinct values of a column in one task. Here each pass only
builds a histogram, and the next pass subdivides the bin that contains the median. Published
figures have few significant digits and usually need one pass; arbitrary doubles need at most five.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    lit,
    log,
    rint,
    signum,
    sort_array,
    struct,
    when,
)

from regiocast.operators.reshape import numbered_cells

# The first pass uses logarithmic bins because the range is unknown; later passes use linear bins.
_INITIAL_BIN_WIDTH = 0.002
_MIN_LOG_VALUE = -746
_NUM_LINEAR_BINS = 8192


def medians(
    table: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float | None]:
    """Return the median of each column's non-missing values, or None if it has none.

    The result is exact by default. A positive ``rank_error`` allows its rank to be off by that
    fraction of the values, which saves passes.
    """
    return _refine_medians(columns, partial(numbered_cells, table), rank_error)


def exact_medians_by(
    table: DataFrame, group_col: str, groups: Sequence[int], value_col: str
) -> dict[int, float | None]:
    """Return the exact median of ``value_col`` for a small number of ``groups`` of any size."""

    def select_values(pending_groups: Sequence[int]) -> DataFrame:
        slot = (array_position(lit(list(pending_groups)), col(group_col)) - 1).cast(
            "int"
        )
        return table.select(slot.alias("slot"), col(value_col).alias("value")).where(
            "slot >= 0"
        )

    return _refine_medians(groups, select_values, 0.0)


def _refine_medians(
    keys: Sequence[Hashable],
    select_values: Callable[[list], DataFrame],
    rank_error: float,
) -> dict:
    """Narrow each key's search range until its median is found.

    ``select_values`` returns the ``slot`` and ``value`` rows for the keys that are still pending.
    """
    results = dict.fromkeys(keys)
    ranges = dict.fromkeys(keys, (-math.inf, math.inf))
    while ranges:
        pending_keys = list(ranges)
        median_bins = _find_median_bins(
            select_values(pending_keys), list(ranges.values())
        ).collect()
        ranges = {}
        for slot, (first_bin, *other_bins) in median_bins:
            if other_bins:
                results[pending_keys[slot]] = first_bin.high / 2 + other_bins[0].low / 2
            elif first_bin.low == first_bin.high or first_bin.share <= rank_error:
                results[pending_keys[slot]] = first_bin.low
            else:
                ranges[pending_keys[slot]] = (first_bin.low, first_bin.high)
    return results


def _find_median_bins(
    values_df: DataFrame, ranges: Sequence[tuple[float, float]]
) -> DataFrame:
    """Bin each slot's range and return the one or two bins that contain the middle values."""
    value = col("value").cast("double")
    low, high = (lit(list(bounds))[col("slot")] for bounds in zip(*ranges))
    log_bin = signum(value) * (log(F.abs(value)) - _MIN_LOG_VALUE) / _INITIAL_BIN_WIDTH
    bin_index = (
        when(high == math.inf, log_bin)
        .when(value < low, -1)
        .when(value > high, _NUM_LINEAR_BINS + 1)
        .otherwise((value - low) / (high - low) * _NUM_LINEAR_BINS)
    )
    histogram_df = (
        values_df.where(value.isNotNull())
        .groupBy("slot", rint(bin_index))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("size"),
        )
    )
    slot_window = Window.partitionBy("slot")
    bin_count = col("size")
    total_count = F.sum(bin_count).over(slot_window)
    cumulative_count = F.sum(bin_count).over(slot_window.orderBy("low"))
    is_median_bin = (2 * (cumulative_count - bin_count) <= total_count) & (
        2 * cumulative_count >= total_count
    )
    return (
        histogram_df.withColumns(
            {"is_middle": is_median_bin, "share": bin_count / total_count}
        )
        .where("is_middle")
        .groupBy("slot")
        .agg(sort_array(collect_list(struct("low", "high", "share"))))
    )
