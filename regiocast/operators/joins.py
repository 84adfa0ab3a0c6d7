"""Equi-joins between panels, keyed tables and key lists.

No broadcast hints are used, because every input grows with the number of regions. Spark
broadcasts a side when its measured size allows, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from regiocast.functions.sql import quote_all
from regiocast.operators.columns import require_columns
from regiocast.panel import Panel


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``lookup_df``, which has few rows per key, to ``df``, which may have many.

    ``how`` is ``left`` or ``inner``. Null keys match each other only with ``null_safe``.

    Adaptive query execution splits a skewed key of ``df`` across tasks, but only when both sides
    come directly from a shuffle. A lookup table just aggregated on the join keys would skip that
    shuffle, so the join condition also includes a hash of the keys to force one.
    """
    if how not in ("left", "inner"):
        raise ValueError(
            f"Details are attached by a left or an inner join, not {how!r}"
        )
    _validate_join_columns(df, lookup_df, keys)
    left_keys = quote_all(keys)
    right_keys = [f"_other_{i}" for i in range(len(keys))]
    equality_op = "<=>" if null_safe else "="
    conditions = [xxhash64(*left_keys) == xxhash64(*right_keys)]
    conditions += [
        expr(f"{left} {equality_op} {right}")
        for left, right in zip(left_keys, right_keys)
    ]
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(renamed_df, conditions, how).drop(*right_keys)


def outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine DataFrames that each have one row per key with a full outer join on ``keys``."""

    def outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
        _validate_join_columns(left, right, keys)
        return left.join(right, list(keys), "full")

    return reduce(outer_join, dfs)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that match ``keys_df`` on all its columns, without multiplying them."""
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def get_latest_period(df: DataFrame, panel: Panel) -> int | None:
    """Return the latest period in ``df``, or None if it is empty."""
    return df.agg(F.max(panel.period)).first()[0]


def get_entities_in_period(
    df: DataFrame, panel: Panel, period: int | None
) -> DataFrame:
    """Return the entities that have a row in ``period``."""
    return df.where(col(panel.period) == period).select(*panel.entity)


def _validate_join_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    require_columns(left, keys, "The left side of the join")
    require_columns(right, keys, "The right side of the join")
    mismatched_keys = [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]
    if mismatched_keys:
        raise TypeError(
            f"The sides of the join have different types for: {', '.join(mismatched_keys)}"
        )
    ambiguous_cols = sorted((set(left.columns) & set(right.columns)) - set(keys))
    if ambiguous_cols:
        raise ValueError(
            f"Both sides of the join have columns: {', '.join(ambiguous_cols)}"
        )
