"""Row numbering and ranking that avoid moving a whole table or large group to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
)

from regiocast.functions.draws import key_digest
from regiocast.operators.joins import join_lookup
from regiocast.runtime import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number sorted by ``order_by``, which should end in a unique key.

    Rows are range-partitioned and sorted, then offset by the row count of the preceding partitions.
    The sorted partitions are checkpointed so that executor loss cannot change their boundaries.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_number = offset_array[partition_id] + col("_id") % (1 << _ROW_BITS)
    return sorted_df.withColumn(output_col, row_number).drop("_id")


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number within each group as ``place``, along with ``group_size``."""
    numbered_df = add_global_row_number(df, [*group_cols, *order_by])
    group_stats_df = numbered_df.groupBy(*group_cols).agg(
        F.min("place").alias("_first"), count("*").alias("group_size")
    )
    joined_df = join_lookup(numbered_df, group_stats_df, group_cols, null_safe=True)
    return joined_df.withColumn("place", col("place") - col("_first") + 1).drop(
        "_first"
    )


def add_group_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, key_col: str
) -> DataFrame:
    """Add the rank within each group, by ascending ``score_col``, as ``place``.

    Ties share a rank and leave gaps, and null scores get a null rank. The unique ``key_col``
    distributes ties across partitions to avoid skew.
    """
    scores_df = df.where(isnotnull(score_col)).select(*group_cols, score_col, key_col)
    numbered_df = add_group_row_number(scores_df, group_cols, [score_col, key_col])
    ranks_df = numbered_df.groupBy(*group_cols, score_col).agg(
        F.min("place").alias("place")
    )
    return join_lookup(df, ranks_df, [*group_cols, score_col], null_safe=True)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``place``. Each task retains at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def sample_rows(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of exactly ``n`` rows, or all rows if there are fewer."""
    hashed_df = df.withColumn("_digest", key_digest(seed, keys))
    return top_n_rows(hashed_df, ["_digest"], n).drop("_digest")
