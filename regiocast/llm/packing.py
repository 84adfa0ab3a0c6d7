"""Best-fit bin packing of document pieces into training sequences, in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (each sequence's remaining
capacity) by descending size. Assignment then reduces to bracket matching: a gap opens a bracket and
a piece closes the innermost open one, which is the smallest available gap that fits it. Pieces
competing for the same gap are assigned in rank order. Nesting depth is a running count, so each
range partition can be processed independently from a known offset, and a matched gap and piece are
adjacent among the rows at the same depth. Gaps are then reduced by the lengths assigned to them,
and unmatched pieces carry over to the next round.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from regiocast.functions.sql import quote_all
from regiocast.llm.tables import deduplicate_by_key, stored, materialize_with_cleanup
from regiocast.operators.ordering import add_global_row_number
from regiocast.runtime import create_small_dataframe

_PIECE_KEY = ["doc_id", "piece"]


class _SizeHistogram(NamedTuple):
    """Counts of pending pieces and of gaps, indexed by size."""

    pieces: np.ndarray
    gaps: np.ndarray

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences: pieces of size >= s only fit gaps of size >= s."""
        sizes = np.arange(len(self.pieces))
        excess = np.cumsum((sizes * (self.pieces - self.gaps))[::-1]).max()
        return max(0, -(-int(excess) // int(sizes[-1])))


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming to minimize the sequence count.

    ``pieces`` has one row per (``doc_id``, ``piece``) key, with its ``length``. Pieces are never
    split, no sequence exceeds ``capacity``, and each sequence is filled contiguously from offset 0.
    Ties in length are broken by ``doc_id`` and ``piece``, so the result is independent of
    partitioning.

    Other columns are preserved, except that an existing ``sequence_id`` or ``offset`` is replaced.
    Rows with a null key or length are dropped, and duplicate keys are deduplicated by keeping the
    maximum length. A length outside 1 to ``capacity`` raises ``ValueError``. Empty input produces
    an empty result.
    """
    required_cols = [*_PIECE_KEY, "length"]
    non_null = stored(
        pieces.drop("sequence_id", "offset").dropna(subset=required_cols),
        "packing-pieces",
    )
    length_first = non_null.select(
        *required_cols, *quote_all(non_null.drop(*required_cols).columns)
    )
    pieces = deduplicate_by_key(length_first, *_PIECE_KEY).select(
        quote_all(non_null.columns)
    )
    placements = materialize_with_cleanup(
        lambda: _compute_placements(pieces, capacity), "packing-places"
    )
    return pieces.join(placements, _PIECE_KEY)


def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run rounds until all pieces are placed, opening the lower bound of new sequences in each."""
    spark, n_sequences = pieces.sparkSession, 0
    null_cols = [
        lit(None).cast("long").alias(name) for name in ("sequence_id", "offset", "gap")
    ]
    pending = pieces.select(*_PIECE_KEY, col("length").cast("long"), *null_cols)
    placed = pending.limit(0)
    gaps = pending.select("sequence_id", "gap").limit(0)
    while histogram := _count_by_size(pending, gaps, capacity):
        n_new = histogram.sequences_needed()
        gaps = gaps.union(
            spark.range(n_sequences, n_sequences + n_new).select("id", lit(capacity))
        )
        histogram.gaps[capacity] += n_new
        n_sequences += n_new

        round_result = stored(
            _shrink_gaps(_match_pieces_to_gaps(pending, gaps, histogram), capacity),
            "packing-round",
        )
        placed = placed.union(round_result.where("offset IS NOT NULL"))
        pending = round_result.where("sequence_id IS NULL")
        gaps = round_result.where("gap > 0").select("sequence_id", "gap")
    return placed.select(*_PIECE_KEY, "sequence_id", "offset")


def _count_by_size(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> _SizeHistogram | None:
    """Count pending pieces and gaps by size, or return None if no pieces are pending.

    At most two rows per size are collected to the driver.
    """
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    piece_sizes = pending.select(lit(0).alias("side"), length.alias("size"))
    counts = np.zeros((2, capacity + 1), np.int64)
    all_sizes = piece_sizes.union(gaps.select(lit(1), "gap"))
    for side, size, count in all_sizes.groupBy("side", "size").count().collect():
        counts[side, size] = count
    if counts[0, 0]:
        raise ValueError(f"{counts[0, 0]} pieces have a length outside 1 to {capacity}")
    return _SizeHistogram(*counts) if counts[0].any() else None


def _match_pieces_to_gaps(
    pending: DataFrame, gaps: DataFrame, histogram: _SizeHistogram
) -> DataFrame:
    """Match pieces to gaps, returning one row per piece (with its gap, if any) and one per gap.

    A gap that fits the longest pending piece several times is exploded into that many slots, so
    short pieces do not each need a separate round.
    """
    max_length = int(np.flatnonzero(histogram.pieces)[-1])
    n_slots = expr(f"greatest(gap DIV {max_length}, 1)")
    slots = gaps.select("*", explode(sequence(lit(1), n_slots)).alias("slot"))
    combined = slots.unionByName(
        pending.select(*_PIECE_KEY, "length"), allowMissingColumns=True
    )
    combined = combined.withColumn("size", coalesce("gap", "length"))
    # Slots have a null doc_id, which sorts first, so they precede pieces of the same size.
    ranked = add_global_row_number(
        combined, [desc("size"), *_PIECE_KEY, "sequence_id", "slot"], "rank"
    )

    sizes = np.arange(len(histogram.gaps))[::-1]
    cumulative_slots = np.cumsum(
        histogram.gaps[sizes] * np.maximum(sizes // max_length, 1)
    )
    preceding_pieces = np.cumsum(histogram.pieces[sizes]) - histogram.pieces[sizes]
    prefix_sums = create_small_dataframe(
        pending.sparkSession,
        zip(sizes.tolist(), cumulative_slots.tolist(), preceding_pieces.tolist()),
        "size long, slots_so_far long, pieces_before long",
    )
    is_slot = col("slot").isNotNull()
    rank = col("rank")
    depth = when(is_slot, rank - 2 * col("pieces_before"))
    depth = depth.otherwise(2 * col("slots_so_far") - rank + 1)

    # Each size has at most one slot and one piece per depth, which bounds the window partition size.
    depth_window = Window.partitionBy("depth").orderBy("rank")
    matched_gap_cols = {
        name: coalesce(name, lag(name).over(depth_window))
        for name in ("sequence_id", "gap")
    }
    return (
        ranked.join(broadcast(prefix_sums), "size")
        .withColumn("depth", depth)
        .withColumns(matched_gap_cols)
        .where("slot IS NULL OR slot = 1")
        .select(*_PIECE_KEY, "length", "sequence_id", "gap")
    )


def _shrink_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's new pieces and reduce its gap by their lengths."""
    unplaced_key = when(col("sequence_id").isNull(), struct(*_PIECE_KEY))
    sequence_window = Window.partitionBy("sequence_id", unplaced_key)
    ordered_window = sequence_window.orderBy(desc_nulls_last("length"), *_PIECE_KEY)
    preceding_length = F.sum("length").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = col("gap") - coalesce(preceding_length, lit(0))
    is_piece = col("doc_id").isNotNull()
    return matches.select(
        *_PIECE_KEY,
        "length",
        "sequence_id",
        when(is_piece, capacity - remaining_capacity).alias("offset"),
        when(~is_piece, remaining_capacity).alias("gap"),
    )
