"""Approximate counts of hashed items across a DataFrame, using a fixed-size counter array."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regiocast.llm.arrays import rows_to_batch, iter_rows, slice_text_batches

COUNTER_BITS = 22
_NUM_STRIPES = 256
_STRIPE_SCHEMA = pa.schema({"stripe": pa.int32(), "counts": pa.binary()})


def counter_index(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to a counter index using its most significant bits."""
    return (hashes >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def count_hashes(
    texts_df: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``hash_fn`` to the ``text`` column and count the hashes that map to each counter.

    Because of collisions, a counter is an upper bound on the count of each item mapped to it.
    Partitions are counted locally and merged by stripe, so the driver collects 16 MB regardless of
    input size. Stripes are shuffled compressed and decompressed one at a time: they are mostly
    zeros, so a small shuffle partition would otherwise expand many times over in the reading task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in slice_text_batches(batches):
            np.add.at(counts, counter_index(hash_fn(batch["text"])), np.uint32(1))
        yield _compress_counts(counts)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for stripe, counts in iter_rows(batches):
            decompressed = np.frombuffer(zlib.decompress(counts), np.uint32)
            totals[stripe] = totals.get(stripe, np.int64(0)) + decompressed
        rows = [
            (stripe, total.astype(np.float32).tobytes())
            for stripe, total in totals.items()
        ]
        yield rows_to_batch(rows, _STRIPE_SCHEMA)

    schema = "stripe int, counts binary"
    partial_counts_df = texts_df.select("text").mapInArrow(count_partition, schema)
    totals = np.zeros((_NUM_STRIPES, (1 << COUNTER_BITS) // _NUM_STRIPES), np.float32)
    for stripe, counts in (
        partial_counts_df.repartition("stripe")
        .mapInArrow(merge_stripes, schema)
        .collect()
    ):
        totals[stripe] = np.frombuffer(counts, np.float32)
    return totals.ravel()


def _compress_counts(counts: np.ndarray) -> pa.RecordBatch:
    stripes = enumerate(counts.reshape(_NUM_STRIPES, -1))
    return rows_to_batch(
        [(idx, zlib.compress(stripe, 1)) for idx, stripe in stripes if stripe.any()],
        _STRIPE_SCHEMA,
    )
