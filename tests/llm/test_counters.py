"""Tests for hash counts aggregated over a DataFrame."""

import numpy as np

from regiocast.llm.counters import COUNTER_BITS, _compress_counts, count_hashes
from regiocast.llm.words import hash_alphanumeric_tokens


def test_sparse_counts_are_compressed_and_summed_across_tasks(spark):
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    counts[np.random.default_rng(0).integers(0, len(counts), 20_000)] = 3
    assert _compress_counts(counts).nbytes < counts.nbytes / 50

    texts_df = spark.range(6, numPartitions=3).selectExpr("'one two two' AS text")
    totals = count_hashes(
        texts_df, lambda batch: hash_alphanumeric_tokens(batch).hashes
    )
    assert sorted(totals[totals > 0]) == [6, 12]
