"""Tests for token hashing, counters, DataFrame helpers and connected components."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from regiocast.llm.arrays import slice_text_batches
from regiocast.llm.components import connected_components
from regiocast.llm.counters import count_hashes, counter_index
from regiocast.llm.tables import select_document_texts, stored, materialize_with_cleanup
from regiocast.llm.words import ngrams, hash_alphanumeric_tokens, hash_whitespace_tokens
from regiocast.runtime import ensure_shared_folder

TEXTS = st.lists(
    st.none() | st.text("aAb\0éÉ \t\n,’", max_size=40), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_tokens_are_equal(texts, size):
    hashes_per_text = ngrams(
        hash_whitespace_tokens(pa.array(texts, pa.string())), size
    ).per_text()
    pairs = set()
    for text, hashes in zip(texts, hashes_per_text, strict=True):
        tokens = (text or "").encode().lower().split()
        text_ngrams = [
            tuple(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        ]
        pairs |= set(zip(text_ngrams, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_tokens_ignore_case_and_punctuation(texts):
    normalized = [" ".join(re.findall(r"\w+", (text or "").lower())) for text in texts]
    actual = hash_alphanumeric_tokens(pa.array(texts, pa.string()))
    expected = hash_whitespace_tokens(pa.array(normalized))
    assert all(map(np.array_equal, actual, expected))


def test_slicing_batches_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 30, None, "", "b" * 5, "c" * 9, "d"]})
    slices = list(slice_text_batches([batch, batch.slice(0, 0)], 8))
    assert len(slices) > 2 and pa.Table.from_batches(slices).equals(pa.table(batch))


def test_counts_are_summed_across_partitions(spark):
    texts_df = spark.createDataFrame(
        [("one two two",)] * 50, "text string"
    ).repartition(3)
    counts = count_hashes(
        texts_df, lambda batch: hash_alphanumeric_tokens(batch).hashes
    )
    assert counts[
        counter_index(hash_alphanumeric_tokens(pa.array(["one two"])).hashes)
    ].tolist() == [50, 100]
    assert counts.sum() == 150


def test_deduplicates_by_id_keeping_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (3, "d"), (3, "d")]
    texts_df = select_document_texts(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert sorted(map(tuple, texts_df.collect())) == [(1, "b"), (2, ""), (3, "d")]


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    result_df = materialize_with_cleanup(
        lambda: stored(spark.range(5), "trial-step").where("id > 2"), "trial"
    )
    assert result_df.count() == 2
    assert len(list(Path(ensure_shared_folder(spark)).glob("trial-*"))) == 1


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(1).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((140, leaf) for leaf in range(100, 140)),
        (7, 7),
        (300, 300),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(range(101, 141), 100)
