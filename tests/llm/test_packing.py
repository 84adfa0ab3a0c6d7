"""Test tokenization against the reference tokenizer, and packing against sequential best fit."""

import bisect
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regiocast.llm.packing import pack_best_fit
from regiocast.llm.tokens import (
    ID_TYPE,
    TokenEncoder,
    tokenize_into_pieces,
    tokenizer_path,
)
from regiocast.runtime import create_small_dataframe
from tests.llm.made_up import documents, generate_text

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85  ́ΣİaZ9.,😀",
    "<|ENDOFTEXT|>",
    "'s",
    "<|endoftext|>",
    "naïve",
]


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return TokenEncoder(tokenizer(name))


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def create_pieces_df(spark, lengths):
    rows = [
        (i // 2, i % 2, length, "stale", "extra") for i, length in enumerate(lengths)
    ]
    schema = "doc_id long, piece int, length long, offset string, gap string"
    return create_small_dataframe(spark, rows, schema).coalesce(2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None)
@example(["İ. \u0958, Ça. It's, a.. <|endoftext|>."])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoded = encoder(name).encode(pa.array(texts, pa.string())).to_pylist()
    actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded]
    assert actual == [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_concatenated_pieces_reconstruct_document_tokens(spark):
    texts = dict(enumerate([generate_text(0, 9000), None, "", "a " * 63, "a " * 64]))
    pieces_df = tokenize_into_pieces(documents(spark, texts), tokenizer_path(), 64)
    token_ids = defaultdict(list)
    for row in sorted(pieces_df.collect()):
        assert row.start == len(token_ids[row.doc_id]) == 64 * row.piece
        assert 0 < row.length == len(row.ids) // 4 <= 64
        token_ids[row.doc_id] += np.frombuffer(row.ids, ID_TYPE).tolist()
    assert token_ids == {
        doc_id: [*tokenizer().encode(text or "").ids, 0]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "lengths",
    [
        [
            min(int(random.Random(seed).lognormvariate(4.2, 0.9)) + 1, 256)
            for seed in range(1500)
        ],
        [1] * 700 + [256, 128, 128, 129],
    ],
    ids=["mixed", "one hot length"],
)
def test_sequences_are_contiguous_and_count_is_close_to_sequential_best_fit(
    spark, lengths
):
    rows = pack_best_fit(create_pieces_df(spark, [*lengths, None]), 256).collect()
    assert [row.length for row in sorted(rows)] == lengths
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.gap) == (sequence_lengths[row.sequence_id], "extra")
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 256
    assert len(sequence_lengths) <= 1.005 * best_fit_decreasing(lengths, 256)


def test_assigns_piece_to_best_fitting_sequence(spark):
    rows = pack_best_fit(create_pieces_df(spark, [6, 7, 9, 3]), 10).collect()
    sequence_by_length = {row.length: row.sequence_id for row in rows}
    assert (
        sequence_by_length[3] == sequence_by_length[7]
        and len(set(sequence_by_length.values())) == 3
    )


def test_deduplicates_pieces_keeping_max_length(spark):
    rows = [("z", 1, 0, 3), ("a", 1, 0, 4), ("a", 1, 1, 6), ("a", 1, 1, 6)]
    pieces_df = create_small_dataframe(
        spark, rows, "note string, doc_id long, piece int, length long"
    )
    packed_df = pack_best_fit(pieces_df, 10).select(
        "piece", "length", "sequence_id", "offset"
    )
    assert sorted(map(tuple, packed_df.collect())) == [(0, 4, 0, 6), (1, 6, 0, 0)]


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert (
        pack_best_fit(
            tokenize_into_pieces(documents(spark, {}), tokenizer_path())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="outside 1 to 10"):
        pack_best_fit(create_pieces_df(spark, [3, 11]), 10)
