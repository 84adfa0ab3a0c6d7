"""Test substring deduplication against a brute-force sliding-window search."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiocast.llm.burrows_wheeler import compute_lcp_array, suffix_array
from regiocast.llm.repeats import remove_repeated_substrings
from regiocast.llm.tables import stored
from tests.llm.made_up import collect_by_id, documents, replace_words, generate_text


def brute_force_repeats(texts, length):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removal_mask[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id] = len(data), spans, retained
    return expected


def make_corpus():
    shared_text = generate_text("shared", 60)
    long_text = generate_text("long", 12_000)
    texts = [
        generate_text(0, 300),
        None,
        "",
        "short",
        "short",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 900,
    ]
    texts += [
        texts[0],
        replace_words(texts[0], 1, 4),
        long_text,
        long_text[30_000:70_000],
        f"{shared_text} {shared_text}",
    ]
    texts += [
        f"{generate_text(seed, 9)} {shared_text} {generate_text(seed + 50, 9)}"
        for seed in range(1, 40)
    ]
    texts += [
        "é" + "q" * 50 + "r" * 49 + "ü",
        "è" + "q" * 50 + "r" * 49 + "ö",
        "\0" * 250,
    ]
    texts += [
        (generate_text(period, 30)[:period] * 9000)[:40_000] + "end"
        for period in (7, 68, 70, 130)
    ]
    return {1000 - 7 * i if i % 2 else i - 5: text for i, text in enumerate(texts)}


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_lcp_array_matches_comparison_of_adjacent_rotations(symbols, limit):
    suffix_order = suffix_array(np.array(symbols, np.uint16), limit)
    rotations = [
        (symbols * (limit + 1))[start : start + limit] for start in suffix_order
    ]
    assert rotations == sorted(rotations)
    expected = [
        next((i for i in range(limit) if previous[i] != current[i]), limit)
        for previous, current in zip(rotations, rotations[1:])
    ]
    actual = compute_lcp_array(np.array(symbols, np.uint16)[suffix_order - 1], limit)
    assert actual.tolist() == [0, *expected]


@pytest.mark.parametrize(("length", "crowd"), [(100, 256), (100, 3), (12, 5)])
def test_removes_exactly_the_previously_seen_substrings(spark, length, crowd):
    texts = make_corpus()
    rows = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), length, crowd)
    )
    actual = {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for doc_id, row in rows.items()
    }
    assert actual == brute_force_repeats(texts, length)
    assert all(
        row.text == (texts[doc_id] or "")
        for doc_id, row in rows.items()
        if not row.spans
    )
    assert all(
        set(row.text) <= set(texts[doc_id]) for doc_id, row in rows.items() if row.spans
    )


def test_large_periodic_text_is_shuffled_in_few_segments(spark, monkeypatch):
    max_route_counts = []

    def stored_spy(df, purpose):
        df = stored(df, purpose)
        if "routes" in df.columns:
            max_route_counts.extend(df.selectExpr("max(size(routes))").first())
        return df

    monkeypatch.setattr("regiocast.llm.repeats.stored", stored_spy)
    text_expr = "IF(id = 0, repeat('=', 10000000), repeat('ab', 5000000)) AS text"
    rows = sorted(
        remove_repeated_substrings(
            spark.range(2).selectExpr("id AS doc_id", text_expr)
        ).collect()
    )
    assert [(row.spans, row.text) for row in rows] == [
        ([(1, 10**7)], "="),
        ([(2, 10**7)], "ab"),
    ]
    assert max_route_counts[0] < 400


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, {})).collect() == []
