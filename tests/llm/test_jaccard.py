"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiocast.llm import jaccard
from regiocast.llm.jaccard import SimilarityConfig, jaccard_components
from regiocast.llm.overlaps import overlap_counts, threshold_jaccard_matrix
from tests.llm.made_up import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    words,
)


def brute_force_clusters(texts, shingle_size, percent):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * len(shingles[left] | shingles[right]):
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return {doc_id: (len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in texts}


def make_corpus():
    base = generate_text("base", 200)
    long_text = generate_text("long", 6000)
    chain_words = words("run", 400)
    texts = [base, None, "", " \n", "One", "one", "one two", "ONE\ttwo", "É", "é"]
    texts += [base, base.replace(" ", "\n"), long_text, replace_words(long_text, 0, 40)]
    texts += [replace_words(base, seed, 1 + seed % 6) for seed in range(50)]
    # A chain where only adjacent texts are similar, then pairs at and just below the threshold.
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 150, 5)]
    texts += [" ".join(words("edge", 102)[:count]) for count in (102, 92)]
    texts += [" ".join(words("under", 102)[:count]) for count in (102, 91)]
    texts += [
        f"{generate_text('common', 50)} {generate_text(seed, 30)}" for seed in range(20)
    ]
    # Texts sharing a template; only some of those with few unique words are similar.
    texts += [
        f"{generate_text('form', 100)} {generate_text(f'own {i}', 2 + i % 19)}"
        for i in range(40)
    ]
    return {(37 * i) % 1009 - 20: text for i, text in enumerate(texts)}


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=30))
def test_overlap_and_jaccard_matrices_match_set_operations(sets):
    rows = [np.array(sorted(elements), np.uint64) for elements in sets]
    assert overlap_counts(rows).tolist() == [[len(a & b) for b in sets] for a in sets]
    expected = [[100 * len(a & b) >= 60 * len(a | b) for b in sets] for a in sets]
    assert threshold_jaccard_matrix(rows, 60).tolist() == expected


@pytest.mark.parametrize(
    ("size", "percent", "band_rows"), [(3, 90, 256), (3, 90, 2), (5, 80, 6)]
)
def test_components_match_brute_force(spark, size, percent, band_rows):
    texts = make_corpus()
    rows = collect_by_id(
        jaccard_components(
            documents(spark, texts), SimilarityConfig(size, percent), band_rows
        )
    )
    actual = {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in rows.items()
    }
    assert actual == brute_force_clusters(texts, size, percent)


def test_scales_linearly_with_shared_template_and_near_duplicates(spark, monkeypatch):
    row_counts = []
    original_band_pairs = jaccard._band_pairs

    def spy_band_pairs(*args):
        operands_df = original_band_pairs(*args)
        row_counts.append(operands_df.count())
        return operands_df

    monkeypatch.setattr(jaccard, "_band_pairs", spy_band_pairs)
    for num_docs in (300, 1200):
        texts = {
            i: f"{generate_text('template', 200)} {generate_text(i, 15)}"
            for i in range(num_docs)
        }
        texts[-1] = f"{texts[5]} more"
        components_df = jaccard_components(
            documents(spark, texts), SimilarityConfig(3, 90), band_rows=32
        )
        assert components_df.where("doc_id <> component_id").collect() == [(5, 213, -1)]
    assert row_counts[1] <= 5 * row_counts[0] and row_counts[1] <= 5 * 1200


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, {})).collect() == []
