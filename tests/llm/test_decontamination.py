"""Tests for Smith-Waterman alignment and for detecting benchmark items injected into documents."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from regiocast.llm.decontamination import (
    align_items,
    find_contamination,
    smith_waterman,
)
from regiocast.llm.tables import stored
from tests.llm.made_up import (
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    create_df_with_edge_cases,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=15)
BENCHMARK_ITEM = generate_text("item", 40)


def items(spark, rows):
    return create_df_with_edge_cases(spark, rows, "item_id long, text string")


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_textbook_recurrence(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert smith_waterman(np.array(item), np.array(passage))[0] == scores.max()


def test_flags_verbatim_and_edited_copies_but_not_clean_texts(spark):
    tokens = BENCHMARK_ITEM.split()
    contaminated = [
        BENCHMARK_ITEM,
        f"{generate_text(1, 20_000)} {BENCHMARK_ITEM}",
        "“" + ",\n".join(tokens).upper() + "”",
        f"{generate_text(2, 50)} {replace_words(BENCHMARK_ITEM, 2, 9)} {generate_text(3, 50)}",
        " ".join([*tokens[:12], generate_text(4, 5), *tokens[12:25], *tokens[30:]]),
        *(f"{generate_text(seed, 10)} {BENCHMARK_ITEM}" for seed in range(100, 160)),
    ]
    clean = [
        None,
        "",
        "ok",
        generate_text(5, 500),
        f"{generate_text(6, 30)} {' '.join(tokens[:7])}",
    ]
    clean.append(" ".join(reversed(tokens)))
    docs_df = documents(spark, dict(enumerate(contaminated + clean)))
    benchmark_df = items(
        spark,
        [
            (8, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (1, None),
            (2, "no"),
            (3, generate_text("other", 20)),
        ],
    )
    rows = collect_by_id(find_contamination(docs_df, benchmark_df))

    assert [rows[doc_id].item_id for doc_id in sorted(rows)] == [8] * len(
        contaminated
    ) + [None] * len(clean)
    assert all(row.contaminated == (row.item_id == 8) for row in rows.values())
    assert [rows[doc_id].score for doc_id in (0, 1, 2, 4)] == [
        1,
        1,
        1,
        (2 * 35 - 10) / 80,
    ]
    alignment_df = align_items(docs_df, benchmark_df).where(
        "doc_id = 1 AND item_id = 8"
    )
    assert [row.last_word for row in alignment_df.collect()] == [20_039]


def test_full_benchmark_dump_is_aligned_in_short_passages(spark, monkeypatch):
    texts = [generate_text(f"item {i}", 20) for i in range(400)]
    max_lengths = []

    def spy_stored(df, purpose):
        if "words" in df.columns:
            max_lengths.extend(df.selectExpr("max(length(words)) DIV 8").first())
        return stored(df, purpose)

    monkeypatch.setattr("regiocast.llm.decontamination.stored", spy_stored)
    dump_df = documents(spark, {1: "\nQuestion: ".join(texts)})
    alignments = align_items(dump_df, items(spark, list(enumerate(texts)))).collect()
    assert sorted(map(tuple, alignments)) == [
        (1, i, 1.0, 21 * i + 19) for i in range(400)
    ]
    assert max(max_lengths) <= 9 * 20


def test_detects_short_items_and_items_without_spaces(spark):
    question = "下列哪一项是光合作用的主要产物？"
    rare_phrase = generate_text("rare", 2)
    filler = "of the " * 40
    benchmark_df = items(
        spark, [(1, question), (2, rare_phrase), (3, "of the"), (4, "ok")]
    )
    item_id_by_text = {
        question: 1,
        f"请回答，{question.replace('主要', '重要')}答案是氧气。": 1,
        f"{generate_text(1, 30)} {rare_phrase.upper()}! {generate_text(2, 30)}": 2,
        "Of the...": 3,
        "ok": 4,
        "今天的天气很好，我们一起去公园散步。": None,
        f"{generate_text(3, 30)} {filler} {rare_phrase.split()[0]}": None,
    }
    rows = collect_by_id(
        find_contamination(
            documents(spark, dict(enumerate(item_id_by_text))), benchmark_df
        )
    )
    assert [rows[doc_id].item_id for doc_id in sorted(rows)] == list(
        item_id_by_text.values()
    )


def test_common_phrase_does_not_cause_cartesian_product(spark):
    common_phrase = "which of the following"
    texts = {
        i: f"{generate_text(i, 20)} {common_phrase} {generate_text(-i - 1, 20)}"
        for i in range(200)
    }
    item_rows = [
        (i, f"{common_phrase} {generate_text(f'item {i}', 1)}") for i in range(200)
    ]
    docs_df = documents(spark, texts | {-1: item_rows[77][1]})
    benchmark_df = items(spark, item_rows)
    alignments = align_items(docs_df, benchmark_df).collect()
    assert len(alignments) <= 2 * 4 * len(texts) and (-1, 77, 1.0, 4) in alignments
    assert align_items(docs_df, benchmark_df, min_score=0.9).collect() == [
        (-1, 77, 1.0, 4)
    ]


def test_recall_against_brute_force_alignment(spark):
    rng = random.Random(0)
    vocabulary = list(dict.fromkeys(words("vocabulary", 1500)))
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def sample_tokens(count):
        return rng.choices(range(len(vocabulary)), weights, k=count)

    def to_text_rows(sequences):
        return [
            (i, " ".join(vocabulary[n] for n in tokens))
            for i, tokens in enumerate(sequences)
        ]

    def add_noise(item, edit_rate):
        edits = ([], sample_tokens(1), sample_tokens(2))
        return [
            n
            for word in item
            for n in (rng.choice(edits) if rng.random() < edit_rate else [word])
        ]

    item_tokens = [sample_tokens(rng.randint(12, 60)) for _ in range(25)]
    doc_tokens = [
        sample_tokens(40)
        + add_noise(item_tokens[i % 25], i % 12 / 16)
        + sample_tokens(40)
        for i in range(300)
    ]
    best_scores = [
        max(
            smith_waterman(np.array(item), np.array(doc))[0] / 2 / len(item)
            for item in item_tokens
        )
        for doc in doc_tokens
    ]
    docs_df = documents(spark, dict(to_text_rows(doc_tokens)))
    result_df = find_contamination(docs_df, items(spark, to_text_rows(item_tokens)))
    flagged = {
        row.doc_id: row.score for row in result_df.where("contaminated").collect()
    }
    assert all(score == best_scores[doc_id] for doc_id, score in flagged.items())
    assert len(flagged) >= 0.95 * sum(score >= 0.4 for score in best_scores) > 150


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, {}), items(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, {1: BENCHMARK_ITEM}), items(spark, [])
    )
    assert list(map(tuple, result_df.collect())) == [(1, False, 0.0, None)]
