"""Tests for pipeline stages on synthetic cases and for queries on the sample tables."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer
from regiocast.llm import queries
from regiocast.llm.tokens import tokenizer_path
from tests.llm import test_jaccard, test_quality, test_repeats
from tests.llm.made_up import collect_by_id, documents, generate_text
from tests.support import sample_dir

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


@pytest.fixture
def corpus_dir(tmp_path):
    pd.DataFrame({"item_id": [1], "text": [ITEM]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def sample(table_name):
    return pd.read_parquet(f"{sample_dir('odd')}/{table_name}.parquet")


def test_text_queries_match_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.001")
    texts = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    deduped_rows = collect_by_id(queries.repeated_substrings(spark, data_dir))
    for doc_id, (size, spans, retained) in test_repeats.brute_force_repeats(
        texts, 100
    ).items():
        assert deduped_rows[doc_id][1:] == (
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
    for doc_id, row in collect_by_id(queries.quality_verdicts(spark, data_dir)).items():
        assert test_quality.measures(texts[doc_id]).items() <= row.asDict().items()
    clusters = collect_by_id(queries.near_duplicate_groups(spark, data_dir))
    assert {
        doc_id: row[1:] for doc_id, row in clusters.items()
    } == test_jaccard.brute_force_clusters(texts, 3, 90)

    benchmark_items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    flagged_df = queries.benchmark_contamination(spark, data_dir).where("score = 1")
    assert contaminated_ids and contaminated_ids <= set(collect_by_id(flagged_df))

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected_pieces = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected_pieces += [
            (doc_id, i, 2048 * i, len(piece), zlib.crc32(piece)) for i, piece in pieces
        ]
    packed_df = queries.packed_sequences(spark, data_dir)
    actual_pieces = packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32"
    ).collect()
    assert sorted(actual_pieces) == sorted(expected_pieces)


def test_sample_pages_round_trip_through_warc(spark):
    rows = collect_by_id(queries.archived_pages(spark, sample_dir("odd")), "page_id")
    first_id_by_payload = {}
    for page_id, html in (
        sample("pages").sort_values("page_id")[["page_id", "html"]].to_numpy()
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        assert rows[page_id][1:] == (len(payload), digest, *type_and_ref)
        first_id_by_payload.setdefault(payload, page_id)


def test_detects_base_license_phrases_in_sample_data(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    phrases["cc by nc"] = "cc-by-nc"
    rows = collect_by_id(queries.license_labels(spark, sample_dir("odd")))
    for doc_id, text in sample("documents")[["doc_id", "text"]].to_numpy():
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        label_by_offset = {
            i: label
            for i in range(len(words))
            for phrase, label in phrases.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        labels = sorted(set(label_by_offset.values()))
        assert rows[doc_id][1:6] == (
            len(words),
            len(label_by_offset),
            *offset_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(rows[doc_id].labels.split(","))


def test_classifier_metrics_on_held_out_sample_data(spark):
    languages = queries.document_languages(spark, sample_dir("odd")).toPandas()
    languages = languages[languages.held_out].merge(sample("documents")).dropna()
    assert (languages.lang_pred == languages.lang).mean() > 0.98
    scores = queries.toxicity_scores(spark, sample_dir("odd")).toPandas()
    scores = scores[scores.held_out].merge(sample("labels")).dropna()
    assert (scores.predicted == scores.toxic).mean() > (scores.toxic == 0).mean()
    assert scores.toxic[scores.predicted == 1].mean() > 0.8
