"""Tests for source mixing: targets checked against exact fractions, and document sampling."""

import math
import re
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from regiocast.llm import mixing
from regiocast.llm.mixing import (
    MixtureBudget,
    measure_documents,
    mix_sources,
    plan_mixture,
)
from regiocast.llm.queries import source_mixture
from regiocast.runtime import session_settings, create_small_dataframe
from tests.llm.made_up import collect_by_id, documents, generate_text
from tests.support import get_executed_plan, sample_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def create_weights_df(spark, *rows):
    return create_small_dataframe(spark, rows, "source string, weight double")


def compute_capped_targets(sizes, weights):
    """Compute targets capped at 3x each source's size, redistributing the excess until all fit."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(map(weights.get, uncapped))
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def check_mixture(rows, texts, sources):
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text in texts.items()}
    source_sizes = Counter()
    for doc_id, size in sizes.items():
        source_sizes[sources[doc_id]] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        source_sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    assert set(rows) == set(texts)
    for doc_id, row in rows.items():
        source_size = source_sizes[sources[doc_id]]
        target = targets[sources[doc_id]]
        rate = Fraction(target, source_size) if source_size else 0
        assert row[1:4] == (
            sizes[doc_id],
            source_size,
            pytest.approx(float(target), rel=1e-12),
        )
        assert row.taken in (
            math.floor(rate) * sizes[doc_id],
            math.ceil(rate) * sizes[doc_id],
        )


def test_redistributes_excess_when_small_sources_reach_cap(spark, tmp_path):
    lengths = {"": 1, "B": 0, "a": 40, "b": 2500, "é": 3000}
    lengths |= {"\uffff": 50_000, "😀": 900, None: 20}
    sources = dict(enumerate([*lengths, "b", "b", "a", "B"]))
    texts = [
        *(generate_text(0, length) for length in lengths.values()),
        None,
        "",
        generate_text(0, 40),
        " \t\n",
    ]
    texts = dict(enumerate(texts))
    documents(spark, texts, source=sources.get).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    check_mixture(collect_by_id(source_mixture(spark, str(tmp_path))), texts, sources)


def test_source_mixture_matches_reference_on_sample_data(spark):
    docs_pdf = pd.read_parquet(f"{sample_dir('odd')}/documents.parquet").set_index(
        "doc_id"
    )
    result_df = source_mixture(spark, sample_dir("odd"))
    assert result_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    )
    check_mixture(
        collect_by_id(result_df), docs_pdf.text.to_dict(), docs_pdf.source.to_dict()
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_samples_nothing_when_corpus_has_no_words(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(row[:5] for row in source_mixture(spark, str(tmp_path)).collect())
    assert actual == [(doc_id, 0, 0, 0.0, 0) for doc_id in texts]


def test_upsamples_full_rows_and_drops_unweighted_sources(spark):
    sources = {1: "a", 2: None, 3: "unlisted", 4: "odd"}
    docs_df = documents(spark, dict.fromkeys(sources, "two words"), source=sources.get)
    invalid_weights = [("odd", weight) for weight in (None, -1.0, math.nan, math.inf)]
    weights_df = create_weights_df(
        spark, ("a", 1.0), ("a", 2.0), (None, 1.0), ("absent", 9.0), *invalid_weights
    )
    original_rows = collect_by_id(docs_df.where("doc_id IS NOT NULL").distinct())

    mixed_df = mix_sources(docs_df.withColumn("copy", lit("extra")), weights_df)
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    expected = [
        (*original_rows[doc_id], copy)
        for doc_id, copies in ((1, 3), (2, 1))
        for copy in range(copies)
    ]
    assert sorted(map(tuple, mixed_df.collect())) == expected
    assert (
        mix_sources(docs_df, weights_df, MixtureBudget(share=50, max_rate=4)).count()
        == 2 * 4
    )


@pytest.fixture
def hot_sizes(spark):
    docs_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id % 3 = 0, 'hot', string(id % 20)) AS source"
    )
    return measure_documents(docs_df, size=col("doc_id") % 7 + 1)


def test_sampling_approximates_targets_and_is_deterministic_per_seed(hot_sizes):
    weights_df = mixing.cyclic_weights(hot_sizes, (1, 2, 3))
    mixture = plan_mixture(hot_sizes, weights_df)
    for row in mixture.report().groupBy("source", "target").sum("taken").collect():
        assert row[-1] == pytest.approx(row.target, rel=0.08)
    sampled_df = mixture.draw(hot_sizes)
    assert sampled_df.exceptAll(mixture.draw(hot_sizes.repartition(13))).isEmpty()
    assert sampled_df.exceptAll(
        plan_mixture(hot_sizes, weights_df, MixtureBudget(1.2)).draw(hot_sizes)
    ).isEmpty()
    assert not sampled_df.exceptAll(
        plan_mixture(hot_sizes, weights_df, seed=1).draw(hot_sizes)
    ).isEmpty()


def test_uses_skew_join_when_sources_exceed_broadcast_limit(
    spark, hot_sizes, monkeypatch
):
    weights_df = mixing.cyclic_weights(hot_sizes, (1, 2))
    expected = sorted(plan_mixture(hot_sizes, weights_df).draw(hot_sizes).collect())
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_conf):
        sampled_df = plan_mixture(hot_sizes, weights_df).draw(hot_sizes)
        assert "skew=true" in get_executed_plan(sampled_df)
        assert sorted(sampled_df.collect()) == expected
