"""Tests for ConvNet gradients and for the language and toxicity classifiers on held-out texts."""

import random

import numpy as np
import pytest

from regiocast.llm.convnet import ConvNet, TokenWindows
from regiocast.llm.language import fit_language_model
from regiocast.llm.sampling import SampleLimits, sample_training_data
from regiocast.llm.tables import select_document_texts
from regiocast.llm.toxicity import find_best_threshold, fit_toxicity_model
from tests.llm.made_up import collect_by_id, documents, create_df_with_edge_cases, words

ALPHABETS = {"aa": "aeioulmnrst", "bb": "aeiouklmnrz", "cc": "αβγδεζηθ"}
# Synthetic placeholders for real insults.
INSULTS = ["grubnok", "zarflump", "snivvet"]


def test_windows_cover_every_token_and_overlap():
    tokens, offsets = TokenWindows.cut(
        np.arange(1, 9), np.array([0, 5, 5, 8]), length=3, overlap=1
    )
    assert tokens.tolist() == [[1, 2, 3, 4], [4, 5, 0, 0], [0, 0, 0, 0], [6, 7, 8, 0]]
    assert offsets.tolist() == [0, 2, 3, 4]


@pytest.mark.parametrize("length", [1, 4, 64])
def test_windowed_forward_pass_matches_naive_convolution(length):
    rng = np.random.default_rng(length)
    widths = (1, 2, 3, 3, 5)
    offsets = [0, 1, 1, 40, 47]
    network = ConvNet.around(rng.standard_normal((12, 3)), widths, 3, rng)
    network.bias += rng.standard_normal(5)
    tokens, expected = rng.integers(1, 12, 47), []
    for start, stop in zip(offsets, offsets[1:]):
        embedded, hidden = network.embedding[tokens[start:stop]], []
        for weights, width, bias in zip(network.kernel.T, widths, network.bias):
            patches = [embedded[i : i + width].ravel() for i in range(len(embedded))]
            pooled = max([0, *(patch @ weights[: len(patch)] for patch in patches)])
            hidden.append(max(pooled + bias, 0))
        exp_logits = np.exp(hidden @ network.readout + network.intercept)
        expected.append(exp_logits / exp_logits.sum())
    windows = TokenWindows.cut(
        tokens, np.array(offsets), length, overlap=max(widths) - 1
    )
    np.testing.assert_allclose(network.probabilities(windows), expected, rtol=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ConvNet.around(rng.standard_normal((12, 3)), (1, 2, 3, 3), 3, rng)
    network = ConvNet(
        **{name: param.astype(float) for name, param in vars(network).items()}
    )
    network.bias += 0.1
    windows = TokenWindows.cut(rng.integers(1, 12, 30), np.array([0, 4, 21, 30]), 5, 2)
    classes = np.array([2, 0, 1])

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(3), classes]).mean()

    for name, (rows, gradient) in network.gradients(windows, classes).items():
        weights = getattr(network, name)
        step = 1e-6 * gradient / np.linalg.norm(gradient)
        initial_loss = loss()
        weights[rows] += step
        assert loss() - initial_loss == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        ), name
        weights[rows] -= step


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    texts = {i: "copy" if i >= 200 else f"text {i:05}" for i in range(300)} | {
        7: "x" * 5000
    }
    labels = spark.createDataFrame(
        [(i, i < 12) for i in texts], "doc_id long, label boolean"
    )
    texts_df = select_document_texts(documents(spark, texts))
    sample = sample_training_data(
        texts_df, labels, SampleLimits(documents=100, text_bytes=500)
    )
    assert len(set(sample["text"].to_pylist())) == len(sample) == 50
    assert sum(sample["label"].to_pylist()) == 11


def test_predicts_language_of_held_out_texts(spark):
    def get_language(doc_id):
        return sorted(ALPHABETS)[doc_id % 3]

    texts = {i: " ".join(words(i, 30, ALPHABETS[get_language(i)])) for i in range(150)}
    train_df = documents(
        spark, texts, lambda doc_id: get_language(doc_id) if doc_id < 90 else None
    )
    model = fit_language_model(train_df, steps=150)
    texts |= {
        200: None,
        201: "",
        202: "12 + 3 = ½ !",
        203: f"{texts[0]} {texts[2] * 400}",
    }
    rows = collect_by_id(model.predict(documents(spark, texts, lambda _: "misleading")))

    assert all(rows[i].lang_pred == get_language(i) for i in range(90, 150))
    assert {rows[i][1:] for i in (200, 201, 202)} == {("und", 0.0)}
    assert rows[203].lang_pred == "cc" and 0.9 < rows[203].score <= 1
    assert model.predict(documents(spark, {})).collect() == []


def test_flags_toxic_held_out_texts(spark):
    vocabulary, texts = words("vocabulary", 800), {}
    for doc_id in range(400):
        rng = random.Random(doc_id)
        tokens = rng.choices(vocabulary, k=rng.randint(5, 200))
        if doc_id % 5 == 0:
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        texts[doc_id] = " ".join(tokens)
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [(301, None), (9999, 1)]
    labels = create_df_with_edge_cases(spark, labels, "doc_id long, toxic int")
    model = fit_toxicity_model(
        documents(spark, texts, lambda i: ("aa", None)[i % 2]), labels
    )
    texts |= {501: None, 502: "", 505: f"{texts[1]} " * 300 + "GRUBNOK!", 506: texts[1]}
    rows = collect_by_id(model.score(documents(spark, texts, lambda i: f"lang {i}")))

    assert all(row.flagged == (doc_id % 5 == 0) for doc_id, row in rows.items())
    assert rows[501].score == rows[502].score and rows[506].score == pytest.approx(
        rows[1].score
    )
    assert set(model.thresholds) == {"aa", None}
    assert model.score(documents(spark, {})).collect() == []


def test_threshold_deviates_from_default_only_as_needed_to_reduce_errors():
    is_toxic = np.arange(12) >= 6
    assert find_best_threshold(np.where(is_toxic, 0.3, 0.1), is_toxic) == pytest.approx(
        0.2
    )
    assert find_best_threshold(np.where(is_toxic, 0.7, 0.1), is_toxic) == 0.5
    assert find_best_threshold(np.array([0.1, 0.3]), np.array([False, True])) == 0.5


def test_models_without_training_data_return_default_predictions(spark):
    df = documents(spark, {1: "words"})
    labels = create_df_with_edge_cases(spark, [], "doc_id long, toxic int")
    assert fit_language_model(df).predict(df).first().lang_pred == "und"
    assert not fit_toxicity_model(df, labels).score(df).first().flagged


def test_toxicity_model_trains_on_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr("regiocast.llm.toxicity._SHARD_WORDS", 1 << 20, raising=False)
    # Each of 10,000 synthetic words appears in six texts; the odd-numbered words are toxic.
    df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "concat('word', id % 10000, ' own', id) AS text",
        "'aa' AS lang",
        "int(id % 2) AS toxic",
    )
    model = fit_toxicity_model(df, df)
    assert len(model.buckets) > 9900

    test_df = df.where("doc_id < 10000").selectExpr(
        "doc_id", "lang", "'word' || doc_id AS text"
    )
    assert model.score(test_df).where("flagged = (doc_id % 2 = 1)").count() > 9500
