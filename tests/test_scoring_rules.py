"""Tests for model selection with multiple scoring metrics in a single run."""

import threading

from regiocast.models.candidates import Ridge
from regiocast.plans import searches
from tests.support import sample_dir


def test_best_models_are_refitted_concurrently_after_first_metric(
    spark, store, monkeypatch
):
    original_train = searches.train
    barrier = threading.Barrier(2)
    completed_metrics = []

    def train_spy(*args):
        if (metric := args[-1].scoring) != "mse":
            assert completed_metrics == ["mse"]
            barrier.wait(timeout=30)
        result = original_train(*args)
        completed_metrics.append(metric)
        return result

    monkeypatch.setattr(searches, "train", train_spy)
    options = {"rules": ["mse", "r2", "mae"], "grid": [Ridge(1.0)]}
    actual = searches.train_any_label(spark, sample_dir("sf0.001"), store, **options)
    assert [row.scoring for row in actual.collect()] == options["rules"]
    assert store.model_log().count() == 3
