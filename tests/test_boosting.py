"""Tests that boosted ensembles reused across min_gain values match individually fitted ones."""

import numpy as np
import pytest
from pyspark import RDD

from regiocast.models.candidates import BoostedTrees
from regiocast.models.examples import LabelledDataset
from regiocast.models.ledger import FitCache
from regiocast.models.mllib import BYTES_PER_BLOCK, CHECKPOINT_INTERVAL
from regiocast.models.search import cross_validate
from tests.support import count_jobs


@pytest.fixture(scope="module")
def examples(spark):
    """Return two 40-row folds where the first stump cuts the error by 1,000, the second by 10."""
    df = spark.range(80).selectExpr(
        "id",
        "false AS is_test",
        "int(getbit(id, 0)) AS fold",
        "double(getbit(id, 1)) AS strong",
        "double(getbit(id, 2)) AS weak",
        "10 * strong + weak + fold AS y",
    )
    return LabelledDataset.of(df, ["id"], ["strong", "weak"], "y", reread=True)


@pytest.fixture
def grown(monkeypatch):
    """Spy on BoostedTrees.fit and return a list that records the candidate of each call."""
    calls, fit = [], BoostedTrees.fit
    monkeypatch.setattr(
        BoostedTrees, "fit", lambda self, ds: calls.append(self) or fit(self, ds)
    )
    return calls


@pytest.mark.parametrize("rule", ["mse", "mae"])
def test_refits_only_when_min_gain_prevents_a_split(examples, grown, rule):
    grid = [
        BoostedTrees(trees, gain, depth=1) for gain in (5, 0.5, 100) for trees in (1, 2)
    ]
    scores = cross_validate(examples, grid, [rule])
    assert (
        sorted((c.min_gain, c.trees) for c in grown) == [(0.5, 2)] * 2 + [(100, 2)] * 2
    )

    for score in scores:
        model = score.candidate.fit(examples.without(0))
        expected = examples.within(0).scores(model, [rule])[rule]
        assert score.folds[0][rule].held_out == pytest.approx(expected)
    assert scores[1].cv_mse == scores[3].cv_mse < scores[5].cv_mse


def test_smaller_ensemble_is_not_reused_for_larger_one(examples, grown):
    small = BoostedTrees(1, 0.5, depth=1)
    large = BoostedTrees(2, 5, depth=1)
    small_score, large_score = cross_validate(examples, [small, large])
    assert (
        grown == [small, small, large, large]
        and large_score.cv_mse < small_score.cv_mse
    )


def test_shared_fits_are_cached_for_every_candidate(examples, grown, store):
    grid = [BoostedTrees(2, gain, depth=1) for gain in (0.5, 1, 2)]
    scores = cross_validate(examples, grid, ledger=FitCache.of(store, examples))
    assert (
        cross_validate(examples, grid[1:], ledger=FitCache.of(store, examples))
        == scores[1:]
    )
    assert grown == [grid[0], grid[0]]


def test_single_block_job_count_is_independent_of_tree_count(spark, examples):
    def count_fit_jobs(n_trees):
        return count_jobs(spark, lambda: BoostedTrees(n_trees).fit(examples))

    assert count_fit_jobs(50) == count_fit_jobs(1)


def test_multi_block_fit_matches_single_block_fit(spark):
    df = spark.range(500).selectExpr(
        "id",
        "false AS is_test",
        "0 AS fold",
        "sin(id) AS a",
        "cos(3 * id) AS b",
        "a * b + a AS y",
    )
    dataset = LabelledDataset.of(df, ["id"], ["a", "b"], "y")
    candidate = BoostedTrees(4, 0.5, depth=3)
    expected = candidate.fit(dataset).fitted.trees
    settings = {BYTES_PER_BLOCK[0]: 4000, CHECKPOINT_INTERVAL[0]: 2}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert candidate.fit(dataset).fitted.trees == expected
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert min(tree.least_gain for tree in expected) >= 0.5


def test_blocks_are_persisted_deserialized(spark, examples, monkeypatch):
    levels, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda rdd, lvl: levels.append(lvl) or persist(rdd, lvl)
    )
    spark.conf.set(BYTES_PER_BLOCK[0], 800)
    try:
        BoostedTrees(2, depth=1).fit(examples)
    finally:
        spark.conf.unset(BYTES_PER_BLOCK[0])
    assert [level.deserialized for level in levels] == [True, True]
