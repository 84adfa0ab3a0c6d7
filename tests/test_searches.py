"""Tests for resumable model searches and searches with configurable labels and scoring metrics."""

import json
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from regiocast.cli import main
from regiocast.models.candidates import BoostedTrees, Candidate, Ridge
from regiocast.models.examples import LabelledDataset
from regiocast.models.grids import SHORT_GRID
from regiocast.models.ledger import FitCache
from regiocast.models.scoring import METRICS
from regiocast.models.search import IncompleteSearchError, cross_validate
from regiocast.models.split import TrainTestSplit
from regiocast.plans import forecasting, searches, stages
from regiocast.plans.history_sql import HISTORY_PANEL
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    FeatureRecipe,
    prepare_training_panels,
)
from regiocast.plans.preparation_sql import FUTURE_FEATURES, PREPARED_FEATURES
from regiocast.plans.training import TrainingConfig
from regiocast.runtime import create_small_dataframe
from tests.brute_force import get_reference_fits, load_municipal_rows, split_train_test
from tests.support import column_values, run_sql, sample_dir

KEYS = ["codering_regio", "jaar"]
EXACT_GRID = [candidate for candidate in SHORT_GRID if candidate.family != "boosted"]


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(90).selectExpr(
        "id", "sin(id) AS x", "cos(id) AS z", "sin(id) + id % 2 AS y"
    )
    return TrainTestSplit(folds=3).assign(df, ["id"])


def make_examples(df, features=("x",), label="y"):
    return LabelledDataset.of(df, ["id"], features, label)


def test_completed_fits_are_not_recomputed_after_failure(table, store):
    fitted_folds, failing_folds = [], {2}

    @dataclass(frozen=True)
    class FlakyCandidate(Candidate):
        family = "fragile"

        def fit(self, dataset):
            [fold] = {0, 1, 2} - set(dataset.folds)
            if fold in failing_folds:
                raise ConnectionError("The cluster went away")
            fitted_folds.append(fold)
            return Ridge(1.0).fit(dataset)

    dataset = make_examples(table)
    grid = [FlakyCandidate(), Ridge(1.0)]
    with pytest.raises(ConnectionError):
        cross_validate(dataset, grid, ledger=FitCache.of(store, dataset))
    failing_folds.clear()
    flaky_score, ridge_score = cross_validate(
        dataset, grid, ledger=FitCache.of(store, dataset)
    )
    assert sorted(fitted_folds) == [0, 1, 2] and flaky_score.cv_mse == pytest.approx(
        ridge_score.cv_mse
    )
    assert ridge_score == cross_validate(dataset, grid[1:])[0]


def test_cache_hit_requires_same_rows_features_label_folds_and_candidate(table, store):
    dataset, grid = make_examples(table), [Ridge(1.0)]
    cache = FitCache.of(store, dataset)
    cross_validate(dataset, grid, ledger=cache)

    def count_cache_hits(variant):
        return len(FitCache.of(store, variant).finished(grid))

    def modify_row(column, value):
        is_target_row = col("id") == dataset.within(0).rows.first().id
        return make_examples(
            table.withColumn(column, when(is_target_row, value).otherwise(col(column)))
        )

    assert (
        count_cache_hits(make_examples(table.where("NOT is_test").repartition(5))) == 3
    )
    variants = [
        modify_row("x", 0.5),
        modify_row("y", 0.5),
        modify_row("fold", 1),
        modify_row("id", 999),
    ]
    variants += [
        modify_row("is_test", True),
        make_examples(table, ["z"]),
        make_examples(table, label="z"),
    ]
    assert [count_cache_hits(variant) for variant in variants] == [0] * 7
    assert not cache.finished([Ridge(2.0)]) and not cache.finished(grid, ["median_ae"])


def test_truncated_cache_entry_is_ignored_and_read_only_store_is_unchanged(
    table, store
):
    dataset, grid = make_examples(table), [Ridge(1.0)]
    cache = FitCache.of(store, dataset)
    for fold in (0, 1):
        with pytest.raises(IncompleteSearchError, match=f"lacks {2 - fold} fits"):
            cross_validate(dataset, grid, ledger=cache, only_folds=[fold])
    # Truncate the second entry to simulate a crash on a file system without atomic renames.
    entry_path = Path(cache.folder.children()[1].path)
    entry_path.write_text(entry_path.read_text()[:-9])
    entry_path.with_name("9.json").write_text(entry_path.read_text())

    read_only_cache = FitCache.of(replace(store, saving=False), dataset)
    assert cross_validate(dataset, grid, ledger=read_only_cache) == cross_validate(
        dataset, grid
    )
    assert list(cache.finished(grid)) == [(grid[0], 0)]
    cross_validate(dataset, grid, ledger=FitCache.of(store.with_note("later"), dataset))
    assert [fit.note for fit in cache.finished(grid).values()] == [
        "run",
        "later",
        "later",
    ]


def test_resumed_search_scores_match_uninterrupted_search(spark, store):
    data_dir = sample_dir("sf0.01")
    fit_fns = get_reference_fits()
    grid = [*EXACT_GRID, BoostedTrees(2), BoostedTrees(3)]
    actual = searches.resume_model_search(spark, data_dir, store, grid).toPandas()

    assert (
        len(actual) == 22 * 5
        and (actual.run_no == np.where(actual.fold < 2, 2, 3)).all()
    )
    splits_by_fold = {
        fold: split for fold, *split in load_municipal_rows(data_dir).splits(5)
    }
    for row in actual[actual.family != "boosted"].itertuples():
        train, validation = splits_by_fold[row.fold]
        expected = validation.mse(fit_fns[row.family, row.param](train.x, train.y))
        assert (row.n_held_out, row.held_out_mse) == (
            len(validation.y),
            pytest.approx(expected),
        )
    mean_scores = actual.groupby(["family", "param", "trees"]).mean()
    assert mean_scores.held_out_mse[mean_scores.is_best > 0].tolist() == [
        mean_scores.held_out_mse.min()
    ]
    labels_by_note = {
        row.personal_note: row.y_value for row in store.model_log().collect()
    }
    assert labels_by_note == {
        "run_other": "clienten",
        "run_resumed": "clientenper1000inwoners",
    }


def test_custom_label_supports_all_metrics_and_forecasting(spark, store):
    data_dir = sample_dir("sf0.01")
    label = "nettoarbeidsparticipatie"
    fit_fns = get_reference_fits()
    features = list(DEFAULT_RECIPE.selected)
    history = run_sql(HISTORY_PANEL, data_dir).to_pandas()
    pdf = (
        run_sql(PREPARED_FEATURES, data_dir).to_pandas().merge(history[[*KEYS, label]])
    )
    rows = split_train_test(
        pdf.dropna(subset=[label, *features]), features, label, KEYS
    )
    actual = searches.train_any_label(
        spark, data_dir, store, grid=EXACT_GRID
    ).toPandas()

    assert set(zip(actual.n_train, actual.n_test)) == {
        (len(rows.training.y), len(rows.test.y))
    }
    for key, group in actual.groupby(["family", "param"]):
        fold_scores = [
            val.scores(fit_fns[key](train.x, train.y))
            for _, train, val in rows.splits(5)
        ]
        expected = {
            metric: np.mean([scores[metric] for scores in fold_scores])
            for metric in METRICS
        }
        assert dict(zip(group.scoring, group.cv_score)) == pytest.approx(expected)
    for metric in METRICS:
        group = actual[actual.scoring == metric]
        [best] = group[group.is_best | group.test_score.notna()].itertuples()
        model = fit_fns[best.family, best.param](rows.training.x, rows.training.y)
        assert best.cv_score == (
            group.cv_score.max() if metric == "r2" else group.cv_score.min()
        )
        assert best.test_score == pytest.approx(rows.test.scores(model)[metric])
    model_log = {
        row.scoring: row
        for row in store.model_log().where(col("y_value") == label).collect()
    }
    cache_entries = [
        json.loads(file.read_text()) for file in Path(store.root).glob("fits/*/*.json")
    ]
    assert set(model_log) == set(METRICS) and {
        entry["note"] for entry in cache_entries
    } == {"run_mse"}

    result = forecasting.run(
        store, data_dir, process="predict", model_name=model_log[metric].output_name
    )
    future_features = (
        run_sql(FUTURE_FEATURES, data_dir)
        .to_pandas()
        .sort_values(KEYS)[features]
        .dropna()
    )
    predictions = column_values(
        result.forecast.dropna(subset="prediction"), "prediction", *KEYS
    )
    assert predictions == pytest.approx(model(future_features.to_numpy()))


def test_label_is_never_imputed_or_used_as_feature(spark):
    history = create_small_dataframe(
        spark,
        [
            ("a", year, 1.0, 1.0, 8.0, None if year == 2 else 2.0, 4.0, "x")
            for year in range(5)
        ],
        "codering_regio string, jaar int, clienten double, clientenper1000inwoners double, "
        "size double, part double, other double, name string",
    )
    shares = {"size": ["part", "other"], "part": ["size"]}
    recipes = [
        FeatureRecipe(shares, scaled=None),
        FeatureRecipe(shares, ["part"], ["part", "relative_other"]),
    ]
    full_panel, selected_panel = prepare_training_panels(history, recipes, label="part")
    assert full_panel.preparation.features == ["size", "other", "relative_other"]
    assert selected_panel.preparation.features == ["relative_other"]
    assert column_values(selected_panel.table, "part", "jaar") == [2, 2, None, 2, 2]
    for label in ("absent", "name", "jaar", "size"):
        with pytest.raises(ValueError, match=f"label {label}"):
            prepare_training_panels(
                history, [FeatureRecipe(scaled=["size"])], label=label
            )
    with pytest.raises(ValueError, match="accuracy"):
        TrainingConfig(scoring="accuracy")


def test_cli_assembles_panel_and_resumes_partial_search(store, capsys):
    main(
        [
            "run",
            "--store",
            store.root,
            "--data",
            sample_dir("sf0.001"),
            "--process",
            "assemble",
        ]
    )
    cli_args = "--process train --source saved --grid linear --label koopwoningen --scoring mae"
    command = ["run", "--store", store.root, *cli_args.split()]
    main([*command, "--only-folds", "0", "--note", "first"])
    assert "still lacks" in capsys.readouterr().out and not store.model_names(
        stages.BEST_MODEL
    )
    main(command)
    assert store.model_log().select("y_value", "scoring").collect() == [
        ("koopwoningen", "mae")
    ]
