"""End-to-end tests for model training and forecasting on the municipal panel."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from regiocast.models.candidates import BoostedTrees, KNeighbours
from regiocast.models.grids import RIDGE_GRID
from regiocast.models.trained import Preprocessor
from regiocast.operators.columns import MissingColumnsError
from regiocast.operators.fill import FillRule
from regiocast.plans import districts, forecasting, stages, training
from regiocast.plans.districts_sql import DISTRICT_SHARES
from regiocast.plans.history_sql import HISTORY_MEASURES, HISTORY_PANEL
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    FeatureRecipe,
    prepare_training_panels,
    prepare_features,
)
from regiocast.plans.preparation_sql import FUTURE_FEATURES
from regiocast.runtime import create_small_dataframe
from regiocast.vocabulary import COUNTS, RATES
from tests.brute_force import (
    PENALTIES,
    Rows,
    get_reference_fits,
    knn,
    lasso,
    load_municipal_rows,
    nearest,
    ridge,
    read_source_rows,
    split_train_test,
)
from tests.support import (
    assert_same_rows,
    column_values,
    run_sql,
    sample_dir,
    write_sources,
)

KEYS = ["codering_regio", "jaar"]


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def rows(data_dir):
    return load_municipal_rows(data_dir)


def expected_forecast(data_dir, model, *tags):
    future = run_sql(FUTURE_FEATURES, data_dir).to_pandas()
    x = future[list(DEFAULT_RECIPE.selected)].to_numpy()
    predictions = [
        None if np.isnan(row).any() else round(value) for row, value in zip(x, model(x))
    ]
    keys = future[[*KEYS, "gemeentenaam"]].itertuples(index=False)
    return [(*key, *tags, value) for key, value in zip(keys, predictions)]


def fit_best_ridge(rows):
    alpha = min(
        PENALTIES, key=lambda alpha: rows.validate(partial(ridge, alpha=alpha), 5)[0]
    )
    return ridge(rows.training.x, rows.training.y, alpha), alpha


def test_preprocessing_imputes_features_but_not_targets(spark):
    history = create_small_dataframe(
        spark,
        [
            ("a", 1, None, None, 10.0, None, None),
            ("a", 2, 1.0, 1.0, None, 2.0, None),
            ("a", 3, None, None, 30.0, 6.0, 1.0),
            ("b", 1, 2.0, 2.0, 0.0, 4.0, 1.0),
        ],
        "codering_regio string, jaar int, clienten double, clientenper1000inwoners double, "
        "size double, part double, sparse double",
    )
    recipes = [
        FeatureRecipe({"size": ["part"]}, scaled=["part", "sparse"]),
        FeatureRecipe(
            scaled=["part"], fill=FillRule(direction="both"), standardize=True
        ),
    ]
    range_scaled, standardized = prepare_training_panels(history, recipes)
    imputed = np.array([2.0, 2.0, 6.0, 4.0])
    z_scores = (imputed - imputed.mean()) / imputed.std()
    assert column_values(standardized.table, "part", *KEYS) == pytest.approx(z_scores)
    assert range_scaled.preparation.features == ["part", "relative_part"]
    assert_same_rows(
        range_scaled.table,
        [
            ("a", 1, None, None, 0.5, 0.4),
            ("a", 2, 1.0, 1.0, 0.0, 0.1),
            ("a", 3, None, None, 1.0, 0.2),
            ("b", 1, 2.0, 2.0, 0.5, None),
        ],
    )
    for required_col in ("sparse", "absent", "clienten"):
        with pytest.raises(MissingColumnsError, match=required_col):
            prepare_training_panels(history, [FeatureRecipe({"size": [required_col]})])


def test_fitted_preprocessor_is_saved(spark, store):
    prepare_features(spark, sample_dir("sf0.001"), store)
    saved = store.load_model(stages.PREPARATION, Preprocessor)
    assert (
        set(saved.inputs) == set(saved.steps[0].values) == set(DEFAULT_RECIPE.required)
    )


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_knn_regression_matches_brute_force(spark, sample):
    rows = load_municipal_rows(sample_dir(sample))
    expected = []
    for k in (3, 5, 11, 19):
        indices, distances = nearest(rows.test.x, rows.training.x, k)
        keys = rows.test.frame[KEYS].to_numpy()
        results = zip(keys, rows.training.y[indices].mean(1), distances[:, -1])
        expected += [
            (*key, k, mean, max_distance) for key, mean, max_distance in results
        ]
    assert_same_rows(training.knn_regression(spark, sample_dir(sample)), expected)


def test_knn_regression_returns_nulls_for_empty_training_set(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    test_keys = set(
        load_municipal_rows(data_dir).test.frame[KEYS].itertuples(index=False)
    )
    names = ("care_use", "key_figures", "households", "population")
    sources = {name: read_source_rows(data_dir, name) for name in names}
    for row in sources["care_use"]:
        if ((row["codering"] or "").strip(), row["jaar"]) not in test_keys:
            row["clientenper1000inwoners"] = None
    actual = training.knn_regression(
        spark, write_sources(tmp_path, **sources), sizes=[1, 2]
    )
    assert_same_rows(
        actual, [(*key, k, None, None) for key in test_keys for k in (1, 2)]
    )


def test_full_grid_search_matches_reference(spark, data_dir, rows, store):
    fits = get_reference_fits()

    scores = training.train_models(spark, data_dir, store).collect()

    cv_rmse = {(s.family, s.param): s.cv_rmse for s in scores if s.family != "boosted"}
    assert cv_rmse == pytest.approx(
        {name: rows.validate(fit, 5)[0] for name, fit in fits.items()}
    )
    assert len({score[:3] for score in scores}) == 35
    boosted = (
        store.load_latest(stages.FOLD_SCORES)
        .table.where("family = 'boosted'")
        .toPandas()
    )
    assert boosted.fitted_mse.max() < 0.1 * cv_rmse["linear", 0] ** 2
    assert (
        min(s.cv_rmse for s in scores if s.family == "boosted")
        < 1.25 * cv_rmse["linear", 0]
    )
    [best] = [score for score in scores if score.is_best or score.test_rmse is not None]
    assert best.cv_rmse == min(score.cv_rmse for score in scores)
    assert store.load_latest(stages.FOLD_SCORES).n_rows == 35 * 5
    [logged] = store.model_log().collect()
    assert (logged.model, logged.test_rmse, logged.number_of_features) == (
        best[0],
        best[-1],
        9,
    )
    assert [logged.input_name] == store.snapshot_names(stages.PREPARED)


def test_feature_set_comparison_matches_reference(spark, data_dir, rows, store):
    history = run_sql(HISTORY_PANEL, data_dir).to_pandas().set_index(KEYS).sort_index()
    cols = [name for name in HISTORY_MEASURES if history[name].isna().mean() <= 0.25]
    imputed = (
        history[cols]
        .groupby(level=0, group_keys=False)
        .apply(lambda pdf: pdf.interpolate())
    )
    imputed = imputed.fillna(imputed.mean())
    scaled = ((imputed - imputed.min()) / (imputed.max() - imputed.min())).fillna(0)
    features_pdf = rows.frame.join(scaled, on=KEYS)
    feature_sets = {
        "no_relative": cols,
        "all": cols + rows.features,
        "default": rows.features,
        "minimum": [
            name for name in training.FEATURE_SETS["minimum"].scaled if name in cols
        ],
    }
    expected = []
    for name, features in feature_sets.items():
        ds = Rows(features_pdf, features, rows.label)
        for alpha in PENALTIES:
            fit = partial(ridge, alpha=alpha)
            errors = (
                ds.validate(fit, 5)[0],
                ds.test.rmse(fit(ds.training.x, ds.training.y)),
            )
            expected.append(
                (name, alpha, len(features), *errors, alpha == fit_best_ridge(ds)[1])
            )

    assert_same_rows(
        training.compare_feature_sets(spark, data_dir, store), expected, 1e-7
    )
    assert len(store.snapshot_names(stages.PREPARED)) == store.model_log().count() == 4


def test_district_models_match_reference(spark, data_dir, store):
    features = [*COUNTS, *RATES]
    label = "percentageclienten"
    pdf = run_sql(DISTRICT_SHARES, data_dir).to_pandas().dropna(subset=label)
    dataset = split_train_test(pdf, features, label, KEYS)
    centred = (
        dataset.frame[features] - dataset.training.frame[features].mean()
    ).fillna(0)
    dataset.frame[features] = centred / centred[~dataset.frame.is_test].std(ddof=0)
    model, best_alpha = fit_best_ridge(dataset)
    expected = []
    for alpha in PENALTIES:
        cv_rmse, _ = dataset.validate(partial(ridge, alpha=alpha), 5)
        test_rmse = dataset.test.rmse(model) if alpha == best_alpha else None
        expected.append(("ridge", alpha, 0, cv_rmse, alpha == best_alpha, test_rmse))
    assert_same_rows(
        districts.train_district_models(spark, data_dir, store, RIDGE_GRID), expected
    )
    assert store.model_log().first().y_value == label


def test_leaderboard_matches_reference(spark, data_dir, rows, store):
    def fit_with_pca(fit, train):
        centre, scale = train.x.mean(0), train.x.std(0)
        components = np.linalg.svd((train.x - centre) / scale, full_matrices=False)[2].T
        model = fit((train.x - centre) / scale @ components, train.y)
        return lambda x: model((x - centre) / scale @ components)

    leaderboard = (
        training.model_leaderboard(spark, data_dir, store).orderBy("place").collect()
    )

    actual = {row.algorithm: row[1:4] for row in leaderboard}
    assert [row.test_rmse for row in leaderboard] == sorted(
        row.test_rmse for row in leaderboard
    )
    for name, fit in {
        "linear": ridge,
        "ridge": partial(ridge, alpha=1),
        "lasso": partial(lasso, alpha=0.001),
        "knn": partial(knn, k=5),
    }.items():
        models = [
            (fold, train, fit_with_pca(fit, train))
            for fold, train, _ in rows.splits(10)
        ]
        scores = [
            (fold, train.rmse(model), rows.test.rmse(model))
            for fold, train, model in models
        ]
        assert actual[name] == pytest.approx(max(scores, key=lambda score: score[1]))
    assert actual["boosted"][2] < 1.25 * actual["linear"][2]


def test_feature_rankings_come_from_models_that_beat_baseline(spark, data_dir, rows):
    rankings = training.rank_panel_features(spark, data_dir).toArrow().to_pandas()
    assert set(rankings.feature) <= {*HISTORY_MEASURES, *rows.features}
    for method, top_n in (("boosted", 30), ("lasso", 30), ("forest", 15)):
        top_features = rankings[rankings.method == method].sort_values("place")
        assert list(top_features.place) == list(range(1, top_n + 1))
        assert (
            top_features.score.is_monotonic_decreasing
            and top_features.feature.is_unique
        )
        assert top_features.test_rmse.iloc[0] < 0.7 * rows.test.y.std()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_linear_forecast_matches_reference(spark, sample):
    train = load_municipal_rows(sample_dir(sample)).training
    expected = expected_forecast(sample_dir(sample), ridge(train.x, train.y))
    assert_same_rows(forecasting.forecast_clients(spark, sample_dir(sample)), expected)


def test_resuming_from_snapshots_matches_single_unsaved_run(
    spark, data_dir, rows, store
):
    model, alpha = fit_best_ridge(rows)
    unsaved = forecasting.run(store, data_dir, grid=RIDGE_GRID, save=False)
    assert_same_rows(unsaved.forecast, expected_forecast(data_dir, model))
    assert not Path(store.root).exists()
    with pytest.raises(FileNotFoundError, match=stages.HISTORY):
        forecasting.run(store, process="train", source="saved")

    resumed = forecasting.resume_from_snapshots(spark, data_dir, store)
    assert_same_rows(resumed, expected_forecast(data_dir, model, alpha))


def test_target_imputation_and_scaler_refit_are_opt_in(store, data_dir):
    settings = {"recipe": FeatureRecipe(scaled=["aantalinwoners"]), "grid": RIDGE_GRID}
    history = run_sql(HISTORY_PANEL, data_dir).to_pandas()
    for note, enabled in (("plain", False), ("refitted", True)):
        result = forecasting.run(
            store, data_dir, note=note, fill_targets=enabled, refit=enabled, **settings
        )
        n_labelled = (
            len(history) if enabled else history.clientenper1000inwoners.count()
        )
        population = (
            store.load_latest(stages.PREPARED_FUTURE).table.toPandas().aantalinwoners
        )
        assert result.search.examples.count == n_labelled
        assert (population.max() == 1) == enabled


def test_full_run_logs_each_stage_and_is_reproducible_from_snapshots(
    spark, store, caplog
):
    grid = [*RIDGE_GRID, KNeighbours(3), BoostedTrees(3)]
    forecast_df = forecasting.train_and_forecast(
        spark, sample_dir("sf0.001"), store, grid
    )
    log = {entry.snapshot_name: entry for entry in store.run_log().collect()}
    assert sorted(log) == store.snapshot_names() and len(log) == 7
    [forecast_name] = store.snapshot_names(stages.FORECAST)
    assert (
        json.loads(log[forecast_name].settings)["model"] == forecast_df.first().family
    )

    years = [2021, 2040]
    rerun = forecasting.run(
        store, process="predict", source="saved", note="again", years=years
    )
    assert "do not reach 2040" in caplog.text
    [logged] = (
        store.run_log().where(f"snapshot_name LIKE '{stages.FORECAST}%again'").collect()
    )
    assert {"years": [2021], "absent_years": [2040]}.items() <= json.loads(
        logged.settings
    ).items()
    assert_same_rows(
        rerun.forecast, forecast_df.where("jaar = 2021").drop("family").toArrow()
    )


@pytest.mark.parametrize(
    "winner", [KNeighbours(3), BoostedTrees(3)], ids=["knn", "boosted"]
)
def test_reloaded_best_model_produces_same_forecast(store, winner):
    first_run = forecasting.run(store, sample_dir("sf0.001"), grid=[winner])
    forecasting.run(
        store, process="train", source="saved", note="runner_up", grid=RIDGE_GRID
    )
    [name] = (
        store.model_log()
        .where(f"model = '{winner.family}'")
        .select("output_name")
        .first()
    )
    rerun = forecasting.run(
        store, process="predict", source="saved", save=False, model_name=name
    )
    assert_same_rows(rerun.forecast, first_run.forecast.toArrow())
