"""Tests comparing the regional models with reference models fitted directly on the rows."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from regiocast.models.trained import TrainedModel
from regiocast.plans import regional_features, regional_models, regional_selection
from regiocast.sources.tables import table_path
from regiocast.vocabulary import RATES
from tests.brute_force import PENALTIES, lasso, nearest, load_regional_rows, ridge
from tests.support import assert_same_rows, sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def rows(data_dir):
    return load_regional_rows(data_dir)


@pytest.fixture(scope="module")
def line(rows):
    return ridge(rows.training.x, rows.training.y)


def terms(model):
    return [("intercept", model.intercept), *zip(RATES, model.weights)]


def test_least_squares_matches_reference(spark, data_dir, line):
    assert_same_rows(regional_models.fit_linear(spark, data_dir), terms(line))


def test_ridge_matches_reference(spark, data_dir, rows):
    x, y = rows.training.x, rows.training.y
    expected = [
        (alpha, *term) for alpha in PENALTIES for term in terms(ridge(x, y, alpha))
    ]
    assert_same_rows(regional_models.fit_ridge(spark, data_dir), expected)


def test_lasso_matches_reference(spark, data_dir, rows):
    expected = []
    for alpha in PENALTIES:
        model = lasso(rows.training.x, rows.training.y, alpha)
        objective = rows.training.mse(model) / 2 + alpha * np.abs(model.weights).sum()
        expected += [(alpha, *term, objective) for term in terms(model)]
    actual = regional_models.fit_lasso(spark, data_dir)
    assert_same_rows(actual, expected, tolerance=1e-7)
    assert actual.where("coefficient = 0").count() == sum(
        row[2] == 0 for row in expected
    )


def test_cross_validation_scores_and_saves_fold_models(spark, data_dir, rows, store):
    fold_metrics = []
    for fold, train, validation in rows.splits(10):
        model = ridge(train.x, train.y)
        rmses = [dataset.rmse(model) for dataset in (train, validation, rows.test)]
        fold_metrics.append((fold, len(train.y), len(validation.y), *rmses))
    expected = [
        (*row, row is max(fold_metrics, key=lambda metrics: metrics[3]))
        for row in fold_metrics
    ]
    assert_same_rows(
        regional_models.cross_validate_folds(spark, data_dir, store), expected
    )
    last_fold_model = store.load_model("regional_fold_9_", TrainedModel)
    assert last_fold_model.regressor.intercept == pytest.approx(model.intercept)


def test_grid_search_matches_reference(spark, data_dir, rows):
    fit_fns = {("linear", 0.0): ridge}
    for family in (ridge, lasso):
        fit_fns |= {
            (family.__name__, alpha): partial(family, alpha=alpha)
            for alpha in PENALTIES
        }
    scores = {
        candidate: rows.validate(fit_fn, 5) for candidate, fit_fn in fit_fns.items()
    }
    best = min(scores, key=lambda candidate: scores[candidate][0])
    expected = [
        (*candidate, *metrics, candidate == best)
        for candidate, metrics in scores.items()
    ]
    assert_same_rows(regional_models.grid_search_linear(spark, data_dir), expected)


def test_model_report_is_returned_and_logged(spark, data_dir, rows, line, store):
    sizes = (20, len(rows.training.y), len(rows.test.y))
    r_squared = 1 - rows.test.mse(line) / rows.test.y.var()
    metrics = (rows.validate(ridge, 5)[0], rows.test.rmse(line), r_squared)
    report = regional_models.model_report(spark, data_dir, store)
    for df in (report, store.model_log().select(report.columns)):
        assert_same_rows(df, [("linear", "clientenrelatief", *sizes, *metrics)])


def test_saved_model_scores_labelled_and_unlabelled_rows(spark, data_dir, rows):
    panel = pd.read_parquet(table_path(data_dir, "key_figures")).set_index(
        ["codering", "jaar"]
    )
    train_index = pd.MultiIndex.from_frame(rows.training.frame[["codering", "jaar"]])
    imputed = panel[list(RATES)].fillna(panel.loc[train_index, list(RATES)].mean())
    predictions = ridge(imputed.loc[train_index].to_numpy(), rows.training.y)(
        imputed.to_numpy()
    )
    expected = [
        (*key, pred, round(pred)) for key, pred in zip(panel.index, predictions)
    ]
    assert_same_rows(regional_models.score_saved_model(spark, data_dir), expected)


def test_pca_decorrelates_training_features(spark, data_dir, rows, store):
    x = rows.training.x
    _, singular_values, components = np.linalg.svd(x - x.mean(0), full_matrices=False)
    variances = singular_values**2 / (len(x) - 1)
    expected = [
        (component_no, name, loading, variance, variance / variances.sum())
        for component_no, (component, variance) in enumerate(
            zip(components, variances), start=1
        )
        for name, loading in zip(
            RATES, component * np.sign(component[np.abs(component).argmax()])
        )
    ]
    actual = regional_features.principal_components(spark, data_dir, store)
    assert_same_rows(actual, expected, tolerance=1e-7)

    saved_pdf = store.load_latest("df_components_").table.toArrow().to_pandas()
    projected = saved_pdf[~saved_pdf.is_test].filter(like="component_")
    assert len(saved_pdf) == len(rows.y)
    np.testing.assert_allclose(projected.mean(), 0, atol=1e-12)
    np.testing.assert_allclose(projected.cov(), np.diag(variances), atol=1e-12)


def test_lasso_path_and_selection(spark, data_dir, rows):
    x, y = rows.training.x, rows.training.y
    path = (
        regional_selection.lasso_path_scores(spark, data_dir)
        .orderBy("step_no")
        .collect()
    )
    alpha_max = np.abs(x.T @ (y - y.mean())).max() / len(y)
    assert [step.alpha for step in path] == pytest.approx(
        alpha_max * np.logspace(0, -3, 100)
    )
    for step in path[::11]:
        cv_rmse, _ = rows.validate(partial(lasso, alpha=step.alpha), 10)
        assert step.cv_mse == pytest.approx(cv_rmse**2)

    alpha = min(path, key=lambda step: step.cv_mse).alpha
    ranking = sorted(zip(np.abs(lasso(x, y, alpha).weights), RATES), reverse=True)
    expected = [
        (name, alpha, w, rank, w == 0)
        for rank, (w, name) in enumerate(ranking, start=1)
    ]
    assert_same_rows(
        regional_selection.lasso_selection(spark, data_dir), expected, tolerance=1e-7
    )


def test_recursive_feature_elimination(spark, data_dir, rows):
    remaining, expected = list(RATES), []
    for rank in range(6, 0, -1):
        model = ridge(rows.training.frame[remaining].to_numpy(), rows.training.y)
        weights = dict(zip(remaining, model.weights))
        ranked = (
            list(remaining)
            if rank == 1
            else [min(remaining, key=lambda name: abs(weights[name]))]
        )
        expected += [(name, rank == 1, rank, weights[name]) for name in ranked]
        remaining = [name for name in remaining if name not in ranked]
    assert_same_rows(
        regional_selection.recursive_elimination(spark, data_dir), expected
    )


def test_select_from_model_keeps_features_with_nonzero_weights(
    spark, data_dir, rows, store
):
    weights = lasso(rows.training.x, rows.training.y, 1.0).weights
    selected = sorted(
        name for name, weight in zip(RATES, weights) if abs(weight) >= 1e-5
    )
    expected = [
        (n, n in selected, selected.index(n) if n in selected else None) for n in RATES
    ]
    assert_same_rows(
        regional_selection.select_from_model(spark, data_dir, store), expected
    )
    snapshot = store.load_latest("df_selected_")
    assert set(snapshot.table.columns) & set(RATES) == set(selected)
    assert snapshot.n_rows == len(rows.y)


def test_boosted_trees_rmse_is_comparable_to_linear_baseline(
    spark, data_dir, rows, line
):
    scored_pdf = (
        regional_models.fit_boosted_trees(spark, data_dir).toArrow().to_pandas()
    )
    squared_errors = (scored_pdf.prediction - scored_pdf.clientenrelatief) ** 2
    rmse = squared_errors.groupby(scored_pdf.is_test).mean() ** 0.5
    assert scored_pdf.prediction.count() == len(rows.y)
    assert rmse[False] < rows.training.rmse(line)
    assert rmse[True] < 1.25 * rows.test.rmse(line)


def test_tuned_random_forest_rmse_is_comparable_to_linear_baseline(
    spark, data_dir, rows, line
):
    scores = regional_models.random_forest_search(spark, data_dir).collect()
    [best] = [score for score in scores if score.is_best or score.test_rmse is not None]
    assert len({score[:3] for score in scores}) == 18
    assert all(score.train_rmse < score.cv_rmse >= best.cv_rmse for score in scores)
    assert best.test_rmse < 1.25 * rows.test.rmse(line)


def test_tree_importance_ranks_highly_correlated_feature_first(spark, data_dir, rows):
    train_pdf = rows.training.frame
    top_correlated = (
        train_pdf[list(RATES)]
        .corrwith(train_pdf.clientenrelatief)
        .abs()
        .nlargest(5)
        .index
    )
    actual = regional_selection.tree_importance(spark, data_dir).toArrow().to_pandas()
    for method, n_top in (("boosted", 20), ("forest", 15)):
        ranking = actual[actual.method == method].sort_values("place")
        assert ranking.importance.is_monotonic_decreasing
        assert ranking.importance.sum() == pytest.approx(1)
        assert ranking.feature.iloc[0] in top_correlated
        assert list(ranking.in_top) == [True] * n_top + [False] * (20 - n_top)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_approx_knn_meets_recall_threshold(spark, record_property, sample):
    data_dir = sample_dir(sample)
    keys = ["codering", "jaar"]
    rows = load_regional_rows(data_dir)
    actual = (
        regional_models.knn_regression_approx(spark, data_dir).toArrow().to_pandas()
    )
    actual = actual.sort_values([*keys, "place"])
    neighbour_keys = pd.MultiIndex.from_frame(
        actual[["neighbour_codering", "neighbour_jaar"]]
    )
    neighbour_idx = (
        rows.training.frame.set_index(keys)
        .index.get_indexer(neighbour_keys)
        .reshape(-1, 5)
    )
    distances = np.linalg.norm(
        rows.training.x[neighbour_idx] - rows.test.x[:, None], axis=2
    )

    assert all(len(set(neighbours)) == 5 for neighbours in neighbour_idx)
    np.testing.assert_allclose(actual.distance, np.sort(distances).ravel(), atol=1e-9)
    np.testing.assert_allclose(
        actual.prediction, rows.training.y[neighbour_idx].mean(1).repeat(5)
    )
    kth_distance = nearest(rows.test.x[::17], rows.training.x, 5)[1][:, -1:]
    recall = np.mean(distances[::17] <= kth_distance + 1e-9)
    record_property("recall", recall)
    assert recall >= 0.9
