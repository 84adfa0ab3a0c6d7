"""Feature selection: identify the regional rates that predict care use."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regiocast.models.candidates import BoostedTrees, RandomForest, Lasso
from regiocast.models.search import cross_validate, search
from regiocast.models.selection import (
    SHORTLIST_SIZES,
    eliminate,
    lasso_path,
    rank_by_weight,
    rank_features,
    weighted_features,
)
from regiocast.plans.regional_features import RegionalTable
from regiocast.runtime import run_concurrently, create_small_dataframe
from regiocast.sources.store import RunStore, get_or_create_store


def tree_importance(
    spark: SparkSession, data_dir: str, depth: int | None = None
) -> DataFrame:
    """Rank the features by their importance in boosted trees and in a random forest.

    By default the forest's ``depth`` is selected by validation error on held-out training rows.
    """
    train_set = RegionalTable.read(spark, data_dir).examples(reread=True).training
    fit_tasks = [
        partial(estimator.fit, train_set)
        for estimator in (BoostedTrees(), RandomForest(depth=depth))
    ]
    boosted, forest = run_concurrently(spark, fit_tasks)
    importances_by_method = {
        "boosted": boosted.importances(train_set),
        "forest": forest.importances(),
    }
    rows = [
        (method, *ranked_feature, ranked_feature.place <= SHORTLIST_SIZES[method])
        for method, importances in importances_by_method.items()
        for ranked_feature in rank_features(importances)
    ]
    schema = (
        "method string, feature string, importance double, place int, in_top boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def lasso_path_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-fold cross-validation MSE along a lasso regularisation path of 100 alphas."""
    dataset = RegionalTable.read(spark, data_dir).examples()
    path = lasso_path(dataset.training)
    mse_by_candidate = {
        score.candidate: score.cv_mse for score in cross_validate(dataset, path)
    }
    rows = [
        (step, lasso.alpha, mse_by_candidate[lasso]) for step, lasso in enumerate(path)
    ]
    return create_small_dataframe(
        spark, rows, "step_no int, alpha double, cv_mse double"
    )


def lasso_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the lasso by ten-fold CV, rank features by absolute coefficient and flag the zeros."""
    dataset = RegionalTable.read(spark, data_dir).examples()
    result = search(dataset, lasso_path(dataset.training))
    rows = [
        (feature, result.best.candidate.alpha, weight, rank, weight == 0)
        for feature, weight, rank in rank_by_weight(result.model)
    ]
    schema = "feature string, alpha double, abs_coefficient double, place int, is_removed boolean"
    return create_small_dataframe(spark, rows, schema)


def recursive_elimination(
    spark: SparkSession, data_dir: str, keep: int = 15
) -> DataFrame:
    """Repeatedly drop the least important feature and refit until ``keep`` features remain."""
    train_set = RegionalTable.read(spark, data_dir).examples().training
    rows = [
        (name, rank == 1, rank, weight)
        for name, weight, rank in eliminate(train_set, keep)
    ]
    schema = "feature string, selected boolean, ranking int, coefficient double"
    return create_small_dataframe(spark, rows, schema)


def select_from_model(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """Flag features with a non-zero lasso coefficient and save the dataset with only those."""
    dataset = RegionalTable.read(spark, data_dir).examples()
    selected_features = weighted_features(Lasso(alpha).fit(dataset.training))
    selected_df = dataset.with_features(selected_features).rows
    get_or_create_store(spark, store).save(
        "df_selected_", selected_df, {"alpha": alpha}
    )
    feature_indices = {name: index for index, name in enumerate(selected_features)}
    rows = [
        (name, name in feature_indices, feature_indices.get(name))
        for name in dataset.features
    ]
    return create_small_dataframe(
        spark, rows, "feature string, selected boolean, feature_no int"
    )
