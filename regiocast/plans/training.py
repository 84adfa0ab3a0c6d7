"""Train and compare models of household-help use on the municipal panel."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from regiocast.features.scaling import Standardizer
from regiocast.models.candidates import (
    BoostedTrees,
    Candidate,
    Lasso,
    LeastSquares,
    KNeighbours,
    Ridge,
    reads_rows,
)
from regiocast.models.examples import LabelledDataset
from regiocast.models.grids import (
    FOREST_FOLDS,
    FULL_GRID,
    NEIGHBOUR_COUNTS,
    RIDGE_GRID,
    SEARCH_FOLDS,
    build_forest_grid,
)
from regiocast.models.ledger import FitCache
from regiocast.models.linear import PREDICTION
from regiocast.models.scoring import MSE, validate_metrics
from regiocast.models.search import (
    FoldFit,
    fit_per_fold,
    select_most_conservative_fit,
    search,
)
from regiocast.models.selection import (
    SHORTLIST_SIZES,
    RankedFeature,
    lasso_path,
    rank_by_weight,
    rank_features,
)
from regiocast.models.split import TrainTestSplit
from regiocast.models.trained import TrainedModel, BestModel, save_best_model
from regiocast.operators.filters import drop_incomplete_rows
from regiocast.operators.joins import semi_join
from regiocast.plans import stages
from regiocast.plans.history import assemble_history
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    PreparedPanel,
    FeatureRecipe,
    history_for,
    prepare_training_panels,
)
from regiocast.runtime import run_concurrently, create_small_dataframe
from regiocast.sources.store import RunStore, Snapshot, get_or_create_store
from regiocast.vocabulary import ASSEMBLED_PANEL, CARE_LABEL

FEATURE_SETS = {
    "no_relative": FeatureRecipe(scaled=None),
    "all": FeatureRecipe(DEFAULT_RECIPE.shares, scaled=None),
    "default": DEFAULT_RECIPE,
    # A small hand-picked set: population, people who live alone, disability, density and old age.
    "minimum": FeatureRecipe(
        scaled=(
            "aantalinwoners",
            "gescheiden",
            "verweduwd",
            "alleenstaande_mannen",
            "alleenstaande_vrouwen",
            "poparbeidsongeschiktheidtotaal",
            "popbevolkingsdichtheid",
            "popk65tot80jaarrelatieveleeftijdsgroep",
            "popk80jaarofouderrelatieveleeftijdsgroep",
        )
    ),
}

CANDIDATE_MODELS = (
    LeastSquares(),
    Ridge(1.0),
    Lasso(0.001),
    KNeighbours(5),
    BoostedTrees(),
)


@dataclass(frozen=True)
class TrainingConfig:
    """The label, train/test split and evaluation metrics for a training run.

    Attributes:
        label: the column to predict, either a target or any other measure of the panel.
        scoring: the model selection metric, one of :data:`regiocast.models.scoring.METRICS`.
        also_scored: additional metrics to store for each fit, so a later run can select by one of
            them without refitting.
    """

    label: str = CARE_LABEL
    split: TrainTestSplit = TrainTestSplit(folds=SEARCH_FOLDS)
    scoring: str = MSE
    also_scored: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_metrics(self.rules)

    @property
    def rules(self) -> list[str]:
        return list(dict.fromkeys([self.scoring, *self.also_scored]))


TEN_FOLD_CONFIG = TrainingConfig(split=TrainTestSplit(folds=10))


def split_labelled_rows(
    prepared: PreparedPanel,
    split_keys: Sequence[str] | None = None,
    goal: TrainingConfig = TEN_FOLD_CONFIG,
) -> DataFrame:
    """Drop rows missing the label or a feature, then split by region and year or ``split_keys``."""
    complete_df = drop_incomplete_rows(
        prepared.table, [goal.label, *prepared.preparation.features]
    )
    return goal.split.assign(complete_df, split_keys or ASSEMBLED_PANEL.keys)


def train(
    store: RunStore,
    history: Snapshot,
    prepared: PreparedPanel,
    grid: Sequence[Candidate],
    goal: TrainingConfig = TrainingConfig(),
    only_keys: DataFrame | None = None,
    only_folds: Collection[int] | None = None,
) -> BestModel:
    """Run a grid search on a training table, optionally filtered to rows matching ``only_keys``.

    The table is saved to the store, and each fit's scores are cached as it finishes; cached fits
    are skipped. Once all fits are complete, which ``only_folds`` may defer to a later run, the
    full score table is saved along with the refitted best model and its log row.
    """
    snapshot = store.save(stages.PREPARED, prepared.table, prepared.recipe, [history])
    df = snapshot.table if only_keys is None else semi_join(snapshot.table, only_keys)
    dataset = _build_examples(replace(prepared, table=df), grid, goal)
    result = search(dataset, grid, goal.rules, FitCache.of(store, dataset), only_folds)
    store.save(stages.FOLD_SCORES, result.fold_table(), goal, [snapshot])
    return save_best_model(
        store, stages.BEST_MODEL, result, prepared.preparation, snapshot.name
    )


def train_models(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    grid: Sequence[Candidate] = FULL_GRID,
    recipe: FeatureRecipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Cross-validate a grid of regressors; refit, test and save the best; return all scores."""
    store = get_or_create_store(spark, store)
    history = history_for(spark, data_dir, recipe)
    [prepared] = prepare_training_panels(history.table, [recipe])
    return train(store, history, prepared, grid).search.as_table()


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    feature_sets: Mapping[str, FeatureRecipe] = FEATURE_SETS,
    grid: Sequence[Candidate] = RIDGE_GRID,
) -> DataFrame:
    """Prepare, train and save a model for each feature set, and compare their errors.

    For a fair comparison, all sets are restricted to the rows the default recipe can train on.
    """
    store = get_or_create_store(spark, store)
    history = Snapshot.unsaved(stages.HISTORY, assemble_history(spark, data_dir))
    baseline, *panels = prepare_training_panels(
        history.table, [DEFAULT_RECIPE, *feature_sets.values()]
    )
    common_keys = split_labelled_rows(baseline).select(*ASSEMBLED_PANEL.keys)

    def evaluate_feature_set(name: str, prepared: PreparedPanel) -> list[tuple]:
        feature_set_store = store.with_note(f"{store.note}_{name}")
        result = train(
            feature_set_store, history, prepared, grid, only_keys=common_keys
        ).search
        train_set = result.examples.training
        test_set = result.examples.test
        return [
            (
                name,
                score.candidate.strength,
                len(train_set.features),
                score.cv_rmse,
                test_set.rmse(score.candidate.fit(train_set)),
                score is result.best,
            )
            for score in result.scores
        ]

    results = run_concurrently(
        spark,
        [partial(evaluate_feature_set, *pair) for pair in zip(feature_sets, panels)],
    )
    return create_small_dataframe(
        spark,
        [row for rows in results for row in rows],
        "feature_set string, alpha double, n_features int, cv_rmse double, test_rmse double, "
        "is_best boolean",
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Rank five algorithms by the test error of their most conservative fold model.

    Each fit uses the principal components of its own standardised rows. The selected lasso model
    is saved, then reloaded and validated.
    """
    store = get_or_create_store(spark, store)
    prepared = _prepare_from_sources(spark, data_dir, DEFAULT_RECIPE)
    dataset = _build_examples(prepared, CANDIDATE_MODELS)

    def evaluate_candidate(
        candidate: Candidate,
    ) -> tuple[str, int, float, float | None]:
        selected_fit = select_most_conservative_fit(
            fit_per_fold(dataset, candidate, rotate=True)
        )
        if isinstance(candidate, Lasso):
            preparation = prepared.preparation.rotated(selected_fit.rotation)
            model = TrainedModel.of(candidate, preparation, selected_fit.model)
            _validate_saved_model(
                store,
                store.save_model(stages.FOLD_MODEL, model),
                selected_fit,
                dataset.test,
            )
        test_rmse = selected_fit.examples.test.rmse(selected_fit.model)
        return candidate.family, selected_fit.fold, selected_fit.train_rmse, test_rmse

    results = run_concurrently(
        spark,
        [partial(evaluate_candidate, candidate) for candidate in CANDIDATE_MODELS],
    )
    results.sort(key=lambda row: (math.inf if row[-1] is None else row[-1], row[0]))
    return create_small_dataframe(
        spark,
        [(*row, rank) for rank, row in enumerate(results, start=1)],
        "algorithm string, fold int, train_rmse double, test_rmse double, place int",
    )


def knn_regression(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = NEIGHBOUR_COUNTS
) -> DataFrame:
    """Predict each held-out municipality and year from exactly its k nearest training rows."""
    prepared = _prepare_from_sources(spark, data_dir, DEFAULT_RECIPE)
    candidate = KNeighbours(max(sizes))
    dataset = _build_examples(prepared, [candidate])
    if dataset.training.count == 0:
        null_double = lit(None).cast("double")
        result_cols = {
            "k": explode(lit(list(sizes))),
            PREDICTION: null_double,
            "kth_distance": null_double,
        }
        return dataset.test.rows.select(*ASSEMBLED_PANEL.keys).withColumns(result_cols)
    return candidate.fit(dataset.training).predict_for_each(dataset.test.rows, sizes)


def rank_panel_features(
    spark: SparkSession, data_dir: str, depth: int | None = None
) -> DataFrame:
    """Shortlist features from all usable measures and shares in the history, using three methods.

    ``score`` is the feature importance in boosted trees, the absolute coefficient in a lasso tuned
    on ten folds, or the feature importance in a random forest tuned on two folds. By default the
    forest's ``depth`` is selected by held-out error. ``test_rmse`` is the test error of each
    method's model, which indicates how reliable its ranking is.
    """
    prepared = _prepare_from_sources(spark, data_dir, FEATURE_SETS["all"])
    split_df = split_labelled_rows(prepared)
    features = prepared.preparation.features
    standardized_df = (
        Standardizer(features).fit(split_df.where(~col("is_test"))).transform(split_df)
    )
    dataset = LabelledDataset.of(
        standardized_df, ASSEMBLED_PANEL.keys, features, CARE_LABEL, reread=True
    )

    def rank_by_boosting() -> tuple[list[RankedFeature], float | None]:
        model = BoostedTrees().fit(dataset.training)
        return rank_features(model.importances(dataset.training)), dataset.test.rmse(
            model
        )

    def rank_by_lasso() -> tuple[list[RankedFeature], float | None]:
        result = search(dataset, lasso_path(dataset.training))
        return rank_by_weight(result.model), result.test_rmse

    def rank_by_forest() -> tuple[list[RankedFeature], float | None]:
        result = search(
            dataset.in_folds(FOREST_FOLDS), build_forest_grid(dataset.training, depth)
        )
        return rank_features(result.model.importances()), result.test_rmse

    methods = {
        "boosted": rank_by_boosting,
        "lasso": rank_by_lasso,
        "forest": rank_by_forest,
    }
    shortlists = [
        (method, rank, feature, score, test_rmse)
        for method, (ranking, test_rmse) in zip(
            methods, run_concurrently(spark, methods.values())
        )
        for feature, score, rank in ranking[: SHORTLIST_SIZES[method]]
    ]
    schema = "method string, place int, feature string, score double, test_rmse double"
    return create_small_dataframe(spark, shortlists, schema)


def _prepare_from_sources(
    spark: SparkSession, data_dir: str, recipe: FeatureRecipe
) -> PreparedPanel:
    return prepare_training_panels(
        history_for(spark, data_dir, recipe).table, [recipe]
    )[0]


def _build_examples(
    prepared: PreparedPanel,
    grid: Sequence[Candidate],
    goal: TrainingConfig = TEN_FOLD_CONFIG,
) -> LabelledDataset:
    split_df = split_labelled_rows(prepared, goal=goal)
    features = prepared.preparation.features
    return LabelledDataset.of(
        split_df, prepared.panel.keys, features, goal.label, reread=reads_rows(grid)
    )


def _validate_saved_model(
    store: RunStore,
    model_name: str | None,
    original_fit: FoldFit,
    test_set: LabelledDataset,
) -> None:
    """Raise unless the reloaded model reproduces the original prediction for every test row."""
    if model_name is None:
        return
    reloaded = store.load_model(model_name, TrainedModel)
    expected_df = original_fit.model.transform(original_fit.examples.test.rows)
    actual_df = reloaded.regressor.transform(
        reloaded.preparation.steps[-1].transform(test_set.rows)
    )
    compare_cols = [*test_set.keys, PREDICTION]
    if (
        not expected_df.select(compare_cols)
        .exceptAll(actual_df.select(compare_cols))
        .isEmpty()
    ):
        raise RuntimeError(
            f"The saved model {model_name} does not score like the original"
        )
