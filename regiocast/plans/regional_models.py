"""Train, validate and apply models of care use on the regional training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lit

from regiocast.features.encoding import MatrixBuilder
from regiocast.functions.numbers import whole_number
from regiocast.models.candidates import (
    BoostedTrees,
    Candidate,
    LeastSquares,
    KNeighbours,
    reads_rows,
)
from regiocast.models.examples import LabelledDataset
from regiocast.models.grids import (
    FOREST_FOLDS,
    LASSO_GRID,
    LINEAR_GRID,
    RIDGE_GRID,
    SEARCH_FOLDS,
    SPARSE_RIDGE_GRID,
    build_forest_grid,
)
from regiocast.models.knn import NEIGHBOUR_LABEL
from regiocast.models.ledger import FitCache
from regiocast.models.linear import PREDICTION
from regiocast.models.search import (
    SearchResult,
    fit_per_fold,
    select_most_conservative_fit,
    search,
)
from regiocast.models.trained import (
    Preprocessor,
    TrainedModel,
    build_log_entry,
    save_best_model,
)
from regiocast.plans import stages
from regiocast.plans.regional_features import RegionalTable, read_split_rows
from regiocast.runtime import create_small_dataframe
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import read_panel, table_path
from regiocast.vocabulary import (
    MUNICIPALITY_NAME,
    PUBLISHED_PANEL,
    RATES,
    REGION_TEXT_COLUMNS,
    REGIONAL_LABEL,
)


def train_regional_model(
    store: RunStore, data_dir: str, grid: Sequence[Candidate] = (LeastSquares(),)
) -> SearchResult:
    """Search ``grid`` on the regional table; save and log the best model with its preprocessor."""
    table = RegionalTable.read(store.spark, data_dir)
    result = search(
        table.examples(reread=reads_rows(grid)).in_folds(SEARCH_FOLDS), grid
    )
    source_path = table_path(data_dir, "key_figures")
    save_best_model(
        store, stages.REGIONAL_MODEL, result, table.preparation, source_path
    )
    return result


def score_regions(store: RunStore, key_figures: DataFrame) -> DataFrame:
    """Add ``raw_prediction`` and an integer ``prediction`` from the latest saved regional model."""
    model = store.load_model(stages.REGIONAL_MODEL, TrainedModel)
    scored_df = model.transform(key_figures).withColumnRenamed(
        PREDICTION, "raw_prediction"
    )
    return scored_df.withColumn(PREDICTION, whole_number(col("raw_prediction")))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares of care use on the standardised rates and return the coefficients."""
    model = LeastSquares().fit(RegionalTable.read(spark, data_dir).examples().training)
    return create_small_dataframe(spark, model.terms, "term string, coefficient double")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients for each alpha in ``RIDGE_GRID``."""
    train_set = RegionalTable.read(spark, data_dir).examples().training
    rows = [
        (ridge.alpha, *term)
        for ridge in RIDGE_GRID
        for term in ridge.fit(train_set).terms
    ]
    return create_small_dataframe(
        spark, rows, "alpha double, term string, coefficient double"
    )


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficients and objective value for each alpha in ``LASSO_GRID``."""
    train_set = RegionalTable.read(spark, data_dir).examples().training
    rows = []
    for lasso in LASSO_GRID:
        model = lasso.fit(train_set)
        rows += [
            (lasso.alpha, *term, lasso.objective(model, train_set))
            for term in model.terms
        ]
    schema = "alpha double, term string, coefficient double, objective double"
    return create_small_dataframe(spark, rows, schema)


def cross_validate_folds(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Cross-validate least squares on ten folds; save each fit and flag the most conservative."""
    store = get_or_create_store(spark, store)
    table = RegionalTable.read(spark, data_dir)
    dataset = table.examples()
    candidate = LeastSquares()
    fits = fit_per_fold(dataset, candidate)
    rows = []
    for fit in fits:
        model = TrainedModel.of(candidate, table.preparation, fit.model)
        store.save_model(f"regional_fold_{fit.fold}_", model)
        validation_set = dataset.within(fit.fold)
        row_counts = (dataset.without(fit.fold).count, validation_set.count)
        rmses = (
            fit.train_rmse,
            validation_set.rmse(fit.model),
            dataset.test.rmse(fit.model),
        )
        rows.append(
            (fit.fold, *row_counts, *rmses, fit is select_most_conservative_fit(fits))
        )
    return create_small_dataframe(
        spark,
        rows,
        "fold int, n_fitted bigint, n_held_out bigint, train_rmse double, validation_rmse double, "
        "test_rmse double, is_conservative boolean",
    )


def grid_search_linear(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Grid-search least squares, ridge and lasso on the same folds; refit and save the best."""
    result = train_regional_model(
        get_or_create_store(spark, store), data_dir, LINEAR_GRID
    )
    rows = [
        (
            score.candidate.family,
            score.candidate.strength,
            score.cv_rmse,
            score.train_rmse,
            score is result.best,
        )
        for score in result.scores
    ]
    schema = "family string, alpha double, cv_rmse double, train_rmse double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def model_report(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Evaluate least squares by cross-validation and on the test set, and log the result."""
    log_entry = build_log_entry(
        train_regional_model(get_or_create_store(spark, store), data_dir), data_dir
    )
    column_types = {
        "model": "string",
        "y_value": "string",
        "number_of_features": "int",
        "n_train": "bigint",
        "n_test": "bigint",
        "cv_rmse": "double",
        "test_rmse": "double",
        "test_r2": "double",
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return create_small_dataframe(
        spark, [[log_entry[name] for name in column_types]], schema
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Train and save the least-squares model, then reload it to score every region and year."""
    store = get_or_create_store(spark, store)
    features = train_regional_model(store, data_dir).examples.features
    scored_df = score_regions(store, read_panel(spark, data_dir, features))
    return scored_df.select(*PUBLISHED_PANEL.keys, "raw_prediction", PREDICTION)


def train_with_categories(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    texts: Sequence[str] = (MUNICIPALITY_NAME, *REGION_TEXT_COLUMNS),
    numbers: Sequence[str] = RATES,
    grid: Sequence[Candidate] = SPARSE_RIDGE_GRID,
) -> DataFrame:
    """Tune and save a model on rates and high-cardinality categorical columns; score every row.

    Every category in the training set is one-hot encoded, however rare. The model is saved with
    its categories, means and standard deviations, then reloaded to score all rows.
    """
    store = get_or_create_store(spark, store)
    input_columns = [*texts, *numbers]
    source_path = table_path(data_dir, "key_figures")
    split_df = read_split_rows(spark, data_dir, input_columns)
    encoder = MatrixBuilder(texts, numbers).fit(split_df.where(~col("is_test")))
    dataset = LabelledDataset.of(
        encoder.transform(split_df),
        PUBLISHED_PANEL.keys,
        numbers,
        REGIONAL_LABEL,
        reread=True,
        indicators=encoder.indicators,
    ).in_folds(SEARCH_FOLDS)
    result = search(dataset, grid, ledger=FitCache.of(store, dataset))
    store.save(
        stages.FOLD_SCORES, result.fold_table(), {"texts": texts, "numbers": numbers}
    )
    preprocessor = Preprocessor(input_columns, numbers, [encoder])
    best_model = save_best_model(
        store, stages.CATEGORY_MODEL, result, preprocessor, source_path
    )

    model = (
        store.load_model(best_model.name, TrainedModel)
        if best_model.name
        else best_model.model
    )
    return model.transform(read_panel(spark, data_dir, input_columns)).select(
        *PUBLISHED_PANEL.keys,
        lit(dataset.width).alias("n_features"),
        lit(result.best.candidate.strength).alias("alpha"),
        lit(result.best.cv_rmse).alias("cv_rmse"),
        "n_unknown",
        PREDICTION,
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score every labelled row."""
    dataset = RegionalTable.read(spark, data_dir).examples(reread=True)
    scored_df = BoostedTrees().fit(dataset.training).transform(dataset.rows)
    return scored_df.select(
        *PUBLISHED_PANEL.keys, "is_test", REGIONAL_LABEL, PREDICTION
    )


def random_forest_search(
    spark: SparkSession, data_dir: str, depth: int | None = None
) -> DataFrame:
    """Tune a random forest by two-fold cross-validation, then refit and test the best model.

    By default ``depth`` is selected first, by validation error on held-out training rows.
    """
    dataset = RegionalTable.read(spark, data_dir).examples(reread=True)
    result = search(
        dataset.in_folds(FOREST_FOLDS), build_forest_grid(dataset.training, depth)
    )
    rows = [
        (
            score.candidate.bootstrap,
            score.candidate.trees,
            score.candidate.max_features,
            score.cv_rmse,
            score.train_rmse,
            score is result.best,
            result.test_rmse if score is result.best else None,
        )
        for score in result.scores
    ]
    return create_small_dataframe(
        spark,
        rows,
        "bootstrap boolean, n_trees int, max_features int, cv_rmse double, train_rmse double, "
        "is_best boolean, test_rmse double",
    )


def knn_regression_approx(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.9
) -> DataFrame:
    """Return each test row's ``k`` approximate nearest training neighbours and their mean label.

    Across all rows, a fraction of at least ``recall`` are true nearest neighbours, at a much lower
    cost than an exact search.
    """
    dataset = RegionalTable.read(spark, data_dir).examples(reread=True)
    neighbours_df = (
        KNeighbours(k, recall).fit(dataset.training).neighbours(dataset.test.rows)
    )
    prediction = avg(NEIGHBOUR_LABEL).over(Window.partitionBy(*PUBLISHED_PANEL.keys))
    neighbour_keys = [f"neighbour_{key}" for key in PUBLISHED_PANEL.keys]
    output_columns = [*PUBLISHED_PANEL.keys, "place", *neighbour_keys, "distance"]
    return neighbours_df.select(*output_columns, prediction.alias(PREDICTION))
