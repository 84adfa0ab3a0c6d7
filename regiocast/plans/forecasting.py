"""End-to-end pipelines: load sources or snapshots, train a model and save forecasts."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from regiocast.functions.numbers import whole_number
from regiocast.functions.periods import HALF_YEAR, WHOLE_YEAR
from regiocast.functions.regions import DISTRICT, MUNICIPALITY
from regiocast.models.candidates import Candidate, LeastSquares
from regiocast.models.grids import FULL_GRID, RIDGE_GRID, SHORT_GRID
from regiocast.models.linear import PREDICTION
from regiocast.models.search import SearchResult
from regiocast.models.split import TrainTestSplit
from regiocast.models.trained import TrainedModel
from regiocast.operators.columns import select_columns
from regiocast.plans import stages
from regiocast.plans.care import get_panel_for_grain
from regiocast.plans.future import (
    FORECAST_YEARS,
    ExtensionConfig,
    save_extension,
    save_forecast_inputs,
)
from regiocast.plans.history import save_history
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    FeatureRecipe,
    history_for,
    fit_preprocessor,
    prepare_training_panels,
    impute_targets,
)
from regiocast.plans.training import FEATURE_SETS, TrainingConfig, train
from regiocast.runtime import run_concurrently, create_small_dataframe
from regiocast.sources.store import RunStore, Snapshot, get_or_create_store
from regiocast.sources.tables import SKIPPED_SCHEMA, DataFolder
from regiocast.vocabulary import (
    ASSEMBLED_PANEL,
    CARE_TARGETS,
    HOUSEHOLD_HELP,
    INHABITANTS,
    MUNICIPALITY_NAME,
    YEAR,
)

RUN_MODES = ("assemble", "train", "predict", "train_and_predict")
SOURCES = ("new", "saved")

# The minimum feature set, with shares of over-65s, benefit recipients and one-person households.
AGEING_RECIPE = replace(
    FEATURE_SETS["minimum"],
    shares={
        INHABITANTS: ("k65jaarofouder", "personenpersoortuitkeringbijstand"),
        "huishoudenstotaal": ("eenpersoonshuishoudens",),
    },
    constant=(
        "popbevolkingsdichtheid",
        "popk65tot80jaarrelatieveleeftijdsgroep",
        "popk80jaarofouderrelatieveleeftijdsgroep",
    ),
)

_KEYS_WITH_NAME = (*ASSEMBLED_PANEL.keys, MUNICIPALITY_NAME)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Outputs of a run. Training sets ``search``; prediction sets the last four DataFrames.

    Attributes:
        model: the trained or loaded model; None for an assemble-only run.
        model_name: the model's name in the store; None if the run saved nothing.
        inputs: the official forecasts.
        extended: the official forecasts, extended with the model's input columns.
        scored: the features and unrounded predictions for the requested years.
    """

    search: SearchResult | None
    model: TrainedModel | None
    model_name: str | None
    history: DataFrame
    inputs: DataFrame | None = None
    extended: DataFrame | None = None
    scored: DataFrame | None = None
    forecast: DataFrame | None = None


def run(
    store: RunStore,
    data_dir: str | None = None,
    *,
    process: str = "train_and_predict",
    source: str = "new",
    years: Sequence[int] = FORECAST_YEARS,
    note: str | None = None,
    save: bool = True,
    skip_unreadable: bool = False,
    care_type: str = HOUSEHOLD_HELP,
    level: str = MUNICIPALITY,
    grain: str = WHOLE_YEAR,
    goal: TrainingConfig = TrainingConfig(),
    recipe: FeatureRecipe = DEFAULT_RECIPE,
    grid: Sequence[Candidate] = FULL_GRID,
    only_folds: Collection[int] | None = None,
    extension: ExtensionConfig = ExtensionConfig(),
    model_name: str = stages.BEST_MODEL,
    fill_targets: bool = False,
    refit: bool = False,
) -> RunResult:
    """Run the assemble, train and predict stages selected by ``process``.

    The grid search checkpoints each fit as it finishes. To resume an interrupted search, repeat
    the call with a different note or in a later minute; only the missing fits are run.

    Args:
        store: the store to write results to and load saved inputs and models from.
        data_dir: directory of source tables, as Parquet or raw extracts; unused for saved inputs.
        process: ``assemble``, ``train``, ``predict`` (with a saved model) or ``train_and_predict``.
        source: ``new`` assembles the inputs from the source tables; ``saved`` loads the latest
            snapshots.
        years: the years to forecast.
        note: suffix for all result names; defaults to the store's note.
        save: whether to write results and log rows to the store.
        skip_unreadable: skip and record unreadable extracts instead of failing.
        care_type: the type of care whose use is the label, for new inputs.
        level: the region level of a new history. Only municipalities have official forecasts.
        grain: the time grain of the history, yearly or half-yearly. Only years can be forecast.
        goal: the training config: label, test fraction, seed, number of folds and scoring metric.
        recipe: the features to train on. A saved model uses its own recipe.
        grid: the candidate models to search.
        only_folds: fit only these folds, and raise ``IncompleteSearchError`` if others are still
            missing. Use this to split a long search across several runs.
        extension: the base year, and how to handle incomplete and overlapping forecasts.
        model_name: ``predict`` loads the latest saved model whose name contains this string.
        fill_targets: impute suppressed labels so that those rows are also used for training.
        refit: refit the preprocessor's means and ranges on the future rows instead of reusing the
            training statistics.
    """
    if process not in RUN_MODES or source not in SOURCES:
        raise ValueError(
            f"Choose a process from {RUN_MODES} and a source from {SOURCES}"
        )
    if source == "new" and data_dir is None:
        raise ValueError("New inputs need the folder with the source tables")
    should_predict = process.endswith("predict")
    if should_predict and (level, grain) != (MUNICIPALITY, WHOLE_YEAR):
        raise ValueError(
            "Official forecasts exist only per municipality and year; use 'train'"
        )
    store = replace(store, note=note or store.note, saving=save and store.saving)
    saved_model_name = (
        store.latest_model_name(model_name) if process == "predict" else None
    )
    history, inputs = _load_or_build_inputs(
        store,
        DataFolder(data_dir, skip_unreadable) if source == "new" else None,
        years if should_predict else None,
        {"care_type": care_type, "level": level, "grain": grain},
    )
    if process == "assemble":
        return RunResult(None, None, None, history.table)
    if fill_targets:
        history = replace(
            history, table=impute_targets(history.table, get_panel_for_grain(grain))
        )

    if saved_model_name:
        model = store.load_model(saved_model_name, TrainedModel)
        result = RunResult(None, model, saved_model_name, history.table)
    else:
        [prepared] = prepare_training_panels(
            history.table, [recipe], get_panel_for_grain(grain), goal.label
        )
        training_result = train(
            store, history, prepared, grid, goal, only_folds=only_folds
        )
        result = RunResult(*training_result, history.table)
    if not should_predict:
        return result

    preprocessor = result.model.preparation
    extended = save_extension(store, history, inputs, preprocessor, extension)
    if refit:
        refitted = fit_preprocessor(
            extended.table, FeatureRecipe.of(preprocessor), preprocessor.inputs
        )
        result = replace(result, model=replace(result.model, preparation=refitted))
    return _add_forecast(store, result, inputs, extended, years)


def run_linear_forecast(
    store: RunStore, data_dir: str, years: Sequence[int] = FORECAST_YEARS
) -> RunResult:
    """Fit and save a least-squares model on the default recipe, then reload it and forecast.

    Only the recipe's input columns are assembled. They are extended to the forecast years
    concurrently with training.
    """
    input_tasks = [
        partial(history_for, store.spark, data_dir, DEFAULT_RECIPE),
        partial(save_forecast_inputs, store, data_dir, years),
    ]
    history, inputs = run_concurrently(store.spark, input_tasks)
    [prepared] = prepare_training_panels(history.table, [DEFAULT_RECIPE])
    train_and_extend_tasks = [
        partial(train, store, history, prepared, [LeastSquares()]),
        partial(save_extension, store, history, inputs, prepared.preparation),
    ]
    (search_result, model, model_name), extended = run_concurrently(
        store.spark, train_and_extend_tasks
    )
    reloaded_model = store.load_model(model_name, TrainedModel) if model_name else model
    result = RunResult(search_result, reloaded_model, model_name, history.table)
    return _add_forecast(store, result, inputs, extended, years)


def forecast_clients(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    years: Sequence[int] = FORECAST_YEARS,
) -> DataFrame:
    """Fit and save a least-squares model, then reload it and forecast household help."""
    return run_linear_forecast(
        get_or_create_store(spark, store), data_dir, years
    ).forecast


def train_and_forecast(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    grid: Sequence[Candidate] = FULL_GRID,
) -> DataFrame:
    """Assemble the raw sources, run the full grid search and save the forecasts."""
    result = run(get_or_create_store(spark, store), data_dir, grid=grid)
    family = lit(result.model.family).alias("family")
    return result.forecast.select(*_KEYS_WITH_NAME, family, PREDICTION)


def resume_from_snapshots(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Assemble, train a ridge model and forecast in three runs that share only saved files."""
    result = _run_stages_separately(
        get_or_create_store(spark, store), data_dir, DEFAULT_RECIPE
    )
    alpha = lit(result.model.parameters["alpha"]).alias("alpha")
    return result.forecast.select(*_KEYS_WITH_NAME, alpha, PREDICTION)


def forecast_from_recipe(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    recipe: FeatureRecipe = AGEING_RECIPE,
    base_year: int = 2018,
    refit: bool = False,
) -> DataFrame:
    """Train a ridge model on a recipe, then forecast in a separate run that loads it by name.

    The recipe saved with the model determines which measures keep their ``base_year`` share. The
    output also includes the unrounded prediction and the recipe's first share column.
    """
    store = get_or_create_store(spark, store)
    extension = ExtensionConfig(base_year)
    result = _run_stages_separately(
        store, data_dir, recipe, extension=extension, refit=refit
    )
    return result.scored.select(
        *_KEYS_WITH_NAME,
        lit(result.model.parameters["alpha"]).alias("alpha"),
        *[name for name in recipe.share_names if name in result.scored.columns][:1],
        col(PREDICTION).alias("raw_prediction"),
        whole_number(col(PREDICTION)).alias(PREDICTION),
    )


def train_from_settings(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    grid: Sequence[Candidate] = SHORT_GRID,
) -> DataFrame:
    """Grid-search models of client counts per district and half-year, using only ``run`` options."""
    search_result = run(
        get_or_create_store(spark, store),
        data_dir,
        process="train",
        level=DISTRICT,
        grain=HALF_YEAR,
        goal=TrainingConfig(
            "clienten", TrainTestSplit.of(test_share=0.2, seed=7, folds=3)
        ),
        recipe=FEATURE_SETS["minimum"],
        grid=grid,
    ).search
    splits = {
        "n_train": search_result.examples.training,
        "n_test": search_result.examples.test,
    }
    size_columns = [
        lit(split.count).cast("long").alias(name) for name, split in splits.items()
    ]
    scores = search_result.as_table()
    return scores.select(
        "family", "param", "trees", *size_columns, "cv_rmse", "is_best", "test_rmse"
    )


def _add_forecast(
    store: RunStore,
    result: RunResult,
    inputs: Snapshot,
    extended: Snapshot,
    years: Sequence[int],
) -> RunResult:
    """Predict the label per municipality and year, rounding client counts and rates to integers.

    ``extended`` is not filtered to ``years`` until this step, because forecasts up to the horizon
    affect the interpolated earlier years. Requested years with no rows are logged as
    ``absent_years``.
    """
    available_years = {
        year for [year] in extended.table.select(YEAR).distinct().collect()
    }
    if absent_years := sorted(set(years) - available_years):
        logger.warning(
            "The forecast inputs do not reach %s", ", ".join(map(str, absent_years))
        )
    model = result.model
    features = result.model.preparation.features
    future_df = select_columns(
        model.preparation.transform(extended.table), [*_KEYS_WITH_NAME, *features]
    )
    prepared = store.save(
        stages.PREPARED_FUTURE, future_df, {"features": features}, [extended]
    )
    scored = model.regressor.transform(prepared.table.where(col(YEAR).isin(*years)))
    predictions = scored.select(*_KEYS_WITH_NAME, PREDICTION)
    if model.label in (None, *CARE_TARGETS):
        predictions = predictions.withColumn(PREDICTION, whole_number(col(PREDICTION)))
    settings = {
        "label": model.label,
        "years": sorted(available_years.intersection(years)),
        "absent_years": absent_years,
        "model": model.family,
        "model_name": result.model_name,
        "parameters": model.parameters,
    }
    forecast = store.save(stages.FORECAST, predictions, settings, [prepared]).table
    return replace(
        result,
        inputs=inputs.table,
        extended=extended.table,
        scored=scored,
        forecast=forecast,
    )


def _load_or_build_inputs(
    store: RunStore,
    data_folder: DataFolder | None,
    years: Sequence[int] | None,
    history_options: Mapping[str, str],
) -> tuple[Snapshot, Snapshot | None]:
    """Return the history and, if ``years`` is given, the forecast inputs.

    Both are built from ``data_folder``, or loaded from the latest snapshots if it is None.
    """
    if data_folder is None:
        get_history = partial(store.load_latest, stages.HISTORY)
        get_inputs = partial(store.load_latest, stages.FORECAST_INPUTS)
    else:
        get_history = partial(save_history, store, data_folder, **history_options)
        get_inputs = partial(save_forecast_inputs, store, data_folder, years)
    if years is None:
        history, inputs = get_history(), None
    else:
        history, inputs = run_concurrently(store.spark, [get_history, get_inputs])
    if data_folder and data_folder.skipped:
        skipped_df = create_small_dataframe(
            store.spark, data_folder.skipped, SKIPPED_SCHEMA
        ).coalesce(1)
        store.save(stages.SKIPPED_EXTRACTS, skipped_df, {"data_dir": data_folder.path})
    return history, inputs


def _run_stages_separately(
    store: RunStore, data_dir: str, recipe: FeatureRecipe, **predict_kwargs
) -> RunResult:
    """Assemble, grid-search ridge models and predict, with each stage reading saved outputs."""
    _load_or_build_inputs(store, DataFolder(data_dir), FORECAST_YEARS, {})
    model_name = run(
        store, process="train", source="saved", recipe=recipe, grid=RIDGE_GRID
    ).model_name
    return run(
        store,
        process="predict",
        source="saved",
        model_name=model_name,
        **predict_kwargs,
    )
