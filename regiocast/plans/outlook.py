"""Convert forecasts to expected client counts and evaluate forecast reliability."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    sqrt,
    when,
)

from regiocast.functions.text import strip
from regiocast.models.candidates import Candidate, LeastSquares, KNeighbours
from regiocast.models.examples import LabelledDataset
from regiocast.models.grids import NEIGHBOUR_COUNTS, SEARCH_FOLDS
from regiocast.models.linear import PREDICTION
from regiocast.models.search import CandidateScore, cross_validate
from regiocast.operators.joins import get_latest_period, outer_join_all
from regiocast.operators.projection import extend_with_forecasts
from regiocast.plans.forecasting import run_linear_forecast
from regiocast.plans.future import FORECAST_YEARS
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    history_for,
    prepare_training_panels,
)
from regiocast.plans.training import split_labelled_rows
from regiocast.runtime import run_concurrently, create_small_dataframe
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import read_table
from regiocast.vocabulary import (
    ASSEMBLED_PANEL,
    CARE_LABEL,
    INHABITANTS,
    REGION_CODE,
    YEAR,
)

SPLIT_CANDIDATES = (LeastSquares(), *map(KNeighbours, NEIGHBOUR_COUNTS))
# Relative tolerance beyond the training min and max before a feature counts as out of range.
RANGE_TOLERANCE = 1e-6


def province_client_outlook(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Convert the forecast rates to expected client counts per province and year.

    The totals include only municipalities with both a rate and an inhabitant count. ``n_counted``
    is the number of those, out of ``n_municipalities``.
    """
    result = run_linear_forecast(get_or_create_store(spark, store), data_dir)
    rates_df = result.forecast
    inhabitants_df = result.extended.select(*ASSEMBLED_PANEL.keys, INHABITANTS)
    provinces_df = read_table(spark, data_dir, "municipalities").select(
        strip("code1gemeente").alias(REGION_CODE),
        strip("naam33provincies").alias("province"),
    )
    clients = col(PREDICTION) * col(INHABITANTS) / 1000
    return (
        rates_df.join(inhabitants_df, ASSEMBLED_PANEL.keys)
        .join(provinces_df, REGION_CODE)
        .groupBy("province", YEAR)
        .agg(
            count("*").alias("n_municipalities"),
            count(clients).alias("n_counted"),
            F.sum(when(clients.isNotNull(), col(INHABITANTS))).alias("inhabitants"),
            F.sum(clients).alias("expected_clients"),
        )
    )


def audit_forecast(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    years: Sequence[int] = FORECAST_YEARS,
) -> DataFrame:
    """Report the forecast status and input quality for each municipality and year.

    ``n_mean_filled`` counts the inputs imputed with the mean of the full history, and
    ``n_out_of_range`` counts the features outside the training range. ``status`` is the first
    failed check, from a missing source to an out-of-range feature, or ``ok`` if all pass.
    """
    result = run_linear_forecast(get_or_create_store(spark, store), data_dir, years)
    preprocessor = result.model.preparation
    keys = ASSEMBLED_PANEL.keys
    min_max_exprs = [array(F.min(name), F.max(name)) for name in preprocessor.features]
    feature_ranges = zip(
        preprocessor.features,
        result.search.examples.training.rows.agg(*min_max_exprs).first(),
    )
    out_of_range_count = _count_true(
        ~col(name).between(
            low - RANGE_TOLERANCE * abs(low), high + RANGE_TOLERANCE * abs(high)
        )
        for name, (low, high) in feature_ranges
    )
    imputed_count = _count_true(map(isnull, preprocessor.inputs))
    diagnostics_df = outer_join_all(
        [
            result.inputs.select(*keys, lit(True).alias("has_input")),
            result.forecast.select(*keys, PREDICTION),
            result.extended.select(*keys, imputed_count.alias("n_mean_filled")),
            result.scored.select(*keys, out_of_range_count.alias("n_out_of_range")),
        ],
        keys,
    )

    is_recent = col(YEAR) == get_latest_period(result.history, ASSEMBLED_PANEL)
    region_flags_df = result.history.select(
        REGION_CODE, is_recent.alias("recent"), lit(False)
    )
    region_flags_df = region_flags_df.union(
        result.inputs.select(REGION_CODE, lit(False), lit(True))
    )
    regions_df = (
        region_flags_df.toDF(REGION_CODE, "recent", "listed")
        .dropna(subset=REGION_CODE)
        .groupBy(REGION_CODE)
        .agg(bool_or("recent").alias("recent"), bool_or("listed").alias("listed"))
    )
    status = (
        when(~col("recent"), "no_recent_history")
        .when(~col("listed"), "not_listed")
        .when(isnull("has_input"), "no_forecast_input")
        .when(isnull(PREDICTION), "no_prediction")
        .when(col("n_mean_filled") > 0, "mean_filled")
        .when(col("n_out_of_range") > 0, "out_of_range")
        .otherwise("ok")
    )
    region_years_df = regions_df.withColumn(YEAR, explode(lit(sorted(set(years)))))
    return region_years_df.join(diagnostics_df, keys, "left").select(
        *keys, status.alias("status"), PREDICTION, "n_mean_filled", "n_out_of_range"
    )


def backtest_forecast(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Hold out the last ``years`` of history, forecast them from earlier data and report the errors.

    Observed inhabitant counts are used in place of their forecast. For each horizon, the
    least-squares forecast is compared with a naive baseline that carries forward each
    municipality's rate from the cutoff year.
    """
    history_df = history_for(spark, data_dir, DEFAULT_RECIPE).table
    cutoff_year = (get_latest_period(history_df, ASSEMBLED_PANEL) or 0) - years
    train_df = history_df.where(col(YEAR) <= cutoff_year)
    holdout_df = history_df.where(col(YEAR) > cutoff_year)
    [prepared] = prepare_training_panels(train_df, [DEFAULT_RECIPE])
    features = prepared.preparation.features
    dataset = LabelledDataset.of(
        split_labelled_rows(prepared), ASSEMBLED_PANEL.keys, features, CARE_LABEL
    )

    observed_df = train_df.select(*ASSEMBLED_PANEL.keys, *prepared.preparation.inputs)
    inhabitants_df = holdout_df.select(*ASSEMBLED_PANEL.keys, INHABITANTS)
    proportional_cols = DEFAULT_RECIPE.moving(prepared.preparation.inputs)
    extended_df = extend_with_forecasts(
        observed_df, inhabitants_df, ASSEMBLED_PANEL, proportional_cols, INHABITANTS
    )
    forecast_df = (
        LeastSquares()
        .fit(dataset)
        .transform(prepared.preparation.transform(extended_df))
    )

    rate = col(CARE_LABEL)
    baseline_df = train_df.where(col(YEAR) == cutoff_year).select(
        REGION_CODE, rate.alias("carried")
    )
    evaluation_df = (
        forecast_df.select(*ASSEMBLED_PANEL.keys, PREDICTION)
        .join(baseline_df, REGION_CODE)
        .join(holdout_df.select(*ASSEMBLED_PANEL.keys, rate), ASSEMBLED_PANEL.keys)
        .dropna()
    )
    return evaluation_df.groupBy((col(YEAR) - cutoff_year).alias("years_ahead")).agg(
        count("*").alias("n_cases"),
        avg(col(PREDICTION) - rate).alias("mean_error"),
        sqrt(avg((col(PREDICTION) - rate) ** 2)).alias("rmse_forecast"),
        sqrt(avg((col("carried") - rate) ** 2)).alias("rmse_carried"),
    )


def compare_splits(
    spark: SparkSession, data_dir: str, grid: Sequence[Candidate] = SPLIT_CANDIDATES
) -> DataFrame:
    """Measure how leakage between years of the same municipality affects the validation error.

    Each candidate is cross-validated on row-level folds, as in the model search, and on folds
    grouped by municipality, which estimates the error for an unseen municipality.
    """
    [prepared] = prepare_training_panels(
        history_for(spark, data_dir, DEFAULT_RECIPE).table, [DEFAULT_RECIPE]
    )
    features = prepared.preparation.features

    def cross_validate_by(split_keys: Sequence[str]) -> list[CandidateScore]:
        rows = split_labelled_rows(prepared, split_keys)
        dataset = LabelledDataset.of(
            rows, ASSEMBLED_PANEL.keys, features, CARE_LABEL, reread=True
        )
        return cross_validate(dataset.in_folds(SEARCH_FOLDS), grid)

    cv_tasks = [
        partial(cross_validate_by, ASSEMBLED_PANEL.keys),
        partial(cross_validate_by, ASSEMBLED_PANEL.entity),
    ]
    rows = [
        (
            row_score.candidate.family,
            row_score.candidate.strength,
            row_score.cv_rmse,
            region_score.cv_rmse,
        )
        for row_score, region_score in zip(*run_concurrently(spark, cv_tasks))
    ]
    schema = "family string, param double, cv_rmse_by_row double, cv_rmse_by_municipality double"
    return create_small_dataframe(spark, rows, schema)


def _count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return size(F.filter(array(*conditions), lambda condition: condition))
