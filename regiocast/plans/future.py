"""Build the future panel from official forecasts and each municipality's history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from regiocast.functions.numbers import whole_number
from regiocast.functions.periods import ceil_to_multiple, closing_year
from regiocast.functions.regions import is_single_region
from regiocast.functions.text import strip
from regiocast.models.trained import Preprocessor
from regiocast.operators.columns import select_columns
from regiocast.operators.projection import extend_with_forecasts
from regiocast.operators.reshape import PivotColumn, pivot_sum
from regiocast.plans import stages
from regiocast.plans.history import save_history
from regiocast.plans.preparation import FeatureRecipe
from regiocast.runtime import run_concurrently
from regiocast.sources.store import RunStore, Snapshot, get_or_create_store
from regiocast.sources.tables import DataFolder, Sources, read_table
from regiocast.vocabulary import (
    ASSEMBLED_PANEL,
    CARE_TARGETS,
    INHABITANTS,
    MUNICIPALITY_NAME,
    NAME_YEAR_KEYS,
    REGION_CODE,
    YEAR,
)

FORECAST_YEARS = (2020, 2021, 2022, 2023)
# Population is only forecast for every fifth year, so inputs must extend to the next such year.
POPULATION_FORECAST_STEP = 5

# Region-name substrings that identify area and province total rows.
_TOTAL_ROW_MARKERS = ("(CR)", "(PV)")
# Forecast household types that have a matching column in the history.
_HOUSEHOLD_PIVOT_COLUMNS = (
    PivotColumn("eenpersoonshuishoudens", "Eenpersoonshuishouden", "units"),
    PivotColumn(
        "poptotaalaantalparticulierehuishoudens", "Particulier huishouden", "units"
    ),
)

# Default measures to project in proportion to population when no recipe is given.
PROPORTIONAL_MEASURES = (
    "mannen",
    "vrouwen",
    "ongehuwd",
    "gescheiden",
    "verweduwd",
    "huishoudenszonderkinderen",
    "huishoudensmetkinderen",
    "gemiddeldehuishoudensgrootte",
    "alleenstaande_mannen",
    "alleenstaande_vrouwen",
    "ouder_in_eenouderhuishouden_mannen",
    "ouder_in_eenouderhuishouden_vrouwen",
    "poparbeidsongeschiktheidtotaal",
    "popwerkloosheid",
)


@dataclass(frozen=True)
class ExtensionConfig:
    """Options for extending the history into the forecast years.

    Attributes:
        base_period: the year whose per-capita shares are held constant; defaults to the latest.
        whole_horizon_only: project only regions whose forecasts reach the last forecast year.
        keep_overlap: keep forecasts for years that overlap with the history.
    """

    base_period: int | None = None
    whole_horizon_only: bool = False
    keep_overlap: bool = False


def assemble_forecast_inputs(
    spark: SparkSession, data_dir: Sources, years: Sequence[int]
) -> DataFrame:
    """Return one row per municipality and household forecast year, up to the horizon.

    Values are converted from thousands to units. A municipality without a forecast gets one row
    with a null year and null measures.
    """
    horizon = ceil_to_multiple(max(years), POPULATION_FORECAST_STEP)
    household_forecast = read_table(spark, data_dir, "household_forecast")
    point_forecast = household_forecast.where(col("prognoseinterval") == "Prognose")
    households = pivot_sum(
        _convert_thousands_to_units(point_forecast, "particulierehuishoudens", horizon),
        NAME_YEAR_KEYS,
        "samenstellingvanhethuishouden",
        _HOUSEHOLD_PIVOT_COLUMNS,
        keep_empty=True,
    )
    population_forecast = read_table(spark, data_dir, "population_forecast")
    inhabitants = (
        _convert_thousands_to_units(
            population_forecast, "bevolkingaanheteindvandeperiode", horizon
        )
        .groupBy(*NAME_YEAR_KEYS)
        .agg(F.max("units").alias(INHABITANTS))
    )
    municipalities = read_table(spark, data_dir, "municipalities").select(
        strip("code1gemeente").alias(REGION_CODE),
        strip("naam2gemeente").alias(MUNICIPALITY_NAME),
    )
    forecasts = households.join(inhabitants, list(NAME_YEAR_KEYS), "left")
    return municipalities.join(forecasts, MUNICIPALITY_NAME, "left").select(
        *ASSEMBLED_PANEL.keys,
        MUNICIPALITY_NAME,
        *(column.name for column in _HOUSEHOLD_PIVOT_COLUMNS),
        INHABITANTS,
    )


def save_forecast_inputs(
    store: RunStore, data_dir: Sources, years: Sequence[int]
) -> Snapshot:
    """Assemble the forecast inputs for ``years`` and save them as a snapshot."""
    inputs = assemble_forecast_inputs(store.spark, data_dir, years)
    settings = DataFolder.of(data_dir).settings | {"years": list(years)}
    return store.save(stages.FORECAST_INPUTS, inputs, settings)


def save_extension(
    store: RunStore,
    history: Snapshot,
    inputs: Snapshot,
    preparation: Preprocessor | None = None,
    extension: ExtensionConfig = ExtensionConfig(),
) -> Snapshot:
    """Extend the forecast rows with the input columns of ``preparation`` and save them.

    The preprocessor's recipe determines which columns are projected. Without a preprocessor, all
    history columns except the targets and the period label are added.
    """
    if preparation is None:
        history_df, proportional_columns = (
            history.table.drop("perioden", *CARE_TARGETS),
            PROPORTIONAL_MEASURES,
        )
    else:
        columns = dict.fromkeys(
            [*ASSEMBLED_PANEL.keys, INHABITANTS, *preparation.inputs]
        )
        history_df = select_columns(history.table, list(columns))
        proportional_columns = FeatureRecipe.of(preparation).moving(preparation.inputs)
    projected_columns = [
        name for name in proportional_columns if name not in inputs.table.columns
    ]
    options = asdict(extension)
    future_df = extend_with_forecasts(
        history_df,
        inputs.table,
        ASSEMBLED_PANEL,
        projected_columns,
        INHABITANTS,
        **options,
    )
    settings = {"projected": projected_columns, "base": INHABITANTS, **options}
    return store.save(stages.EXTENDED, future_df, settings, [history, inputs])


def build_forecast_inputs(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    years: Sequence[int] = FORECAST_YEARS,
) -> DataFrame:
    """Join the municipality list to the household and population forecasts and save the result."""
    return save_forecast_inputs(
        get_or_create_store(spark, store), data_dir, years
    ).table


def extend_panel(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    years: Sequence[int] = FORECAST_YEARS,
    extension: ExtensionConfig = ExtensionConfig(),
) -> DataFrame:
    """Extend every historical measure into the forecast years and save the future rows."""
    store = get_or_create_store(spark, store)
    history, inputs = run_concurrently(
        spark,
        [
            partial(save_history, store, data_dir),
            partial(save_forecast_inputs, store, data_dir, years),
        ],
    )
    return save_extension(store, history, inputs, extension=extension).table


def extend_panel_to_horizon(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Extend the panel with all forecast rows, projecting only regions that reach the horizon."""
    extension = ExtensionConfig(whole_horizon_only=True, keep_overlap=True)
    return extend_panel(spark, data_dir, store, extension=extension)


def _convert_thousands_to_units(
    forecast_df: DataFrame, value_column: str, horizon: int
) -> DataFrame:
    regions_df = forecast_df.where(
        is_single_region(col("regioindeling"), _TOTAL_ROW_MARKERS)
    )
    converted_df = regions_df.withColumns(
        {
            MUNICIPALITY_NAME: col("regioindeling"),
            YEAR: closing_year("perioden"),
            "units": whole_number(col(value_column), 1000),
        }
    )
    return converted_df.where(col(YEAR) <= horizon)
