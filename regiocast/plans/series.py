"""Gap filling and extrapolation for each region's time series of key figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regiocast.operators.fill import FillRule, fill_gaps, repartition_by_entity
from regiocast.operators.projection import (
    add_future_rows,
    project_shares,
    projection_errors,
    share_stability,
)
from regiocast.sources.tables import read_panel
from regiocast.vocabulary import (
    COUNTS,
    INHABITANTS,
    MEASURES,
    OCCASIONAL_MEASURES,
    PUBLISHED_PANEL,
    RATES,
    REGION_TEXT_COLUMNS,
    REGIONAL_TARGETS,
    YEAR,
)

# Count columns that are projected as a share of the population.
PROJECTED_COUNTS = (
    "mannen",
    "vrouwen",
    "ongehuwd",
    "gescheiden",
    "verweduwd",
    "huishoudenszonderkinderen",
    "huishoudensmetkinderen",
)

LIMITED_FILLS = {
    "forward_1": FillRule(direction="forward", limit=1),
    "backward_1": FillRule(direction="backward", limit=1),
    "both_1": FillRule(direction="both", limit=1),
    "inside_only": FillRule(direction="both", area="inside"),
    "outside_only": FillRule(direction="both", area="outside"),
}


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate measures linearly by row position; forward-fill trailing (not leading) nulls."""
    return _read_filled_series(spark, data_dir, MEASURES, FillRule("linear"))


def interpolate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the counts linearly by year, which accounts for years that have no row."""
    return _read_filled_series(spark, data_dir, COUNTS, FillRule("axis"))


def interpolate_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in the rates with the nearest observation."""
    return _read_filled_series(spark, data_dir, RATES, FillRule("nearest"))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each region's text columns and rarely published measures."""
    return _read_filled_series(
        spark, data_dir, [*REGION_TEXT_COLUMNS, *OCCASIONAL_MEASURES], FillRule("carry")
    )


def interpolate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the population under five limit, direction and area settings, one column each."""
    aliased_columns = [col(INHABITANTS).alias(name) for name in LIMITED_FILLS]
    panel_df = _read_series(spark, data_dir, [INHABITANTS]).select(
        *PUBLISHED_PANEL.keys, *aliased_columns
    )
    return fill_gaps(panel_df, PUBLISHED_PANEL, LIMITED_FILLS)


def extend_by_spine(
    spark: SparkSession, data_dir: str, years_ahead: int = 3
) -> DataFrame:
    """Extend the panel without official forecasts: append empty future rows, then fill the gaps."""
    measures = [*COUNTS, *RATES, *REGIONAL_TARGETS]
    spine_df = add_future_rows(
        _read_series(spark, data_dir, measures), PUBLISHED_PANEL, years_ahead
    )
    spine_df = spine_df.select(*PUBLISHED_PANEL.keys, "is_future", *measures)
    return fill_gaps(
        spine_df, PUBLISHED_PANEL, dict.fromkeys(measures, FillRule("linear"))
    )


def project_by_ratio(
    spark: SparkSession, data_dir: str, base_year: int = 2019
) -> DataFrame:
    """Replace counts in all years with the population times the region's share in ``base_year``."""
    panel_df = read_panel(spark, data_dir, [INHABITANTS, *PROJECTED_COUNTS])
    return project_shares(
        panel_df, PUBLISHED_PANEL, PROJECTED_COUNTS, INHABITANTS, base_year
    )


def ratio_stability(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2017, 2018, 2019)
) -> DataFrame:
    """Measure the stability of each region's shares over ``years`` to check they can be projected."""
    panel_df = read_panel(spark, data_dir, [INHABITANTS, *PROJECTED_COUNTS])
    recent_df = panel_df.where(col(YEAR).isin(*years))
    return share_stability(recent_df, PUBLISHED_PANEL, PROJECTED_COUNTS, INHABITANTS)


def backtest_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the share-based projection and a forward-fill baseline on later observations."""
    panel_df = read_panel(spark, data_dir, [INHABITANTS, *PROJECTED_COUNTS])
    return projection_errors(panel_df, PUBLISHED_PANEL, PROJECTED_COUNTS, INHABITANTS)


def _read_filled_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str], rule: FillRule
) -> DataFrame:
    return fill_gaps(
        _read_series(spark, data_dir, columns),
        PUBLISHED_PANEL,
        dict.fromkeys(columns, rule),
    )


def _read_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return repartition_by_entity(read_panel(spark, data_dir, columns), PUBLISHED_PANEL)
