"""Jobs for the care figures: the model targets, published in batches and revised over time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from regiocast.functions.numbers import total
from regiocast.functions.periods import WHOLE_YEAR, period_grain
from regiocast.functions.regions import MUNICIPALITY, region_level
from regiocast.functions.text import strip
from regiocast.operators.filters import get_latest_per_key, filter_subset
from regiocast.panel import Panel
from regiocast.sources.incremental import EARLIER, KeyedTable
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import Sources, read_table
from regiocast.vocabulary import (
    ASSEMBLED_PANEL,
    CARE_LABEL,
    CARE_TARGETS,
    CARE_TYPE,
    HOUSEHOLD_HELP,
    MUNICIPALITY_NAME,
    PUBLISHED_CODE,
    REGION_CODE,
    YEAR,
)

# CARE_KEY identifies a figure. Its current revision is the last one in PUBLICATION_ORDER.
CARE_KEY = (REGION_CODE, YEAR, "perioden", CARE_TYPE)
PUBLICATION_ORDER = ("gepubliceerd_op", "id")

_STORED_FIGURES_SCHEMA = (
    "codering_regio string, jaar int, perioden string, typemaatwerkarrangement string, "
    "id bigint, gepubliceerd_op timestamp_ntz, clienten double, clientenper1000inwoners double"
)
# A theta sketch retains 2 ** 14 hashes. It is exact up to that count, with about 0.8% error above.
_SKETCH_BITS = 14


def select_figures_with_region_code(care_use_df: DataFrame) -> DataFrame:
    """Select the key, publication and target columns of the figures that have a region code."""
    figures_df = care_use_df.where(isnotnull(PUBLISHED_CODE))
    figures_df = figures_df.withColumn(REGION_CODE, strip(PUBLISHED_CODE))
    return figures_df.select(*CARE_KEY, *PUBLICATION_ORDER, *CARE_TARGETS)


def get_current_figures_table(store: RunStore) -> KeyedTable:
    """Return the stored table that holds the current figure for each key."""
    return KeyedTable(
        store.folder("care_figures"),
        _STORED_FIGURES_SCHEMA,
        YEAR,
        CARE_KEY,
        PUBLICATION_ORDER,
    )


def upsert_delivery(target_table: KeyedTable, delivery_df: DataFrame) -> DataFrame:
    """Upsert a delivery of care figures and return every record with its merge ``outcome``."""
    previous_values = struct(*(col(EARLIER)[name].alias(name) for name in CARE_TARGETS))
    outcome = (
        when(isnull(EARLIER), "inserted")
        .when(previous_values == struct(*CARE_TARGETS), "unchanged")
        .otherwise("updated")
    )
    merged_df = target_table.revise(select_figures_with_region_code(delivery_df))
    return merged_df.select(*CARE_KEY, "id", *CARE_TARGETS, outcome.alias("outcome"))


def get_panel_for_grain(grain: str) -> Panel:
    """Return the panel keys for yearly or half-yearly data."""
    return (
        ASSEMBLED_PANEL
        if grain == WHOLE_YEAR
        else replace(ASSEMBLED_PANEL, within=("perioden",))
    )


def published_care_use(
    spark: SparkSession,
    data_dir: Sources,
    level: str,
    care_type: str,
    grain: str = WHOLE_YEAR,
) -> DataFrame:
    """Return the latest published figure per region and period for one level and care type."""
    care_use_df = read_table(spark, data_dir, "care_use")
    filtered_df = filter_subset(
        care_use_df, level=level, grain=grain, equal_to={CARE_TYPE: care_type}
    )
    latest_df = get_latest_per_key(
        select_figures_with_region_code(filtered_df),
        get_panel_for_grain(grain).keys,
        PUBLICATION_ORDER,
    )
    return latest_df.drop(*PUBLICATION_ORDER)


def municipal_care_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model target: yearly household-help use per municipality."""
    return published_care_use(spark, data_dir, MUNICIPALITY, HOUSEHOLD_HELP)


def care_use_subtables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current figures per region level, period grain, care type and year."""
    care_use_df = read_table(spark, data_dir, "care_use")
    figures_df = select_figures_with_region_code(
        care_use_df.where(region_level(col(PUBLISHED_CODE)).isNotNull())
    )
    latest_df = get_latest_per_key(
        figures_df.drop(CARE_LABEL), CARE_KEY, PUBLICATION_ORDER
    )
    return latest_df.groupBy(
        region_level(col(REGION_CODE)).alias("region_level"),
        period_grain("perioden").alias("grain"),
        CARE_TYPE,
        YEAR,
    ).agg(
        count("*").alias("n_cells"),
        count_distinct(REGION_CODE).alias("n_regions"),
        count_if(isnull("clienten")).alias("n_missing"),
        total("clienten").alias("clienten"),
    )


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct regions and municipalities per year and care type with theta sketches."""

    def estimate_distinct(col_name: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(strip(col_name), _SKETCH_BITS))

    return (
        read_table(spark, data_dir, "care_use")
        .groupBy(YEAR, CARE_TYPE)
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct(PUBLISHED_CODE).alias("n_regions"),
            estimate_distinct(MUNICIPALITY_NAME).alias("n_municipalities"),
        )
    )


def merge_revised_figures(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    later_from: datetime = datetime(2019, 1, 1),
) -> DataFrame:
    """Store the figures published before ``later_from``, then upsert the later delivery."""
    care_use_df = read_table(spark, data_dir, "care_use")
    target_table = get_current_figures_table(get_or_create_store(spark, store))
    is_later = col("gepubliceerd_op") >= lit(later_from.isoformat()).cast(
        "timestamp_ntz"
    )
    target_table.upsert(select_figures_with_region_code(care_use_df.where(~is_later)))
    return upsert_delivery(target_table, care_use_df.where(is_later))
