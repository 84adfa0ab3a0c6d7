"""Household help per district and half-year: a finer-grained panel for training and maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide

from regiocast.features.scaling import RangeScaler, Shares, Standardizer
from regiocast.functions.periods import half_year_number
from regiocast.functions.regions import DISTRICT, NEIGHBOURHOOD
from regiocast.functions.text import strip
from regiocast.models.candidates import Candidate, reads_rows
from regiocast.models.examples import LabelledDataset
from regiocast.models.grids import LINEAR_GRID, SEARCH_FOLDS
from regiocast.models.search import search
from regiocast.models.split import TrainTestSplit
from regiocast.models.trained import Preprocessor, save_best_model
from regiocast.operators.columns import select_columns, require_columns
from regiocast.operators.filters import (
    drop_incomplete_rows,
    get_latest_per_key,
    filter_subset,
)
from regiocast.operators.joins import join_lookup, semi_join
from regiocast.operators.reshape import sum_by
from regiocast.plans import stages
from regiocast.plans.care import PUBLICATION_ORDER, select_figures_with_region_code
from regiocast.sources.store import RunStore, Snapshot, get_or_create_store
from regiocast.sources.tables import read_level, read_table
from regiocast.vocabulary import (
    ASSEMBLED_PANEL,
    CARE_TARGETS,
    CARE_TYPE,
    COUNTS,
    COUNTS_BY_BASE,
    HOUSEHOLD_HELP,
    INHABITANTS,
    KEY_FIGURES,
    MEASURES,
    MUNICIPALITY_NAME,
    NAME_YEAR_KEYS,
    PUBLISHED_PANEL,
    PUBLISHED_CODE,
    RATES,
    REGION_CODE,
    YEAR,
)

HALF_YEAR_KEYS = (*ASSEMBLED_PANEL.keys, "periodennum")
CLIENT_SHARE = "percentageclienten"


def assemble_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the latest care record per district and half-year to that year's key figures."""
    care_use = read_table(spark, data_dir, "care_use")
    half_year_df = (
        select_figures_with_region_code(
            filter_subset(
                care_use, level=DISTRICT, equal_to={CARE_TYPE: HOUSEHOLD_HELP}
            )
        )
        .withColumn("periodennum", half_year_number("perioden"))
        .where(isnotnull("periodennum"))
        .select(*HALF_YEAR_KEYS, *PUBLICATION_ORDER, *CARE_TARGETS)
    )
    latest_df = get_latest_per_key(half_year_df, HALF_YEAR_KEYS, PUBLICATION_ORDER)
    joined_df = latest_df.join(
        read_level(spark, data_dir, DISTRICT), ASSEMBLED_PANEL.keys
    )
    return select_columns(
        joined_df, [*HALF_YEAR_KEYS, MUNICIPALITY_NAME, *CARE_TARGETS, *KEY_FIGURES]
    )


def save_district_shares(store: RunStore) -> Snapshot:
    """Convert the latest district snapshot's counts to shares, min-max scale the rest, and save."""
    districts = store.load_latest(stages.DISTRICTS)
    columns = [*CARE_TARGETS, *COUNTS, *RATES]
    require_columns(
        districts.table, [*HALF_YEAR_KEYS, *columns], f"Snapshot {districts.name}"
    )
    df = districts.table.select(*HALF_YEAR_KEYS, _client_share(), *columns)
    shares_df = Shares(COUNTS_BY_BASE, prefix="").transform(df)
    scaled_columns = ["clienten", *COUNTS_BY_BASE, *RATES]
    prepared_df = RangeScaler(scaled_columns).fit(shares_df).transform(shares_df)
    settings = {"shares": COUNTS_BY_BASE, "scaled": scaled_columns}
    return store.save(stages.DISTRICT_SHARES, prepared_df, settings, [districts])


def build_district_half_years(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Save household-help use per district and half-year, with the district's key figures."""
    districts = assemble_districts(spark, data_dir)
    store = get_or_create_store(spark, store)
    return store.save(stages.DISTRICTS, districts, {"data_dir": data_dir}).table


def prepare_district_shares(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Build the district table, then prepare the saved snapshot for training."""
    store = get_or_create_store(spark, store)
    build_district_half_years(spark, data_dir, store)
    return save_district_shares(store).table


def train_district_models(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    grid: Sequence[Candidate] = LINEAR_GRID,
) -> DataFrame:
    """Grid-search models of the client share on the prepared district table and save the best.

    Both halves of a year have the same features, so the train/test split keeps them together.
    """
    store = get_or_create_store(spark, store)
    build_district_half_years(spark, data_dir, store)
    prepared = save_district_shares(store)
    features = [*COUNTS, *RATES]
    split_df = TrainTestSplit().assign(
        drop_incomplete_rows(prepared.table, [CLIENT_SHARE]), ASSEMBLED_PANEL.keys
    )
    scaler = Standardizer(features).fit(split_df.where(~col("is_test")))
    dataset = LabelledDataset.of(
        scaler.transform(split_df),
        HALF_YEAR_KEYS,
        features,
        CLIENT_SHARE,
        reread=reads_rows(grid),
    )
    result = search(dataset.in_folds(SEARCH_FOLDS), grid)
    preprocessor = Preprocessor(features, features, [scaler])
    save_best_model(store, stages.DISTRICT_MODEL, result, preprocessor, prepared.name)
    return result.as_table()


def district_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join district boundaries to the half-yearly share of inhabitants receiving household help."""
    boundaries = read_table(spark, data_dir, "boundaries").withColumnRenamed(
        "wk_code", REGION_CODE
    )
    shares_df = assemble_districts(spark, data_dir).select(
        *HALF_YEAR_KEYS, _client_share()
    )
    joined_df = join_lookup(boundaries, shares_df, ASSEMBLED_PANEL.keys, "inner")
    return joined_df.select(
        *shares_df.columns, F.hex("geometrie").alias("geometrie_hex")
    )


def slice_by_keys(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2018, 2019)
) -> DataFrame:
    """Return the key figures for ``years`` of districts that have a boundary in the same year."""
    boundaries = read_table(spark, data_dir, "boundaries").where(col(YEAR).isin(*years))
    boundary_keys = boundaries.select(col("wk_code").alias(REGION_CODE), YEAR)
    key_figures = read_table(spark, data_dir, "key_figures").where(
        col(YEAR).isin(*years)
    )
    matched_df = semi_join(
        key_figures.withColumn(REGION_CODE, strip(PUBLISHED_CODE)), boundary_keys
    )
    return select_columns(
        matched_df, [*PUBLISHED_PANEL.keys, MUNICIPALITY_NAME, *MEASURES]
    )


def neighbourhood_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the neighbourhood count columns by municipality name and year."""
    neighbourhoods = read_level(spark, data_dir, NEIGHBOURHOOD)
    return sum_by(neighbourhoods, NAME_YEAR_KEYS, COUNTS, count_as="n_neighbourhoods")


def _client_share() -> Column:
    return try_divide("clienten", INHABITANTS).alias(CLIENT_SHARE)
