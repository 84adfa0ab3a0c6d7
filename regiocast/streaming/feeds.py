"""Streaming jobs that incrementally update tables as files arrive.

Each ``follow_`` function ingests new files from a file stream source into a store and returns the
updated table. Results do not depend on arrival order, batch size or restarts. Late data is never
dropped, so there are no watermarks.

Each ``stream_`` function backfills a store from a full source table in the same way, and
resumes from its checkpoint when called again with the same store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from regiocast.functions.numbers import total
from regiocast.functions.regions import NEIGHBOURHOOD, is_level
from regiocast.functions.text import strip
from regiocast.models.linear import PREDICTION
from regiocast.operators.joins import join_lookup
from regiocast.operators.profile import count_missing
from regiocast.operators.reshape import sum_by
from regiocast.plans import stages
from regiocast.plans.care import (
    select_figures_with_region_code,
    get_current_figures_table,
)
from regiocast.plans.households import (
    POSTCODE_YEAR,
    select_postcode_figures,
    build_postcode_crosswalk,
)
from regiocast.plans.ingest import HOUSING_LAYOUT
from regiocast.plans.regional_models import score_regions, train_regional_model
from regiocast.runtime import cached, run_concurrently, materialize
from regiocast.sources.incremental import BatchTable, KeyedTable, TotalsTable
from regiocast.sources.pages import (
    SKIPPED_STATUSES,
    PageLayout,
    page_records,
    parse_pages,
    skipped_pages,
)
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import read_table
from regiocast.streaming.inbox import FileStreamSource, deduplicate_stream
from regiocast.vocabulary import (
    INHABITANTS,
    MEASURES,
    MUNICIPALITY_NAME,
    NAME_YEAR_KEYS,
    PUBLISHED_PANEL,
    PUBLISHED_CODE,
    YEAR,
)


def follow_care_use(inbox: FileStreamSource, store: RunStore) -> DataFrame:
    """Upsert care figures into the current figures table; quarantine rows without a region code."""
    stream_df = inbox.stream()
    figures_table = get_current_figures_table(store)
    quarantine_table = BatchTable(store.folder("care_quarantine"), stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            partial(figures_table.upsert, select_figures_with_region_code(batch_df)),
            partial(
                quarantine_table.append,
                batch_df.where(isnull(PUBLISHED_CODE)),
                batch_id,
            ),
        ]
        run_concurrently(store.spark, writes)

    inbox.drain(stream_df, store.folder("progress/care_figures"), process_batch)
    return figures_table.read()


def follow_pages(
    inbox: FileStreamSource, store: RunStore, layout: PageLayout = HOUSING_LAYOUT
) -> DataFrame:
    """Deduplicate pages, append their full records, and track skipped pages and load statistics."""
    parsed_df = parse_pages(
        deduplicate_stream(inbox.stream(), "page_id"), layout.renames
    )
    records_table = BatchTable(
        store.folder("page_records"), page_records(parsed_df, layout).schema
    )
    skipped_table = BatchTable(
        store.folder("skipped_pages"), skipped_pages(parsed_df).schema
    )
    stats_schema = _compute_page_load_stats(parsed_df, layout).schema
    stats_table = TotalsTable(
        store.folder("page_loads"), stats_schema, YEAR, _aggregate_load_stats
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            writes = [
                partial(records_table.append, page_records(batch_df, layout), batch_id),
                partial(skipped_table.append, skipped_pages(batch_df), batch_id),
                partial(
                    stats_table.append,
                    _compute_page_load_stats(batch_df, layout),
                    batch_id,
                ),
            ]
            # Consume the batch to update the deduplication state, even if all writes already ran.
            batch_df.count()
            run_concurrently(store.spark, writes)

    inbox.drain(parsed_df, store.folder("progress/pages"), process_batch)
    return stats_table.read()


def follow_households(
    inbox: FileStreamSource, store: RunStore, key_figures: DataFrame
) -> DataFrame:
    """Sum postcode figures by municipality, year and label using a materialised crosswalk."""
    crosswalk_df = materialize(
        build_postcode_crosswalk(key_figures).drop("n_neighbourhoods")
    )
    aggregate_totals = partial(
        sum_by, keys=[*NAME_YEAR_KEYS, "label"], measures=["n_rows", "bevolking"]
    )

    def compute_subtotals(figures_df: DataFrame) -> DataFrame:
        # Pre-aggregate to avoid join skew: even a hot postcode is reduced to a few rows.
        postcode_totals_df = sum_by(
            figures_df, [*POSTCODE_YEAR, "label"], ["bevolking"], count_as="n_rows"
        )
        return join_lookup(crosswalk_df, postcode_totals_df, POSTCODE_YEAR, "inner")

    stream_df = select_postcode_figures(inbox.stream())
    schema = aggregate_totals(compute_subtotals(stream_df)).schema
    totals_table = TotalsTable(
        store.folder("household_totals"), schema, YEAR, aggregate_totals
    )
    inbox.drain(
        stream_df,
        store.folder("progress/household_totals"),
        lambda batch_df, batch_id: totals_table.append(
            compute_subtotals(batch_df), batch_id
        ),
    )
    return totals_table.read()


def follow_missing_values(inbox: FileStreamSource, store: RunStore) -> DataFrame:
    """Count missing values per measure and year, keeping one state row for each count."""
    counts_df = count_missing(inbox.stream(), MEASURES, by=[YEAR])
    profile_table = KeyedTable(
        store.folder("missing_profile"),
        counts_df.schema,
        YEAR,
        [YEAR, "column_name"],
        ["n_rows"],
    )
    checkpoint_dir = store.folder("progress/missing_profile")
    inbox.drain(
        counts_df, checkpoint_dir, lambda batch_df, _: profile_table.upsert(batch_df)
    )
    return profile_table.read()


def follow_scores(inbox: FileStreamSource, store: RunStore) -> DataFrame:
    """Score regions with the saved model, append the scores and aggregate the neighbourhoods."""
    scored_df = score_regions(store, inbox.stream()).select(
        *PUBLISHED_PANEL.keys,
        MUNICIPALITY_NAME,
        INHABITANTS,
        "raw_prediction",
        PREDICTION,
    )
    sum_columns = ["n_neighbourhoods", "raw_prediction", "expected_clients"]
    scores_table = BatchTable(store.folder("region_scores"), scored_df.schema)
    totals_table = TotalsTable(
        store.folder("expected_clients"),
        _aggregate_expected_clients(scored_df).schema,
        YEAR,
        partial(sum_by, keys=NAME_YEAR_KEYS, measures=sum_columns),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            partial(scores_table.append, batch_df, batch_id),
            partial(
                totals_table.append, _aggregate_expected_clients(batch_df), batch_id
            ),
        ]
        run_concurrently(store.spark, writes)

    inbox.drain(scored_df, store.folder("progress/region_scores"), process_batch)
    mean_prediction = (col("raw_prediction") / col("n_neighbourhoods")).alias(
        "mean_prediction"
    )
    return totals_table.read().select(
        *NAME_YEAR_KEYS, "n_neighbourhoods", mean_prediction, "expected_clients"
    )


def stream_care_use_upsert(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Upsert streamed care figures, handling new, revised, late and duplicate records."""
    store = get_or_create_store(spark, store)
    return follow_care_use(
        FileStreamSource.backfill(store, data_dir, "care_use"), store
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    layout: PageLayout = HOUSING_LAYOUT,
) -> DataFrame:
    """Ingest each arriving source page exactly once and maintain load statistics per year."""
    store = get_or_create_store(spark, store)
    return follow_pages(
        FileStreamSource.backfill(store, data_dir, "source_pages"), store, layout
    )


def stream_household_totals(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Update household totals per municipality as postcode figures arrive."""
    store = get_or_create_store(spark, store)
    key_figures = read_table(spark, data_dir, "key_figures")
    return follow_households(
        FileStreamSource.backfill(store, data_dir, "households"), store, key_figures
    )


def stream_missing_profile(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Profile missing values per measure as key figures arrive, and flag sparse measures."""
    store = get_or_create_store(spark, store)
    return follow_missing_values(
        FileStreamSource.backfill(store, data_dir, "key_figures"), store
    )


def stream_score_regions(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Train a model if needed, then update expected clients per municipality from the stream."""
    store = get_or_create_store(spark, store)
    if not store.model_names(stages.REGIONAL_MODEL):
        train_regional_model(store, data_dir)
    return follow_scores(
        FileStreamSource.backfill(store, data_dir, "key_figures"), store
    )


def _compute_page_load_stats(parsed_df: DataFrame, layout: PageLayout) -> DataFrame:
    pages_df = parsed_df.select(
        YEAR,
        lit(1).alias("n_pages"),
        col("status").isin(*SKIPPED_STATUSES).cast("int").alias("n_skipped"),
        col("fetched_at").alias("last_fetched_at"),
    )
    records_df = page_records(
        parsed_df, PageLayout(measures=["woningvoorraad"], renames=layout.renames)
    )
    records_df = records_df.select(YEAR, lit(1).alias("n_records"), "woningvoorraad")
    return _aggregate_load_stats(
        pages_df.unionByName(records_df, allowMissingColumns=True)
    )


def _aggregate_load_stats(loads: DataFrame) -> DataFrame:
    sum_columns = ("n_pages", "n_skipped", "n_records", "woningvoorraad")
    return loads.groupBy(YEAR).agg(
        *[total(name).alias(name) for name in sum_columns],
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def _aggregate_expected_clients(scored_df: DataFrame) -> DataFrame:
    neighbourhoods_df = scored_df.where(
        is_level(strip(PUBLISHED_CODE), NEIGHBOURHOOD)
    ).withColumns(
        {
            MUNICIPALITY_NAME: strip(MUNICIPALITY_NAME),
            "expected_clients": col("raw_prediction") * col(INHABITANTS) / 1000,
        }
    )
    measures = ["raw_prediction", "expected_clients"]
    return sum_by(
        neighbourhoods_df, NAME_YEAR_KEYS, measures, count_as="n_neighbourhoods"
    )
