"""Enrich the history panel with all measures found in the landed pages."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_keys
from pyspark.sql.types import DoubleType

from regiocast.operators.columns import columns_of_type
from regiocast.operators.filters import get_latest_per_key
from regiocast.operators.reshape import melt
from regiocast.plans import stages
from regiocast.plans.history import assemble_history
from regiocast.plans.ingest import HOUSING_LAYOUT, parse_unique_pages
from regiocast.runtime import cached
from regiocast.sources.pages import (
    OTHER_FIELDS,
    PageLayout,
    parse_measure,
    page_records,
    skipped_pages,
)
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.vocabulary import ASSEMBLED_PANEL, PUBLISHED_CODE, REGION_CODE, YEAR

# Sort order for deduplication: the last record per region and year is kept.
_ARRIVAL_ORDER = ("fetched_at", "page_id", "record_no")


def build_panel_from_pages(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    renames: Mapping[str, str] = HOUSING_LAYOUT.renames,
    leave_out: Collection[str] = ("id",),
) -> DataFrame:
    """Save the history enriched with landed page fields, and return its measures in long format.

    Measures are inferred from the data: each field of an accepted record becomes a column, unless
    it is in ``leave_out`` or the history already has a column of that name. A field is null in
    years where it is absent. The result has one row per region, year and ``column_name``, and
    ``is_landed`` flags the measures that come from the pages. Unreadable pages are saved with the
    rejection reason.
    """
    store = get_or_create_store(spark, store)
    layout = PageLayout(texts=[PUBLISHED_CODE], renames=renames)
    history_df = assemble_history(spark, data_dir)
    with cached(parse_unique_pages(spark, data_dir, layout)) as parsed_df:
        store.save(stages.SKIPPED_PAGES, skipped_pages(parsed_df), layout)
        records_df = page_records(parsed_df, layout, carry=["fetched_at"])
        measures_df = _pivot_latest_measures(
            records_df, [*leave_out, *history_df.columns]
        )
        settings = {
            "data_dir": data_dir,
            "renames": dict(renames),
            "leave_out": list(leave_out),
        }
        enriched_df = history_df.join(measures_df, ASSEMBLED_PANEL.keys, "left")
        panel_df = store.save(stages.HISTORY, enriched_df, settings).table

    measure_cols = columns_of_type(panel_df, DoubleType)
    long_df = melt(
        panel_df,
        measure_cols,
        ASSEMBLED_PANEL.keys,
        name_as="column_name",
        value_as="cell_value",
    )
    is_landed = ~col("column_name").isin(history_df.columns)
    return long_df.select(
        *ASSEMBLED_PANEL.keys, "column_name", is_landed.alias("is_landed"), "cell_value"
    )


def _pivot_latest_measures(
    records_df: DataFrame, leave_out: Collection[str]
) -> DataFrame:
    """Return the latest record per region and year, with one column per field."""
    field_rows = records_df.select(explode(map_keys(OTHER_FIELDS))).distinct().collect()
    field_names = sorted({name for [name] in field_rows}.difference(leave_out))
    measure_exprs = [
        parse_measure(col(OTHER_FIELDS)[name]).alias(name or "field_")
        for name in field_names
    ]
    region_code = col(PUBLISHED_CODE).alias(REGION_CODE)
    wide_df = records_df.select(region_code, YEAR, *_ARRIVAL_ORDER, *measure_exprs)
    return get_latest_per_key(wide_df, ASSEMBLED_PANEL.keys, _ARRIVAL_ORDER).drop(
        *_ARRIVAL_ORDER
    )
