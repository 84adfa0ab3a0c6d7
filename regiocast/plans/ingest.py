"""Ingest landed files into typed tables and record the rejected input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    get,
    isnotnull,
    isnull,
    struct,
    when,
)

from regiocast.functions.numbers import DIGITS, parse_as, parse_comma_decimal
from regiocast.functions.periods import year_of
from regiocast.operators.columns import select_columns
from regiocast.plans import stages
from regiocast.runtime import cached, materialize
from regiocast.sources.delimited import parse_body_lines, cell_text
from regiocast.sources.pages import (
    RECORD_KEYS,
    PageLayout,
    profile_fields,
    page_records,
    parse_pages,
    validate_pages,
    skipped_pages,
)
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import read_table
from regiocast.vocabulary import YEAR

# Layout of the annual housing and energy table. The electricity and gas field names differ only in
# their numeric suffix, and the fields for owner-occupied homes were renamed between years.
HOUSING_LAYOUT = PageLayout(
    texts=("codering", "gemeentenaam"),
    measures=(
        "woningvoorraad",
        "bouwjaarvoor2000",
        "bouwjaarvanaf2000",
        "gemelectriciteitsverbruikappartement",
        "gemelectriciteitsverbruikeigenwoning",
        "gemgasverbruikappartement",
        "gemgasverbruikeigenwoning",
        "percentagewoningenmetstadsverwarming",
    ),
    renames={
        "Appartement_48": "gemelectriciteitsverbruikappartement",
        "EigenWoning_54": "gemelectriciteitsverbruikeigenwoning",
        "Koopwoning_54": "gemelectriciteitsverbruikeigenwoning",
        "Appartement_56": "gemgasverbruikappartement",
        "EigenWoning_62": "gemgasverbruikeigenwoning",
        "Koopwoning_62": "gemgasverbruikeigenwoning",
    },
)

_EXPORT_CELLS = 6


def ingest_source_pages(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    layout: PageLayout = HOUSING_LAYOUT,
    *,
    strict: bool = False,
) -> DataFrame:
    """Combine the landed JSON pages for all years into one typed table with the layout's fields.

    The saved snapshot keeps all remaining fields in a map column. Unreadable pages are saved with
    the rejection reason. If ``strict`` is set, they fail the job before anything is saved.
    """
    store = get_or_create_store(spark, store)
    with cached(parse_unique_pages(spark, data_dir, layout)) as parsed_df:
        if strict:
            validate_pages(parsed_df)
        store.save(stages.SKIPPED_PAGES, skipped_pages(parsed_df), layout)
        snapshot = store.save(
            "df_source_records_", page_records(parsed_df, layout), layout
        )
    return select_columns(
        snapshot.table, [*RECORD_KEYS, *layout.texts, *layout.measures]
    )


def source_page_audit(
    spark: SparkSession, data_dir: str, layout: PageLayout = HOUSING_LAYOUT
) -> DataFrame:
    """Report the parse status of each landed page, including the reason for any failure."""
    parsed_df = parse_pages(read_table(spark, data_dir, "source_pages"), layout.renames)
    # Deduplicate after parsing so that only the status columns are shuffled, not the page bodies.
    return parsed_df.select(
        "page_id", YEAR, "status", "n_records", "clashing_name"
    ).distinct()


def source_schema_drift(
    spark: SparkSession, data_dir: str, layout: PageLayout = HOUSING_LAYOUT
) -> DataFrame:
    """List each year's raw fields, their target columns and whether those exist in all years."""
    field_profile_df = materialize(
        profile_fields(parse_unique_pages(spark, data_dir, layout), layout.renames)
    )
    total_years = field_profile_df.agg(count_distinct(YEAR)).scalar()
    year_counts_df = field_profile_df.groupBy("column_name").agg(
        count_distinct(YEAR).alias("n_years")
    )
    in_all_years = (col("n_years") == total_years).alias("in_all_years")
    return field_profile_df.join(year_counts_df, "column_name").select(
        YEAR, "raw_name", "column_name", "n_records", "n_null", in_all_years
    )


def ingest_semicolon_exports(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Parse CSV exports of clients by sex and age, quarantining lines without six well-formed fields."""
    lines_df = parse_body_lines(
        read_table(spark, data_dir, "csv_exports"), "content", ";"
    )
    is_valid = array_size("cells").eqNullSafe(_EXPORT_CELLS)
    sex, age, region, year, clients, rate = (
        cell_text(get("cells", position)) for position in range(_EXPORT_CELLS)
    )
    typed_df = materialize(
        lines_df.select(
            "file_id",
            "line_no",
            sex.alias("geslacht"),
            age.alias("leeftijd"),
            region.alias("regio"),
            year_of(year).alias(YEAR),
            parse_as(clients, DIGITS, "bigint").alias("clienten"),
            parse_comma_decimal(rate).alias("clientenper1000inwoners"),
            when(~is_valid, struct("file_name", "line")).alias("rejected"),
        )
    )
    rejected_df = typed_df.where(isnotnull("rejected")).select(
        "file_id", "line_no", "rejected.*"
    )
    get_or_create_store(spark, store).save("df_rejected_lines_", rejected_df)
    return typed_df.where(isnull("rejected")).drop("rejected")


def parse_unique_pages(
    spark: SparkSession, data_dir: str, layout: PageLayout
) -> DataFrame:
    """Deduplicate the landed pages by ``page_id`` and parse them."""
    pages_df = read_table(spark, data_dir, "source_pages").dropDuplicates(["page_id"])
    return parse_pages(pages_df, layout.renames)
