"""Aggregate person counts by household position and sex from postcodes to municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from regiocast.functions.numbers import total
from regiocast.functions.periods import year_of
from regiocast.functions.regions import NEIGHBOURHOOD, is_level
from regiocast.functions.text import slugify_pair, strip, remove_chars
from regiocast.operators.columns import with_sql_columns
from regiocast.operators.filters import exclude_values
from regiocast.operators.joins import join_lookup
from regiocast.operators.reshape import PivotColumn, pivot_sum, sum_by
from regiocast.sources.tables import Sources, read_table
from regiocast.vocabulary import (
    MUNICIPALITY_NAME,
    NAME_YEAR_KEYS,
    NATION,
    PUBLISHED_CODE,
    UNASSIGNED_POSTCODE,
    YEAR,
)

POSTCODE_YEAR = ("postcode", YEAR)

# _POSITIONS maps each household position (a slug without punctuation) to the column suffix used
# for its total over both sexes.
_BOTH_SEXES = "totaal_mannen_en_vrouwen"
_POSITIONS = {
    "alleenstaande": _BOTH_SEXES,
    "ouder_in_eenouderhuishouden": "totaal",
    "overig_lid_huishouden": "totaal",
    "partner_in_paar_geen_kinderen": "totaal",
    "partner_in_paar_met_kinderen": "totaal",
    "persoon_in_institutioneel_huishouden": "totaal",
    "persoon_in_particulier_huishouden": "totaal",
    "thuiswonend_kind": _BOTH_SEXES,
    "totaal_personen": _BOTH_SEXES,
}
HOUSEHOLD_PIVOT_COLUMNS = tuple(
    PivotColumn(f"{position}_{suffix}", f"{position}_{sex}", "bevolking")
    for position, total_suffix in _POSITIONS.items()
    for sex, suffix in (
        ("mannen", "mannen"),
        (_BOTH_SEXES, total_suffix),
        ("vrouwen", "vrouwen"),
    )
)
HOUSEHOLD_MEASURES = tuple(pivot_col.name for pivot_col in HOUSEHOLD_PIVOT_COLUMNS)
ALL_PERSONS = f"totaal_personen_{_BOTH_SEXES}"


def select_postcode_figures(households_df: DataFrame) -> DataFrame:
    """Select postcode-level rows and derive ``jaar`` and ``label``, each null if invalid."""
    postcode_df = exclude_values(
        households_df, "postcode", [NATION, UNASSIGNED_POSTCODE]
    )
    return postcode_df.select(
        "postcode",
        year_of("perioden").alias(YEAR),
        slugify_pair("positieinhethuishouden", "geslacht").alias("label"),
        "bevolking",
    )


def build_postcode_crosswalk(key_figures: DataFrame) -> DataFrame:
    """Return one row per postcode, year and municipality, with its ``n_neighbourhoods`` count."""
    return (
        key_figures.where(is_level(strip(PUBLISHED_CODE), NEIGHBOURHOOD))
        .groupBy(
            strip("meestvoorkomendepostcode").alias("postcode"),
            YEAR,
            strip(MUNICIPALITY_NAME).alias(MUNICIPALITY_NAME),
        )
        .agg(count("*").alias("n_neighbourhoods"))
    )


def postcode_household_pivot(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Pivot to one row per postcode and year, with a column per household position and sex."""
    postcode_df = select_postcode_figures(read_table(spark, data_dir, "households"))
    postcode_df = postcode_df.withColumn("label", remove_chars("label", ",()"))
    return pivot_sum(postcode_df, POSTCODE_YEAR, "label", HOUSEHOLD_PIVOT_COLUMNS)


def municipal_households(
    spark: SparkSession, data_dir: Sources, *, per_neighbourhood: bool = False
) -> DataFrame:
    """Aggregate household measures by municipality name and year.

    A postcode is counted in full in every municipality it maps to. It is counted once by default,
    or once per neighbourhood in that municipality if ``per_neighbourhood`` is set.
    """
    crosswalk_df = build_postcode_crosswalk(read_table(spark, data_dir, "key_figures"))
    joined_df = join_lookup(
        crosswalk_df, postcode_household_pivot(spark, data_dir), POSTCODE_YEAR, "inner"
    )
    if per_neighbourhood:
        weighted_exprs = {
            name: f"{name} * n_neighbourhoods" for name in HOUSEHOLD_MEASURES
        }
        joined_df = with_sql_columns(joined_df, weighted_exprs)
    return sum_by(joined_df, NAME_YEAR_KEYS, HOUSEHOLD_MEASURES)


def crosswalk_fanout(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Report how much counting a postcode once per neighbourhood would inflate municipal totals."""
    crosswalk_df = build_postcode_crosswalk(read_table(spark, data_dir, "key_figures"))
    persons_df = postcode_household_pivot(spark, data_dir).select(
        *POSTCODE_YEAR, ALL_PERSONS
    )
    municipality_counts_df = crosswalk_df.groupBy(*POSTCODE_YEAR).agg(
        count("*").alias("n_municipalities")
    )
    matched_df = join_lookup(
        crosswalk_df,
        persons_df.join(municipality_counts_df, list(POSTCODE_YEAR)),
        POSTCODE_YEAR,
        "inner",
    )
    return matched_df.groupBy(*NAME_YEAR_KEYS).agg(
        F.sum("n_neighbourhoods").alias("n_neighbourhoods"),
        count("*").alias("n_postcodes"),
        count_if(col("n_municipalities") > 1).alias("n_shared_postcodes"),
        total(ALL_PERSONS).alias("persons_once"),
        total(col(ALL_PERSONS) * col("n_neighbourhoods")).alias("persons_repeated"),
    )
