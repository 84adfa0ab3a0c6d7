"""Exploratory analysis of the regional panel: shape, missing values, distributions, correlation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit, try_divide

from regiocast.functions.numbers import weighted_sum
from regiocast.functions.text import slug
from regiocast.operators.correlation import pairwise_correlations, strong_correlations
from regiocast.operators.distribution import (
    binned_scatter,
    estimate_densities,
    histogram_by_bin_count,
    histogram_by_bin_width,
)
from regiocast.operators.ordering import top_n_rows, add_global_row_number, sample_rows
from regiocast.operators.profile import (
    count_categories,
    count_entities_by_series_length,
    rank_columns_by_missing,
    summarize_panel,
)
from regiocast.sources.tables import read_panel, read_table
from regiocast.vocabulary import (
    AGE_BANDS,
    INHABITANTS,
    KEY_FIGURES,
    MEASURES,
    MUNICIPALITY_NAME,
    PUBLISHED_PANEL,
    REGIONAL_LABEL,
    REGIONAL_TARGETS,
    YEAR,
)

# Filter and pivot columns of each long-format source table.
CATEGORY_COLUMNS = {
    "households": ("perioden", "geslacht", "positieinhethuishouden"),
    "levies": ("perioden", "gemeentelijkeheffingenvanaf"),
    "household_forecast": (
        "perioden",
        "prognoseinterval",
        "samenstellingvanhethuishouden",
    ),
}


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two global row numbers: one ordered by key and one by descending care use."""
    numbered_df = add_global_row_number(
        read_panel(spark, data_dir, [REGIONAL_LABEL]), PUBLISHED_PANEL.keys, "key_place"
    )
    return add_global_row_number(
        numbered_df, [desc_nulls_last(REGIONAL_LABEL), "key_place"], "rate_place"
    )


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 7
) -> DataFrame:
    """Return the panel's first rows in key order and a reproducible random sample."""
    panel = read_panel(
        spark, data_dir, [MUNICIPALITY_NAME, INHABITANTS, REGIONAL_LABEL]
    )
    previews = {
        "head": top_n_rows(panel, PUBLISHED_PANEL.keys, count),
        "sample": sample_rows(panel, PUBLISHED_PANEL.keys, count, seed),
    }
    return _union_with_tag("kind", previews).select("kind", "place", *panel.columns)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that have missing values by their missing-value count."""
    return rank_columns_by_missing(
        read_table(spark, data_dir, "key_figures", keep_nan=True)
    )


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the panel in one row: shape, regions, years, sparse columns and the targets."""
    panel = read_table(spark, data_dir, "key_figures", keep_nan=True)
    return summarize_panel(panel, PUBLISHED_PANEL, REGIONAL_TARGETS, REGIONAL_LABEL)


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regions by their number of years of data, to show how balanced the panel is."""
    return count_entities_by_series_length(
        read_panel(spark, data_dir, []), PUBLISHED_PANEL
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct periods and categories of the long-format sources, with pivot slugs."""
    counts = {
        name: count_categories(read_table(spark, data_dir, name, columns), columns)
        for name, columns in CATEGORY_COLUMNS.items()
    }
    return _union_with_tag("table_name", counts).select(
        "table_name",
        "column_name",
        "category",
        slug("category").alias("slug"),
        "n_rows",
    )


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two histograms of the care-use rate: ten equal-width bins, and bins of width 0.5."""
    panel = read_panel(spark, data_dir, [REGIONAL_LABEL])
    histograms = {
        "ten": histogram_by_bin_count(panel, REGIONAL_LABEL, bins=10),
        "half": histogram_by_bin_width(panel, REGIONAL_LABEL, width=0.5),
    }
    return _union_with_tag("binning", histograms)


def label_density(spark: SparkSession, data_dir: str, points: int = 500) -> DataFrame:
    """Compute the kernel density estimate and fitted normal density of the care-use rate."""
    return estimate_densities(
        read_panel(spark, data_dir, [REGIONAL_LABEL]), REGIONAL_LABEL, points
    )


def label_scatter_bins(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute a binned scatter of care use against each measure per year, to avoid overplotting."""
    panel = read_panel(spark, data_dir, MEASURES, keep_nan=True)
    return binned_scatter(panel, KEY_FIGURES, REGIONAL_LABEL, bins, by=[YEAR])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the measures that correlate strongly with care use."""
    panel = read_panel(spark, data_dir, MEASURES, keep_nan=True)
    return strong_correlations(panel, MEASURES, REGIONAL_LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the strong correlates of care use, to show collinearity."""
    panel = read_panel(spark, data_dir, MEASURES, keep_nan=True)
    correlation_rows = strong_correlations(panel, MEASURES, REGIONAL_LABEL).collect()
    return pairwise_correlations(panel, [row.column_name for row in correlation_rows])


def mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's mean age from its age bands."""
    panel = read_panel(spark, data_dir, [INHABITANTS, *AGE_BANDS])
    return panel.withColumn("age_sum", weighted_sum(AGE_BANDS)).select(
        *PUBLISHED_PANEL.keys,
        "age_sum",
        try_divide("age_sum", INHABITANTS).alias("mean_age"),
    )


def _union_with_tag(tag_column: str, dfs_by_tag: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs_by_tag.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
