"""Data profiling for panels: missing values, series lengths and category counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    sort_array,
)
from pyspark.sql.types import DoubleType

from regiocast.functions.sql import double_literal, quote, quote_all, text_literal
from regiocast.operators.columns import columns_of_type, nan_to_null_exprs
from regiocast.operators.ordering import top_n_rows
from regiocast.operators.reshape import melt, aggregate_per_column
from regiocast.panel import Panel

# Columns with a higher fraction of missing values are too sparse for modelling.
MAX_MISSING_SHARE = 0.25


def count_missing(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_missing: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Return ``n_rows``, ``num_missing``, ``perc_missing`` (0-1) and ``is_sparse`` per column."""
    value_exprs = nan_to_null_exprs(df, columns)
    null_flags = [
        f"{expr} IS NULL AS {quote(name)}" for name, expr in value_exprs.items()
    ]
    counts = [count("*").alias("n_rows"), count_if("value").alias("num_missing")]
    missing_share = col("num_missing") / col("n_rows")
    profile_df = aggregate_per_column(
        df.selectExpr(*quote_all(by), *null_flags), columns, counts, by
    )
    return profile_df.withColumns(
        {"perc_missing": missing_share, "is_sparse": missing_share > max_missing}
    )


def rank_columns_by_missing(df: DataFrame) -> DataFrame:
    """Return the columns with missing values, ranked in ``place`` by descending missing count."""
    incomplete_df = count_missing(df, df.columns).where(col("num_missing") > 0)
    ranked_df = top_n_rows(
        incomplete_df, [desc("num_missing"), "column_name"], len(df.columns)
    )
    return ranked_df.select("column_name", "num_missing", "perc_missing", "place")


def count_entities(df: DataFrame, panel: Panel) -> DataFrame:
    """Return one row with the exact distinct entity count, scanning only the key columns."""
    return df.agg(count_distinct(*quote_all(panel.entity)))


def count_entities_by_series_length(df: DataFrame, panel: Panel) -> DataFrame:
    """Count the entities for each observed series length."""
    lengths_df = df.groupBy(*panel.entity).agg(count("*").alias("n_years"))
    return lengths_df.groupBy("n_years").agg(count("*").alias("n_regions"))


def summarize_panel(
    df: DataFrame,
    panel: Panel,
    targets: Sequence[str],
    label: str,
    max_missing: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Summarize the panel's shape, periods, sparse measures and missing targets in one row."""
    value_exprs = nan_to_null_exprs(df, [*targets, label])
    measure_counts_sql = ", ".join(
        f"struct({text_literal(name)} AS name, count({expr}) AS known)"
        for name, expr in sorted(
            nan_to_null_exprs(df, columns_of_type(df, DoubleType)).items()
        )
    )
    missing_aliases = {target: quote(f"missing_{target}") for target in targets}
    totals_df = df.selectExpr(
        "count(*) AS n_rows",
        f"array({measure_counts_sql}) AS measures",
        f"max({quote(panel.period)}) AS last_period",
        f"max({value_exprs[label]}) AS max_label",
        *[
            f"count(*) - count({value_exprs[target]}) AS {alias}"
            for target, alias in missing_aliases.items()
        ],
    )
    periods_df = df.agg(sort_array(collect_set(panel.period)).cast("array<string>"))
    is_sparse_sql = (
        f"try_divide(n_rows - m.known, n_rows) > {double_literal(max_missing)}"
    )
    return totals_df.select(
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        count_entities(df, panel).scalar().alias("n_regions"),
        array_join(periods_df.scalar(), ",").alias("periods"),
        col("last_period").alias(f"max_{panel.period}"),
        F.expr(f"size(filter(measures, m -> {is_sparse_sql})) AS n_sparse_columns"),
        F.expr(
            "array_join(filter(measures, m -> m.known = 0).name, ',') AS empty_columns"
        ),
        *missing_aliases.values(),
        "max_label",
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and non-null ``category``."""
    combination_counts_df = df.groupBy(*quote_all(columns)).agg(
        count("*").alias("n_rows")
    )
    return (
        melt(combination_counts_df, columns, ["n_rows"], value_as="category")
        .where(isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
