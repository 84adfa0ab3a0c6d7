"""Small summary tables for histograms, density plots and scatter plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stddev_pop,
    try_divide,
)

from regiocast.functions.numbers import zero_if_below
from regiocast.operators.columns import nan_to_null_exprs, with_sql_columns
from regiocast.operators.reshape import melt, aggregate_per_column
from regiocast.runtime import create_small_dataframe

NEGLIGIBLE_DENSITY = 1e-12
# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12

_HISTOGRAM_SCHEMA = (
    "bin_no bigint, lower_edge double, upper_edge double, n_values bigint"
)
_DENSITY_SCHEMA = (
    "point_no int, grid_value double, kernel_density double, normal_density double"
)


def histogram_by_bin_count(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count the values in ``bins`` equal-width bins from min to max, including empty bins."""
    values_df = _non_null_values(df, column)
    low, high = values_df.agg(F.min("x"), F.max("x")).first()
    if low is None:
        return create_small_dataframe(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_no = least(floor(bins * (col("x") - low) / (high - low)), lit(bins - 1))
    counts_df = values_df.groupBy(bin_no.alias("bin_no")).count()
    all_bins_df = df.sparkSession.range(0, bins, numPartitions=1).toDF("bin_no")
    return all_bins_df.join(counts_df, "bin_no", "left").select(
        "bin_no",
        (low + col("bin_no") * (high - low) / bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * (high - low) / bins).alias("upper_edge"),
        coalesce("count", lit(0)).alias("n_values"),
    )


def histogram_by_bin_width(df: DataFrame, column: str, width: float) -> DataFrame:
    """Count the values in bins of ``width``, omitting empty bins; bin 0 starts at zero."""
    counts_df = (
        _non_null_values(df, column)
        .groupBy(floor(col("x") / width).alias("bin_no"))
        .count()
    )
    return counts_df.select(
        "bin_no",
        (col("bin_no") * float(width)).alias("lower_edge"),
        ((col("bin_no") + 1) * float(width)).alias("upper_edge"),
        col("count").alias("n_values"),
    )


def estimate_densities(df: DataFrame, column: str, n_points: int) -> DataFrame:
    """Evaluate the Gaussian kernel density and the fitted normal density on a uniform grid.

    The bandwidth follows Scott's rule. Each distinct value contributes only to the grid points
    within the kernel cutoff, which are fewer for larger inputs. The result is empty if there are
    fewer than two distinct values.
    """
    values_df = _non_null_values(df, column)
    count, low, high, mean, stddev = values_df.agg(
        F.count("x"), F.min("x"), F.max("x"), avg("x"), stddev_pop("x")
    ).first()
    if low == high:
        return create_small_dataframe(df.sparkSession, [], _DENSITY_SCHEMA)
    bandwidth = stddev * math.sqrt(count / (count - 1)) * count**-0.2
    step = (high - low) / n_points
    grid_value = low + col("point_no") * (high - low) / n_points

    grid_index = floor((col("x") - low) / step)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step) + 1
    points_in_radius = sequence(
        greatest(grid_index - radius, lit(0)),
        least(grid_index + radius, lit(n_points - 1)),
    )
    weight = col("count") * _normal_density(grid_value - col("x"), bandwidth)
    kde_df = (
        values_df.groupBy("x")
        .count()
        .withColumn("point_no", explode(points_in_radius))
        .groupBy("point_no")
        .agg((F.sum(weight) / count).alias("kernel"))
    )
    grid_df = df.sparkSession.range(0, n_points, numPartitions=1).toDF("point_no")
    normal_pdf = _normal_density(grid_value - mean, stddev)
    return grid_df.join(kde_df, "point_no", "left").select(
        col("point_no").cast("int"),
        grid_value.alias("grid_value"),
        zero_if_below(coalesce("kernel", lit(0.0)), NEGLIGIBLE_DENSITY).alias(
            "kernel_density"
        ),
        zero_if_below(normal_pdf, NEGLIGIBLE_DENSITY).alias("normal_density"),
    )


def binned_scatter(
    df: DataFrame, columns: Sequence[str], label: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and stddev of ``label`` per equal-width bin of each column and ``by`` group.

    Rows missing the value or the label are ignored, and empty bins are omitted.
    """
    labelled_df = with_sql_columns(
        df, {"_label": nan_to_null_exprs(df, [label])[label]}
    )
    labelled_df = labelled_df.where(isnotnull("_label"))
    value = col("value")
    low = col("low")
    high = col("high")
    # One row per column, so small enough to broadcast.
    ranges_df = aggregate_per_column(
        labelled_df, columns, [F.min(value).alias("low"), F.max(value).alias("high")]
    )
    position = coalesce(try_divide(bins * (value - low), high - low), lit(0))
    bin_no = least(floor(position), lit(bins - 1)).alias("bin_no")
    return (
        melt(labelled_df, columns, [*by, "_label"])
        .where(value.isNotNull())
        .join(broadcast(ranges_df), "column_name")
        .groupBy("column_name", *by, bin_no)
        .agg(
            F.count("*").alias("n_rows"),
            avg(value).alias("mean_value"),
            avg("_label").alias("mean_label"),
            stddev_pop("_label").alias("label_deviation"),
        )
    )


def _non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(
        f"double({nan_to_null_exprs(df, [column])[column]}) AS x"
    ).dropna()


def _normal_density(offset: Column, stddev: float) -> Column:
    return exp(-0.5 * (offset / stddev) ** 2) / (stddev * math.sqrt(2 * math.pi))
