"""Regression metrics for evaluating predictions."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from regiocast.operators.quantiles import exact_medians_by

# Mean squared error, mean absolute error, median absolute error and R-squared (the fraction of
# label variance explained). Lower is better for all but R-squared.
METRICS = MSE, MAE, MEDIAN_AE, R2 = "mse", "mae", "median_ae", "r2"


def validate_metrics(metrics: Collection[str]) -> None:
    """Raise a ValueError listing any unknown metrics."""
    if unknown := [metric for metric in metrics if metric not in METRICS]:
        raise ValueError(
            f"Unknown scoring rule {', '.join(unknown)}; choose from {METRICS}"
        )


def is_mse_sufficient(metrics: Collection[str]) -> bool:
    """Return whether all metrics can be derived from the MSE, without per-row errors."""
    return set(metrics) <= {MSE, R2}


def loss(metric: str, score: float | None) -> float:
    """Convert a score to a loss, where lower is better. A missing score gives infinity."""
    if score is None:
        return math.inf
    return -score if metric == R2 else score


def compute_error_metrics(
    errors_df: DataFrame, metrics: Collection[str]
) -> dict[int, dict[str, float]]:
    """Compute MSE, MAE and, if requested, median absolute error per low-cardinality ``group``."""
    abs_errors_df = errors_df.select("group", F.abs("error").alias("size"))
    means = (
        abs_errors_df.groupBy("group").agg(avg(col("size") ** 2), avg("size")).collect()
    )
    scores = {group: {MSE: mse, MAE: mae} for group, mse, mae in means}
    if MEDIAN_AE in metrics:
        for group, median in exact_medians_by(
            abs_errors_df, "group", list(scores), "size"
        ).items():
            scores[group][MEDIAN_AE] = median
    return scores
