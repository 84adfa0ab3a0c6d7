"""Sufficient statistics for linear models: counts, means and cross-products.

They are computed per fold in a single pass. Every fit, penalty and validation error is then
derived from these small matrices, avoiding a table scan for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from regiocast.functions.sql import quote, quote_all

# Merge task results into this many buckets, so the data collected does not grow with the input.
_MERGE_PARTITIONS = 32
# A standard deviation this small relative to the mean is rounding error on a constant column.
_CONSTANT_TOLERANCE = 1e-13
_PARTIAL_SCHEMA = "part int, n_rows bigint, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (centred cross-products); merge with ``+``."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        return cls(len(rows), mean, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        # Pairwise update of Chan, Golub and LeVeque, which is numerically stable for large means.
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(count, mean, self.scatter + other.scatter + between_scatter)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / self.count

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column; exactly 0 for a constant column."""
        std = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        return np.where(std > _CONSTANT_TOLERANCE * np.abs(self.mean), std, 0.0)

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at ``indices``."""
        return Moments(
            self.count, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    def mapped(self, matrix: np.ndarray, offset: np.ndarray) -> Moments:
        """Return the moments after the affine transform ``matrix @ row + offset``."""
        return Moments(
            self.count, matrix @ self.mean + offset, matrix @ self.scatter @ matrix.T
        )


def merge_moments(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    """Merge partial moments by group key and return them sorted by key."""
    merged: dict[int, Moments] = {}
    for key, moments in partials:
        merged[key] = merged[key] + moments if key in merged else moments
    return dict(sorted(merged.items()))


def compute_moments_by(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[int, Moments]:
    """Compute the moments of ``columns`` by ``group_col``, a low-cardinality integer column."""
    projected_df = df.selectExpr(
        quote(group_col), *[f"double({name})" for name in quote_all(columns)]
    )
    per_task_df = projected_df.mapInArrow(
        lambda batches: _serialize_moments(_compute_batch_moments(batches)),
        _PARTIAL_SCHEMA,
    )
    per_bucket_df = (
        per_task_df.withColumn("lane", spark_partition_id() % _MERGE_PARTITIONS)
        .repartition("part", "lane")
        .mapInArrow(
            lambda batches: _serialize_moments(_deserialize_moments(batches)),
            _PARTIAL_SCHEMA,
        )
    )
    merged = merge_moments(_deserialize_moments(per_bucket_df.toArrow().to_batches()))
    for moments in merged.values():
        non_finite_cols = [
            name for name, mean in zip(columns, moments.mean) if not np.isfinite(mean)
        ]
        if non_finite_cols:
            raise ValueError(
                f"Columns hold missing or infinite values: {', '.join(non_finite_cols)}"
            )
    return merged


def _compute_batch_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        keys, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        rows = np.column_stack(columns)
        for key in np.unique(keys):
            yield int(key), Moments.of(rows[keys == key])


def _serialize_moments(
    partials: Iterable[tuple[int, Moments]],
) -> Iterator[pa.RecordBatch]:
    for key, moments in merge_moments(partials).items():
        yield pa.record_batch(
            {
                "part": pa.array([key], pa.int32()),
                "n_rows": [moments.count],
                "mean": [moments.mean],
                "scatter": [moments.scatter.ravel()],
            }
        )


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for key, count, mean, scatter in zip(*batch.columns[:4]):
            scatter_matrix = scatter.values.to_numpy().reshape(len(mean), len(mean))
            yield key.as_py(), Moments(
                count.as_py(), mean.values.to_numpy(), scatter_matrix
            )
