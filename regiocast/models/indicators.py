"""Ridge regression on high-cardinality one-hot features, in a single pass over the data.

Spark aggregates category co-occurrence counts and per-category sums of the numeric columns.
These aggregates give the normal equations for every penalty, and their size scales with the number
of co-occurring categories, not the row count. One task solves them by conjugate gradient. The
highest-cardinality categorical column is absorbed as a fixed effect; otherwise nested columns, such
as neighbourhoods within municipalities, would need thousands of iterations under a weak penalty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, unwrap_udt

from regiocast.features.encoding import FEATURES
from regiocast.functions.sql import quote_all
from regiocast.models.examples import LabelledDataset
from regiocast.models.moments import Moments
from regiocast.operators.geometry import as_matrix
from regiocast.runtime import materialize

# Maximum number of values in the normal equations that a single task will solve.
MAX_GATHERED_NUMBERS = 1 << 23

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100_000


def centred_row_columns(dataset: LabelledDataset) -> list[Column]:
    """Return columns for active indicators (``set``) and centred numerics and label (``own``)."""
    names = [*dataset.features, dataset.label]
    indices = unwrap_udt(FEATURES)["indices"]
    means = dataset.moments.mean.tolist()
    return [
        F.slice(indices, 1, F.size(indices) - len(dataset.features)).alias("set"),
        F.array(
            *(col(name) - mean for name, mean in zip(quote_all(names), means))
        ).alias("own"),
    ]


def aggregate_cooccurrences(dataset: LabelledDataset) -> DataFrame:
    """Count the rows in which each pair of indicators is active, for ``first`` <= ``second``.

    Diagonal entries also hold the ``sums`` of their rows' centred numeric features and label.
    Partial aggregation runs before the shuffle, so skewed categories are not a problem.
    """
    exploded_df = dataset.rows.select(*centred_row_columns(dataset)).withColumn(
        "first", explode("set")
    )
    positions = range(len(dataset.features) + 1)
    sums = expr(f"array({', '.join(f'sum(own[{i}])' for i in positions)})")
    diagonal_df = exploded_df.groupBy("first").agg(
        F.count("*").alias("count"), sums.alias("sums")
    )
    pairs_df = exploded_df.select("first", explode("set").alias("second")).where(
        "first < second"
    )
    pair_counts_df = pairs_df.groupBy("first", "second").count()
    return diagonal_df.withColumn("second", col("first")).unionByName(
        pair_counts_df, True
    )


def solve_ridge_path_single_task(
    dataset: LabelledDataset, alphas: Sequence[float]
) -> np.ndarray | None:
    """Return the weights followed by the intercept per penalty; None if too large for one task."""
    dense_size = sum(dataset.indicators) * (len(dataset.features) + 1 + len(alphas))
    if dense_size > MAX_GATHERED_NUMBERS:
        return None
    cooccurrences_df = materialize(aggregate_cooccurrences(dataset))
    if dense_size + 3 * cooccurrences_df.count() > MAX_GATHERED_NUMBERS:
        return None
    solve = partial(
        _solve_ridge_path, dataset.moments, list(dataset.indicators), list(alphas)
    )
    solutions_df = cooccurrences_df.repartition(1).mapInArrow(
        solve, "solution array<double>"
    )
    return as_matrix(solutions_df.toArrow()["solution"])


class _CooccurrenceMatrix(NamedTuple):
    """Off-diagonal indicator co-occurrence counts, as a sparse matrix in COO format."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> _CooccurrenceMatrix:
        return _CooccurrenceMatrix(*(array[mask] for array in self))

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.counts * vector[self.columns], len(vector))


class _NormalEquations:
    """Normal equations over the indicators, the centred numeric features and the intercept."""

    def __init__(
        self, sums: pa.Table, moments: Moments, indicators: Sequence[int]
    ) -> None:
        sorted_sums = sums.sort_by([("first", "ascending"), ("second", "ascending")])
        first, second, count = (
            sorted_sums[name].to_numpy() for name in ("first", "second", "count")
        )
        self.split = sum(indicators)
        scatter = moments.covariance * moments.count
        size = self.split + len(scatter)
        is_diagonal = first == second

        # The border holds each variable's cross-products with the numeric features and intercept.
        self.counts = np.zeros(size)
        self.border = np.zeros((size, len(scatter)))
        self.counts[first[is_diagonal]] = count[is_diagonal]
        self.border[first[is_diagonal]] = as_matrix(sorted_sums["sums"].drop_null())
        self.border[self.split : -1] = scatter[:-1]
        self.target = self.border[:, -1].copy()
        self.border[:, -1] = [*self.counts[:-1], moments.count]

        # A row has one category per column, so categories of the same column never co-occur.
        source_column = np.repeat(
            np.arange(len(indicators) + 1), [*indicators, len(scatter)]
        )
        self.absorbed = source_column == np.argmax(indicators)
        coords = np.stack([first[~is_diagonal], second[~is_diagonal]]).astype(np.intp)
        off_diagonal = _CooccurrenceMatrix(
            coords.ravel(),
            coords[::-1].ravel(),
            np.tile(count[~is_diagonal], 2).astype(float),
        )
        self.inward = off_diagonal.where(self.absorbed[off_diagonal.rows])
        self.outward = off_diagonal.where(~self.absorbed[off_diagonal.rows])

    def solve(self, alpha: float, warm_start: np.ndarray) -> np.ndarray:
        """Solve by conjugate gradient, recovering absorbed variables by exact back-substitution."""
        split = self.split
        absorbed = self.absorbed
        border = self.border
        diagonal = np.append(self.counts[:-1] + alpha, 0.0)
        inverse_diagonal = _masked_reciprocal(diagonal, absorbed)

        def matvec(vector: np.ndarray, off_diagonal: _CooccurrenceMatrix) -> np.ndarray:
            product = (
                diagonal * vector + off_diagonal @ vector + border @ vector[split:]
            )
            product[split:] += vector[:split] @ border[:split]
            return product

        def back_substitute(
            vector: np.ndarray, rhs: np.ndarray | float = 0.0
        ) -> np.ndarray:
            return vector + inverse_diagonal * (rhs - matvec(vector, self.inward))

        # Precondition with the diagonal of the Schur complement (Jacobi preconditioner).
        full_diagonal = diagonal + np.append(np.zeros(split), np.diag(border[split:]))
        schur_diagonal = (
            full_diagonal
            - self.outward._replace(counts=self.outward.counts**2) @ inverse_diagonal
        )
        schur_diagonal[split:] -= inverse_diagonal @ border**2
        preconditioner = _masked_reciprocal(
            schur_diagonal, ~absorbed & (schur_diagonal > 1e-14 * full_diagonal)
        )

        solution = back_substitute(warm_start, self.target)
        residual = ~absorbed * (self.target - matvec(solution, self.outward))
        threshold = _TOLERANCE**2 * (
            self.target**2 @ _masked_reciprocal(full_diagonal, full_diagonal > 0)
        )
        direction = np.zeros(len(warm_start))
        prev_norm_sq = np.inf
        for _ in range(_MAX_ITERATIONS):
            if (norm_sq := residual**2 @ preconditioner) <= threshold:
                return solution
            direction = (
                back_substitute(preconditioner * residual)
                + norm_sq / prev_norm_sq * direction
            )
            a_direction = ~absorbed * matvec(direction, self.outward)
            step = norm_sq / (direction @ a_direction)
            prev_norm_sq = norm_sq
            solution = solution + step * direction
            residual = residual - step * a_direction
        raise ArithmeticError(f"The ridge with penalty {alpha} did not settle")


def _solve_ridge_path(
    moments: Moments,
    indicators: Sequence[int],
    alphas: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Solve from the strongest penalty to the weakest, warm-starting from the previous fit."""
    equations = _NormalEquations(pa.Table.from_batches(batches), moments, indicators)
    solution = np.zeros(len(equations.target))
    solutions_by_alpha = {}
    for alpha in sorted(alphas, reverse=True):
        solution = equations.solve(alpha, solution)
        intercept_offset = (
            moments.mean[-1] - moments.mean[:-1] @ solution[equations.split : -1]
        )
        solutions_by_alpha[alpha] = np.append(
            solution[:-1], solution[-1] + intercept_offset
        )
    yield pa.record_batch({"solution": [solutions_by_alpha[alpha] for alpha in alphas]})


def _masked_reciprocal(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the reciprocal of the positive values selected by ``mask``, and 0 elsewhere."""
    return np.divide(1.0, values, out=np.zeros(len(values)), where=mask & (values > 0))
