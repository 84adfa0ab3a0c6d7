"""Ridge regression by static condensation, for more categories than fit in a single task.

Rows are grouped by the categorical column in which most categories are nested, as postcodes are in
municipalities. A category that occurs in only one group is eliminated exactly within that group.
The resulting Schur complement involves only the categories shared between groups. Spark aggregates
it, one task per fold and penalty solves it, and each group back-substitutes for its nested weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, posexplode, xxhash64

from regiocast.functions.sql import quote_all
from regiocast.models.examples import FOLD_COL, LabelledDataset
from regiocast.models.indicators import centred_row_columns
from regiocast.operators.geometry import as_matrix
from regiocast.runtime import cached, materialize

# Maximum number of entries in the shared-category system that a single task will solve.
MAX_SHARED_ENTRIES = 1 << 24

# Groups exceeding these row or category limits skip elimination. Their rows are marked _LOOSE,
# hash-partitioned across all tasks and aggregated in small chunks.
_GROUP_ROWS, _GROUP_CATEGORIES = 1 << 13, 512
_LOOSE, _LOOSE_ROWS = -1, 64
_ROWS_PER_TASK = 1 << 17
_ENTRIES_AT_ONCE = 1 << 18
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100_000


def solve_condensed_ridge_paths(
    dataset: LabelledDataset,
    alphas: Sequence[float],
    held_out_folds: Sequence[int | None],
) -> Iterator[np.ndarray] | None:
    """Return a ridge path (weights and intercept per penalty) for each of ``held_out_folds``.

    A fold of None trains on all rows. One shuffle of the rows is reused for every fit. Returns
    None if the shared system exceeds ``MAX_SHARED_ENTRIES``.
    """
    num_categories = sum(dataset.indicators)
    means = dataset.moments.mean
    key_hash = xxhash64(*quote_all(dataset.keys)).alias("draw")
    centred_df = dataset.parted_rows.select(
        *centred_row_columns(dataset), FOLD_COL, key_hash
    )
    group_key, is_nested = _choose_grouping(centred_df, dataset.indicators)
    condenser = _SchurCondenser(
        is_nested, len(dataset.features), np.array(alphas, float), held_out_folds
    )
    num_systems = len(held_out_folds) * len(alphas)
    num_cores = dataset.spark.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(dataset.count / _ROWS_PER_TASK), num_cores)
    partition_key = expr(f"IF(group = {_LOOSE}, draw, group)")

    with cached(
        centred_df.withColumn("group", group_key)
        .repartition(num_partitions, partition_key)
        .drop("draw")
    ) as grouped_df:
        elementwise_sum = expr(
            f"array({', '.join(f'sum(each[{i}])' for i in range(num_systems))}) AS each"
        )
        partials_df = grouped_df.mapInArrow(
            condenser.shared_entries, "entry long, each array<double>"
        )
        entries_df = materialize(partials_df.groupBy("entry").agg(elementwise_sum))
        if entries_df.count() > MAX_SHARED_ENTRIES:
            return None
        exploded_df = entries_df.select(
            "entry", posexplode("each").alias("system", "value")
        )
        solutions = exploded_df.repartitionById(num_systems, "system").mapInArrow(
            condenser.shared_weights,
            "system long, unknowns array<long>, weights array<double>",
        )
        solutions = solutions.toArrow().sort_by("system")
        shared_indices = as_matrix(solutions["unknowns"][:1])[0]
        shared_weights = as_matrix(solutions["weights"]).reshape(
            len(held_out_folds), len(alphas), -1
        )
        back_substitute = partial(
            condenser.nested_weights, shared_indices, shared_weights
        )
        nested_weights_df = materialize(
            grouped_df.mapInArrow(back_substitute, "category long, each array<double>")
        )

    def collect_path(fold_idx: int) -> np.ndarray:
        fold_weights_df = nested_weights_df.select(
            "category", F.slice("each", fold_idx * len(alphas) + 1, len(alphas))
        )
        categories, weights = fold_weights_df.toArrow()
        path = np.zeros((len(alphas), num_categories + len(means)))
        path[:, shared_indices[:-1]] = shared_weights[fold_idx, :, :-1]
        path[:, np.asarray(categories)] = as_matrix(weights).reshape(-1, len(alphas)).T
        path[:, -1] += means[-1] - path[:, num_categories:-1] @ means[:-1]
        return path

    return map(collect_path, range(len(held_out_folds)))


def _choose_grouping(
    df: DataFrame, indicators: Sequence[int]
) -> tuple[Column, np.ndarray]:
    """Return the group key that nests the most categories, and a mask of those categories."""
    num_categories = sum(indicators)
    key_exprs = [
        f"coalesce(get(set, {i}), {num_categories})" for i in range(len(indicators))
    ]
    parent_aggs = [
        expr(
            f"IF(min({key_expr}) = max({key_expr}), min({key_expr}), {num_categories})"
        )
        for key_expr in key_exprs
    ]
    by_category = df.select("set", explode("set").alias("category")).groupBy("category")
    categories, counts, *parents = map(
        np.asarray, by_category.agg(F.count("*"), *parent_aggs).toArrow()
    )

    exceeds_row_limit = np.append(
        np.bincount(categories, counts, num_categories) > _GROUP_ROWS, True
    )
    child_counts = (
        np.bincount(parent, minlength=num_categories + 1) for parent in parents
    )
    oversized_masks = [
        exceeds_row_limit | (count > _GROUP_CATEGORIES) for count in child_counts
    ]
    nested_categories = [
        categories[~is_oversized[parent]]
        for is_oversized, parent in zip(oversized_masks, parents)
    ]
    best_idx = np.argmax(list(map(len, nested_categories)))
    key_expr = key_exprs[best_idx]
    oversized_ids = ", ".join(map(str, np.flatnonzero(oversized_masks[best_idx])))
    is_nested = np.bincount(nested_categories[best_idx], minlength=num_categories) > 0
    return expr(f"IF({key_expr} IN ({oversized_ids}), {_LOOSE}, {key_expr})"), is_nested


class _GroupEquations(NamedTuple):
    """A group's normal equations per held-out fold, with the ``nested`` block diagonalised.

    ``axes`` holds the eigenvectors of that block, ``products`` the Gram matrix of the ``shared``
    variables, ``coupling`` the cross-products between eigenvectors and shared variables, and
    ``inverse`` is 1 / (eigenvalue + alpha) for each eigenvalue and penalty.
    """

    nested: np.ndarray
    shared: np.ndarray
    axes: np.ndarray
    products: np.ndarray
    coupling: np.ndarray
    inverse: np.ndarray


@dataclass(frozen=True)
class _SchurCondenser:
    """Executor-side steps of the condensation.

    Variables are ordered: categories, numeric features, intercept, label (weight fixed at -1).
    """

    is_nested: np.ndarray
    n_numbers: int
    alphas: np.ndarray
    left_out: Sequence[int | None]

    @property
    def width(self) -> int:
        return len(self.is_nested) + self.n_numbers + 2

    def shared_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums of the Schur complement's upper triangle, per fold and penalty."""
        buffer, num_buffered = [], 0
        for group in self._groups(batches):
            row_idx, col_idx = np.nonzero(group.shared[:, None] <= group.shared)
            coupling = group.coupling[:, None]
            flat_idx = row_idx * len(group.shared) + col_idx
            correction = (coupling.mT * group.inverse[:, :, None]) @ coupling
            gram = group.products.reshape(len(self.left_out), 1, -1).take(
                flat_idx, axis=2
            )
            schur = gram - correction.reshape(*correction.shape[:2], -1).take(
                flat_idx, axis=2
            )
            entry_ids = group.shared[row_idx] * self.width + group.shared[col_idx]
            buffer.append((entry_ids, schur.reshape(-1, len(flat_idx))))
            if (num_buffered := num_buffered + len(flat_idx)) > _ENTRIES_AT_ONCE:
                buffer = [_sum_duplicate_entries(buffer)]
                if (num_buffered := len(buffer[0][0])) > _ENTRIES_AT_ONCE // 2:
                    yield _to_keyed_batch("entry", *buffer.pop())
                    num_buffered = 0
        if buffer:
            yield _to_keyed_batch("entry", *_sum_duplicate_entries(buffer))

    def shared_weights(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Solve the shared system for one fold and penalty."""
        table = pa.Table.from_batches(batches).sort_by("entry")
        system_id = table["system"][0].as_py()
        values = table["value"].to_numpy()
        coords = np.divmod(table["entry"].to_numpy(), self.width)
        is_present = np.arange(self.width) >= len(self.is_nested)
        is_present[coords[0]] = is_present[coords[1]] = True
        shared_indices = np.flatnonzero(is_present)
        positions = is_present.cumsum() - 1
        penalties = self.alphas[system_id % len(self.alphas)] * (
            shared_indices < self.width - 2
        )
        weights = _solve_conjugate_gradient(
            positions[coords[0]], positions[coords[1]], values, penalties
        )
        yield pa.record_batch(
            {"system": [system_id], "unknowns": [shared_indices], "weights": [weights]}
        )

    def nested_weights(
        self,
        shared_indices: np.ndarray,
        weights: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Back-substitute the shared ``weights`` to get the weights of the nested categories."""
        results = []
        for group in self._groups(batches):
            projected_errors = (
                weights[:, :, np.searchsorted(shared_indices, group.shared)]
                @ group.coupling.mT
            )
            results.append(
                (
                    group.nested,
                    np.vstack(-(projected_errors * group.inverse) @ group.axes.mT),
                )
            )
        if results:
            yield _to_keyed_batch("category", *map(np.hstack, zip(*results)))

    def _groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_GroupEquations]:
        if not (batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(batches).sort_by("group")
        group_ids = table["group"].to_numpy()
        fold_ids = table[FOLD_COL].to_numpy()
        train_mask = np.array([fold_ids != fold for fold in self.left_out])
        numeric = np.insert(as_matrix(table["own"]), -1, 1.0, axis=1)
        category_ids = pc.list_flatten(table["set"]).to_numpy().astype(np.int64)
        row_ids = np.arange(len(table)).repeat(
            pc.list_value_length(table["set"]).to_numpy()
        )

        group_starts = np.flatnonzero(np.diff(group_ids)) + 1
        for start, stop in pairwise([0, *group_starts, len(table)]):
            group_categories = np.unique(
                category_ids[slice(*np.searchsorted(row_ids, [start, stop]))]
            )
            can_condense = (
                group_ids[start] != _LOOSE
                and len(group_categories) <= _GROUP_CATEGORIES
            )
            chunk_size = stop - start if can_condense else _LOOSE_ROWS
            for chunk_start, chunk_stop in pairwise(
                [*range(start, stop, chunk_size), stop]
            ):
                entry_slice = slice(
                    *np.searchsorted(row_ids, [chunk_start, chunk_stop])
                )
                categories = (
                    group_categories
                    if can_condense
                    else np.unique(category_ids[entry_slice])
                )
                one_hot = np.zeros((chunk_stop - chunk_start, len(categories)))
                one_hot[
                    row_ids[entry_slice] - chunk_start,
                    np.searchsorted(categories, category_ids[entry_slice]),
                ] = 1.0
                chunk_args = (
                    numeric[chunk_start:chunk_stop],
                    train_mask[:, None, chunk_start:chunk_stop],
                )
                yield self._group(
                    categories,
                    self.is_nested[categories] & can_condense,
                    one_hot,
                    *chunk_args,
                )

    def _group(
        self,
        categories: np.ndarray,
        is_nested: np.ndarray,
        one_hot: np.ndarray,
        numeric: np.ndarray,
        train_mask: np.ndarray,
    ) -> _GroupEquations:
        x_nested = one_hot[:, is_nested]
        x_shared = np.hstack([one_hot[:, ~is_nested], numeric])
        eigvals, eigvecs = np.linalg.eigh((x_nested.T * train_mask) @ x_nested)
        # The optimal weight is 0 along null-space directions, such as a town minus its streets.
        eigvals[eigvals < 1e-12 * len(one_hot)] = np.inf
        return _GroupEquations(
            nested=categories[is_nested],
            shared=np.append(
                categories[~is_nested], np.arange(len(self.is_nested), self.width)
            ),
            axes=eigvecs,
            products=(x_shared.T * train_mask) @ x_shared,
            coupling=eigvecs.mT @ ((x_nested.T * train_mask) @ x_shared),
            inverse=1 / (eigvals[:, None] + self.alphas[:, None]),
        )


def _sum_duplicate_entries(
    partials: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the values by entry ID, dropping entries whose sums are all 0."""
    entry_ids, values = map(np.hstack, zip(*partials))
    unique_ids, inverse_idx = np.unique(entry_ids, return_inverse=True)
    sums = np.array(
        [np.bincount(inverse_idx, system_values) for system_values in values]
    )
    is_nonzero = sums.any(axis=0)
    return unique_ids[is_nonzero], sums[:, is_nonzero]


def _to_keyed_batch(
    key_col: str, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    value_lists = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * len(values), values.ravel("F")
    )
    return pa.record_batch({key_col: keys, "each": value_lists})


def _solve_conjugate_gradient(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Run conjugate gradient on a Gram matrix's upper triangle, fixing the last weight at -1."""
    size = len(penalties)
    is_diagonal = row_idx == col_idx
    diagonal = penalties + np.bincount(row_idx[is_diagonal], values[is_diagonal], size)
    row_idx, col_idx, values = (
        row_idx[~is_diagonal],
        col_idx[~is_diagonal],
        values[~is_diagonal],
    )
    preconditioner = np.divide(1.0, diagonal, out=np.zeros(size), where=diagonal > 0)
    solution = np.zeros(size)
    direction = np.zeros(size)
    prev_norm_sq = np.inf
    solution[-1], preconditioner[-1] = -1.0, 0.0

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(row_idx, values * vector.take(col_idx), size)
        return (
            diagonal * vector
            + upper
            + np.bincount(col_idx, values * vector.take(row_idx), size)
        )

    residual = -matvec(solution)
    threshold = _TOLERANCE**2 * (residual**2 @ preconditioner)
    for _ in range(_MAX_ITERATIONS):
        if (norm_sq := residual**2 @ preconditioner) <= threshold:
            return solution
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
        a_direction = matvec(direction)
        step = norm_sq / (direction @ a_direction)
        prev_norm_sq = norm_sq
        solution = solution + step * direction
        residual = residual - step * a_direction
    raise ArithmeticError(f"The ridge with penalty {penalties.max()} did not settle")
