"""NumPy routines that each task of the nearest-neighbour join runs on its block of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate cap on the pairs in an intermediate array, so that it fits in the CPU cache.
_MAX_PAIRS_PER_CHUNK = 1 << 18
# Relative tolerance for candidate selection, so that rounding errors never drop a neighbour.
_DISTANCE_TOLERANCE = 1e-12
# Approximate number of points per leaf in a task's local k-d tree.
_LEAF_SIZE = 1024
_PRUNING_AXES = 3


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def knn_brute_force(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``k`` nearest points as (query index, point index, distance, rank) arrays.

    Points outside a query's radius may be omitted, and ties go to the lower point index. Candidates
    are selected with a matrix product, then their distances are computed from direct differences.
    """
    if len(queries) == 0 or len(points) == 0:
        return np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, np.int32)
    centre = points.mean(axis=0)
    query_sq_norms, point_sq_norms = (
        np.square(x - centre).sum(axis=1) for x in (queries, points)
    )
    left = np.column_stack([queries - centre, np.ones(len(queries))])
    right = np.vstack([-2 * (points - centre).T, point_sq_norms])
    margins = _DISTANCE_TOLERANCE * (query_sq_norms + point_sq_norms.max())
    limits = (
        np.full(len(queries), np.inf)
        if radii is None
        else np.square(radii) - query_sq_norms
    )

    results = []
    chunk_size = max(_MAX_PAIRS_PER_CHUNK // len(points), 1)
    for start in range(0, len(queries), chunk_size):
        rows = slice(start, start + chunk_size)
        scores, limit = left[rows] @ right, limits[rows]
        is_candidate = scores <= (limit + margins[rows])[:, None]
        if np.count_nonzero(is_candidate) > 2 * k * len(is_candidate):
            is_dense = np.count_nonzero(is_candidate, axis=1) > 4 * k
            limit[is_dense] = np.minimum(
                limit[is_dense], _kth_score_upper_bound(scores[is_dense], k)
            )
            is_candidate = scores <= (limit + margins[rows])[:, None]
        candidates = np.flatnonzero(is_candidate)
        query_idx = start + candidates // len(points)
        point_idx = candidates % len(points)
        distance = np.sqrt(
            np.square(queries[query_idx] - points[point_idx]).sum(axis=1)
        )
        order = np.lexsort((distance, query_idx))
        rank = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        ).astype(np.int32)
        top_k = order[rank <= k]
        results.append(
            (query_idx[top_k], point_idx[top_k], distance[top_k], rank[rank <= k])
        )
    return tuple(np.concatenate(parts) for parts in zip(*results))


def _kth_score_upper_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest score, using group-wise minima."""
    if len(scores) == 0:
        return np.empty(0)
    while (half := scores.shape[1] // 2) >= 8 * k:
        scores = np.minimum(scores[:, :half], scores[:, -half:])
    return np.partition(scores, k - 1, axis=1)[:, k - 1]


def knn_kd_tree(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the pairs of :func:`knn_brute_force`, using a k-d tree to prune most comparisons.

    Each query searches its own leaf first, then skips leaves beyond its shrinking radius or its
    limit. The last array holds the distance to the point's leaf instead of the rank.
    """
    if len(points) < 4 * _LEAF_SIZE or len(queries) == 0:
        query_idx, point_idx, distance, _ = knn_brute_force(queries, points, k, radii)
        return query_idx, point_idx, distance, np.zeros(len(query_idx))
    tree = CellTree.single_cell(
        len(points), points.mean(axis=0), np.atleast_2d(np.cov(points.T))
    )
    rotated_queries = tree.turned(queries)
    rotated_points = tree.turned(points)
    leaves = list(_split_into_leaves(rotated_queries, rotated_points))
    shape, radii = (len(queries), k), radii.copy()
    distances = np.full(shape, np.inf)
    nearest = np.full(shape, len(points))
    box_dists = np.zeros(shape)

    def search_leaf(
        rows: np.ndarray, leaf_points: np.ndarray, box_dist: np.ndarray
    ) -> None:
        query_idx, point_idx, dist, rank = knn_brute_force(
            queries[rows], points[leaf_points], k, radii[rows]
        )
        matched = rows[query_idx[rank == 1]]
        slots = (np.cumsum(rank == 1) - 1, k + rank - 1)
        fill_specs = zip((distances, nearest, box_dists), (np.inf, len(points), 0.0))
        merged = [
            np.hstack([best[matched], np.full((len(matched), k), fill)])
            for best, fill in fill_specs
        ]
        merged[0][slots], merged[1][slots], merged[2][slots] = (
            dist,
            leaf_points[point_idx],
            box_dist[query_idx],
        )
        order = np.lexsort((merged[1], merged[0]))[:, :k]
        for best, candidates in zip((distances, nearest, box_dists), merged):
            best[matched] = np.take_along_axis(candidates, order, axis=1)
        radii[matched] = np.minimum(radii[matched], distances[matched, -1])

    for leaf_queries, leaf_points in leaves:
        search_leaf(leaf_queries, leaf_points, np.zeros(len(leaf_queries)))
    margins = _DISTANCE_TOLERANCE * np.abs(rotated_queries).sum(axis=1)
    queries_by_axis = rotated_queries.T.copy()
    for leaf_queries, leaf_points in leaves:
        search_radii = np.minimum(radii, limits) * (1 + _DISTANCE_TOLERANCE) + margins
        rows, box_dist = _find_queries_near_box(
            queries_by_axis, search_radii, rotated_points[leaf_points]
        )
        is_external = np.isin(rows, leaf_queries, invert=True)
        search_leaf(rows[is_external], leaf_points, box_dist[is_external])
    is_filled = nearest < len(points)
    return (
        is_filled.nonzero()[0],
        nearest[is_filled],
        distances[is_filled],
        box_dists[is_filled],
    )


def knn_per_subset(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray,
    subset_masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``k`` nearest points in every subset, with duplicate pairs removed.

    ``subset_masks`` has one boolean row per subset. All subsets share one search with a larger k,
    and a query searches a subset separately only if that found too few of its points. Instead of
    the rank, the last array flags the pairs that are safe to use as a radius bound: every subset
    has at least n points within the distance of a query's n-th flagged pair.
    """
    expanded_k = k + k // 2 + 2
    no_limits = np.full(len(queries), np.inf)
    query_idx, point_idx, distance, _ = knn_kd_tree(
        queries, points, expanded_k, radii, no_limits
    )
    is_full = np.bincount(query_idx, minlength=len(queries)) == expanded_k
    extra_pairs = []
    for mask in subset_masks:
        n_found = np.bincount(query_idx[mask[point_idx]], minlength=len(queries))
        incomplete = np.flatnonzero(is_full & (n_found < k))
        subset = np.flatnonzero(mask)
        bounds = radii[incomplete], no_limits[incomplete]
        extra_query, extra_point, extra_dist, _ = knn_kd_tree(
            queries[incomplete], points[subset], k, *bounds
        )
        is_new = (
            np.arange(len(extra_query)) - np.searchsorted(extra_query, extra_query)
            >= n_found[incomplete[extra_query]]
        )
        extra_pairs.append(
            np.column_stack([incomplete[extra_query], extra_dist, subset[extra_point]])[
                is_new
            ]
        )
    extra_query, extra_dist, extra_point = np.unique(
        np.concatenate(extra_pairs), axis=0
    ).T
    insert_at = [np.searchsorted(query_idx, extra_query, side="right")] * 3
    query_idx, point_idx, distance = map(
        np.insert,
        (query_idx, point_idx, distance),
        insert_at,
        (extra_query, extra_point, extra_dist),
    )

    sizes = np.bincount(query_idx, minlength=len(queries))
    offsets = (sizes.cumsum() - sizes)[query_idx]
    keep, (min_before, min_after) = np.zeros(len(query_idx), bool), np.full(
        (2, len(query_idx)), k
    )
    for mask in subset_masks:
        in_subset = mask[point_idx]
        n_before = in_subset.cumsum() - in_subset
        n_before -= n_before[offsets]
        keep |= in_subset & (n_before < k)
        min_before = np.minimum(min_before, n_before)
        min_after = np.minimum(min_after, n_before + in_subset)
    return (
        query_idx[keep],
        point_idx[keep],
        distance[keep],
        (min_after > min_before)[keep],
    )


def _find_queries_near_box(
    queries_by_axis: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of queries within ``radii`` of the points' bounding box.

    Most queries are pruned using only the few axes on which the box is farthest from a query sample.
    """
    low = points.min(axis=0)[:, None]
    high = points.max(axis=0)[:, None]
    sample = queries_by_axis[:, :: len(radii) // 128 + 1]
    pruning_axes = (
        np.square(sample.clip(low, high) - sample)
        .sum(axis=1)
        .argsort()[-_PRUNING_AXES:]
    )
    lower_bound = sum(
        np.square(queries_by_axis[i].clip(*low[i], *high[i]) - queries_by_axis[i])
        for i in pruning_axes
    )
    rows = np.flatnonzero(lower_bound <= np.square(radii))
    deltas = queries_by_axis.take(rows, axis=1)
    deltas -= deltas.clip(low, high)
    box_dist = np.sqrt(np.einsum("ij,ij->j", deltas, deltas))
    is_near = box_dist <= radii[rows]
    return rows[is_near], box_dist[is_near]


def _split_into_leaves(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and point indices per leaf, splitting at the median of the max-variance axis."""
    stack = [(np.arange(len(queries)), np.arange(len(points)))]
    while stack:
        query_idx, point_idx = stack.pop()
        if len(point_idx) <= _LEAF_SIZE:
            yield query_idx, np.sort(point_idx)
            continue
        axis = points[point_idx].var(axis=0).argmax()
        low, high = np.array_split(
            point_idx[np.argsort(points[point_idx, axis], kind="stable")], 2
        )
        is_low = queries[query_idx, axis] <= points[low[-1], axis]
        stack += [(query_idx[is_low], low), (query_idx[~is_low], high)]


def copies(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (row index, zero-based replica index), repeating each row ``counts`` times."""
    offsets = np.cumsum(counts) - counts
    chunk_starts = np.flatnonzero(np.diff(offsets // _MAX_PAIRS_PER_CHUNK, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(counts)]):
        row = np.arange(start, stop).repeat(counts[start:stop])
        yield row, np.arange(len(row)) - (offsets[row] - offsets[start])


@dataclass(frozen=True)
class CellTree:
    """A k-d tree on the principal axes that partitions the points into ``2 ** depth`` cells.

    Node 1 is the root, node n has children 2n (at or below its split value) and 2n + 1, and the
    cells are the leaves. The arrays hold each node's point count, bounding box, split axis and
    split value.
    """

    centre: np.ndarray
    rotation: np.ndarray
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def single_cell(
        cls, count: int, centre: np.ndarray, covariance: np.ndarray
    ) -> CellTree:
        """Build a root-only tree on the principal axes of points with this mean and covariance."""
        rotation = np.linalg.eigh(covariance).eigenvectors
        unbounded = np.full((2, len(centre)), np.inf)
        split_axes = np.full(2, len(centre) - 1)
        return cls(
            centre,
            rotation,
            np.array([0, count]),
            -unbounded,
            unbounded,
            split_axes,
            np.zeros(2),
        )

    @property
    def depth(self) -> int:
        return len(self.counts).bit_length() - 2

    @property
    def n_cells(self) -> int:
        """The number of non-empty cells."""
        return int(np.count_nonzero(self.counts[1 << self.depth :]))

    @property
    def n_bytes(self) -> int:
        return sum(values.nbytes for values in self._per_node)

    def measure_children(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Compute partial statistics per child ``cell`` and ``axis`` for :meth:`deepened`."""
        rotated = self.turned(vectors)
        child = self._descend(rotated, self.depth + 1)
        order = np.argsort(child)
        cells, offsets, counts = np.unique(
            child[order], return_index=True, return_counts=True
        )
        rotated, n_dims = rotated[order], vectors.shape[1]
        return {
            "cell": cells.repeat(n_dims),
            "axis": np.tile(np.arange(n_dims), len(cells)),
            "count": counts.repeat(n_dims).astype(float),
            "total": np.add.reduceat(rotated, offsets).ravel(),
            "squares": np.add.reduceat(np.square(rotated), offsets).ravel(),
            "low": np.minimum.reduceat(rotated, offsets).ravel(),
            "high": np.maximum.reduceat(rotated, offsets).ravel(),
        }

    def deepened(
        self, cell: np.ndarray, axis: np.ndarray, **stats: np.ndarray
    ) -> CellTree:
        """Return a tree one level deeper, whose new cells split at their max-variance axis's mean."""

        def to_dense(name: str) -> np.ndarray:
            values = np.zeros(self.lows.shape)
            values[cell - len(self.counts), axis] = stats[name]
            return values

        counts = to_dense("count")
        means, mean_squares = (
            to_dense(name) / np.maximum(counts, 1) for name in ("total", "squares")
        )
        axes = (mean_squares - np.square(means)).argmax(axis=1)
        split_values = means[np.arange(len(axes)), axes]
        new_level = (
            counts[:, 0].astype(np.int64),
            to_dense("low"),
            to_dense("high"),
            axes,
            split_values,
        )
        node_arrays = map(np.concatenate, zip(self._per_node, new_level))
        return CellTree(self.centre, self.rotation, *node_arrays)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that contains each vector."""
        return self._descend(self.turned(vectors), self.depth)

    def other_cells(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Find the non-empty cells, other than a vector's own, with a bounding box in its radius.

        Yields chunks of (vector index, cell, distance to the box, number of points in nearer
        matching cells). Shrinking the radius does not change these values for the remaining cells.
        """
        rotated = self.turned(vectors)
        sq_radii = np.square(
            radii + _DISTANCE_TOLERANCE * (radii + np.abs(rotated).sum(axis=1))
        )
        home_cell = self._descend(rotated, self.depth)
        rows = np.arange(len(vectors))
        stack = [(0, rows, np.ones_like(rows), np.zeros(len(rows)))]
        while stack:
            level, row, node, sq_dist = stack.pop()
            if level == self.depth:
                order = np.lexsort((node, sq_dist, row))
                order = order[node[order] != home_cell[row[order]]]
                row, node, sq_dist = row[order], node[order], sq_dist[order]
                n_before = np.cumsum(self.counts[node]) - self.counts[node]
                yield row, node, np.sqrt(sq_dist), n_before - n_before[
                    np.searchsorted(row, row)
                ]
            elif (
                len(row) * vectors.shape[1] > _MAX_PAIRS_PER_CHUNK and row[0] < row[-1]
            ):
                first_half = row <= (row[0] + row[-1]) // 2
                stack += [
                    (level, row[half], node[half], sq_dist[half])
                    for half in (first_half, ~first_half)
                ]
            else:
                row, node = row.repeat(2), np.add.outer(2 * node, [0, 1]).ravel()
                clipped = np.clip(rotated[row], self.lows[node], self.highs[node])
                sq_dist = np.square(rotated[row] - clipped).sum(axis=1)
                is_near = (sq_dist <= sq_radii[row]) & (self.counts[node] > 0)
                stack.append((level + 1, row[is_near], node[is_near], sq_dist[is_near]))

    @property
    def _per_node(self) -> tuple[np.ndarray, ...]:
        return self.counts, self.lows, self.highs, self.axes, self.cuts

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors and rotate them onto the principal axes."""
        # Avoid a matrix product: its rounding can vary between batches, and a point on a split
        # boundary must fall on the same side in every pass.
        return sum(map(np.multiply.outer, (vectors - self.centre).T, self.rotation))

    def _descend(self, rotated: np.ndarray, levels: int) -> np.ndarray:
        row = np.arange(len(rotated))
        node = np.ones(len(rotated), np.int64)
        for _ in range(levels):
            node = 2 * node + (rotated[row, self.axes[node]] > self.cuts[node])
        return node
