"""A k-nearest-neighbour join for tables too large to compare every query with every point.

A k-d tree, built by aggregating the points, partitions the space into cells and stores the bounding
box of each. A dense cell is hashed into blocks of points and buckets of queries (``lanes``), so
every task gets a bounded amount of both. A query first searches its home block, one block of its
own cell, and then visits all other blocks whose cell is within its radius, the distance to the k-th
neighbour so far. If there are many, the nearest are searched in a separate phase, which shrinks the
radius for the rest. This search is exact. Visiting only the cells within a fraction of the radius
found in the home cell makes it approximate (Arya and Mount, 1993).

Cells are large to limit query replication, and each task prunes further within its own block. As
the data grows, cells first grow in size and only then in number. Most neighbours are in the home
block, and those are never written or shuffled: a query carries only their distances, and they are
recomputed in the final pass that merges in the neighbours from other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from regiocast.functions.sql import quote, quote_all
from regiocast.operators.geometry import (
    CellTree,
    as_matrix,
    knn_kd_tree,
    knn_per_subset,
    copies,
)
from regiocast.runtime import materialize, create_scratch_folder, written

VECTOR = "vector"
# If both sides have this integer column, a query skips the points that have the same value.
MASK = "_mask"
NEAREST = "_nearest"

# The tree is sent to every task. At this size limit, cells get more blocks instead of being split.
MAX_TREE_BYTES = 128 << 20

_MIN_TREE_DEPTH = 2
# Block sizing: target fraction of all points, minimum row count, and maximum number of values.
_BLOCK_SHARE = 1 / 8
_LEAST_BLOCK_ROWS = 1 << 16
_MOST_BLOCK_NUMBERS = 1 << 24
# Cap on the total number of neighbours requested by the queries in one bucket.
_MAX_NEIGHBOURS_PER_BUCKET = 1 << 21
_QUERIES_PER_BATCH = 8192
# The second phase covers a query's nearest cells until they hold this many blocks' worth of points.
_NEAR_BLOCKS = 2
# A third phase reshuffles the points, so up to this many far visits per query run in the second.
_FAR_VISIT_THRESHOLD = 0.5

# A phase is a half-open range that selects cells by the number of points in nearer cells. A query's
# home block counts as -2, and the other blocks of its own cell as -1.
_SearchPhase = tuple[float, float]
_HOME, _AWAY = (-2, -1), (-1, math.inf)
_OWN_CELL, _OTHER_CELLS = (-1, 0), (0, math.inf)


class NeighbourJoinResult(NamedTuple):
    """The ``pairs`` found by a search, its number of ``cells``, and its ``visits`` per phase.

    ``lists`` has the same neighbours with one row per query, nearest first in the ``NEAREST`` array.
    The first phase's visits, those to the home blocks, are repeated in the final pass.
    """

    pairs: DataFrame
    cells: int
    visits: list[int]
    lists: DataFrame


class _SpatialIndex(NamedTuple):
    tree: CellTree
    blocks: np.ndarray
    points: DataFrame


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` nearest points of each query by Euclidean distance.

    Points and queries each have a ``vector`` of doubles with no missing values. The only other column
    they may share is ``MASK``, which lets queries exclude different points while using one index.

    Attributes:
        point_keys: columns that identify a point; distance ties go to the smaller key.
        query_keys: columns that identify a query; rows with the same key get one combined result.
        recall: the minimum fraction of true neighbours to find. Below 1, the search radius is
            reduced as far as an exact search on a sample of ``trial_queries`` queries allows.
        block_rows: the number of points, and of queries, that a task compares at once. By default
            it scales with the number of points, bounded by task memory.
        leave_out: values of the points' ``MASK`` to exclude in turn. Queries then have no ``MASK``
            and get one result per value. An exact search shuffles them once for all values.
    """

    k: int
    point_keys: Sequence[str]
    query_keys: Sequence[str]
    recall: float = 1.0
    block_rows: int | None = None
    trial_queries: int = 400
    leave_out: Sequence[int] = ()

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "A search needs k of at least 1 and a recall above 0, at most 1"
            )

    def join(self, queries: DataFrame, points: DataFrame) -> DataFrame:
        """Return each query-neighbour pair's non-vector columns, ``distance`` and ``place`` (rank)."""
        return self.run(queries, points).pairs

    def run(self, queries: DataFrame, points: DataFrame) -> NeighbourJoinResult:
        """Run :meth:`join`, also returning the neighbour lists and search metrics."""
        expanded_queries = self._for_each_mask(queries)
        if self.leave_out and self.recall < 1:
            per_mask_search = replace(
                self, query_keys=[*self.query_keys, MASK], leave_out=()
            )
            return per_mask_search.run(expanded_queries, points)
        if MASK not in expanded_queries.columns:
            points = points.drop(MASK)
        query_schema = expanded_queries.drop(VECTOR).schema
        lists_schema = StructType(list(query_schema)).add(
            NEAREST, ArrayType(self._neighbour_type(points))
        )
        lists = points.sparkSession.createDataFrame([], lists_schema.toNullable())
        n_cells = 0
        visits = []
        points = materialize(self._without_surplus(points))
        if (root := _build_root_cell(points)) is not None:
            block_rows = self.block_rows or _choose_block_size(
                root, len(points.columns)
            )
            tree = _build_cell_tree(points, root, block_rows)
            index = _SpatialIndex(
                tree, np.maximum(-(-tree.counts // block_rows), 1), points
            )
            lists, visits = replace(self, block_rows=block_rows)._search(queries, index)
            n_cells = tree.n_cells
        exploded = lists.select("*", posexplode(NEAREST).alias("_at", "_neighbour"))
        pairs = exploded.select("*", "_neighbour.*", (col("_at") + 1).alias("place"))
        columns = [
            *query_schema.names,
            *points.drop(VECTOR, MASK).columns,
            "distance",
            "place",
        ]
        return NeighbourJoinResult(
            pairs.select(*quote_all(columns)), n_cells, visits, lists
        )

    def _search(
        self, queries: DataFrame, index: _SpatialIndex
    ) -> tuple[DataFrame, list[int]]:
        tree, blocks, points = index
        queries_with_id = queries.select(
            monotonically_increasing_id().alias("_query"),
            struct(*quote_all(queries.drop(VECTOR).columns)).alias("_row"),
            *{MASK}.intersection(points.columns, queries.columns),
            VECTOR,
        )
        initial_bounds = dict.fromkeys(["_radius", "_limit"], lit(math.inf))
        queries = materialize(queries_with_id).withColumns(initial_bounds)
        key_counts = queries.groupBy(xxhash64(*self._keys)).count()
        has_duplicate_keys = not key_counts.where("count > 1").isEmpty()
        queries_per_cell = _count_visits_per_cell(queries, tree, blocks, _HOME).sum(
            axis=0
        )
        home_grid = _TaskGrid(
            tree, blocks, -(-queries_per_cell // (blocks * self._lane_rows))
        )
        n_queries = int(queries_per_cell.sum())
        neighbour_type = self._neighbour_type(points)

        distance_type = StructType(
            [field for field in neighbour_type if field.name in ("distance", "_sure")]
        )
        carried = [*queries_with_id.columns, "_limit", "_task"]
        home_results = self._compared(
            home_grid.lanes_of(queries, _HOME),
            home_grid,
            points,
            carried,
            distance_type,
        )
        state = home_state = materialize(home_results.select(*carried, self._distances))
        if has_duplicate_keys:
            keyed_state = home_state.withColumn("_key", struct(*self._keys))
            state = materialize(
                self._merged([keyed_state], ["_key"], "_distances", n_queries)
            )
        remote_results, visits = self._travel(state, index, n_queries)

        final_input = _union_by_name(
            [
                self._with_radius(home_state).withColumn("_gap", lit(0.0)),
                *remote_results,
            ]
        )
        lists = self._compared(final_input, home_grid, points, ["_row"], neighbour_type)
        lists = lists.select("_row.*", sort_array(NEAREST).alias(NEAREST))
        if has_duplicate_keys:
            lists = self._merged(
                [lists], self.query_keys, NEAREST, n_queries, whole=True
            )
        eligible = col(NEAREST)
        if self.leave_out:
            eligible = F.filter(
                eligible, lambda neighbour: neighbour["_own_mask"] != col(MASK)
            )
        lists = self._for_each_mask(lists).withColumn(
            NEAREST, F.slice(eligible, 1, self.k)
        )
        return lists, [n_queries, *visits]

    def _travel(
        self, state: DataFrame, index: _SpatialIndex, n_queries: int
    ) -> tuple[list[DataFrame], list[int]]:
        """Return the neighbours found outside the home blocks, and the visit count per phase."""
        (tree, blocks, _), near_threshold = index, _NEAR_BLOCKS * self.block_rows
        results = []
        visits = []
        scratch_dir = create_scratch_folder(state.sparkSession, "neighbours")
        phases = [_AWAY] if self.recall == 1 else [_OWN_CELL, _OTHER_CELLS]
        while phases:
            phase = phases.pop(0)
            limited_state = (
                self._cut_short(state, index) if phase == _OTHER_CELLS else state
            )
            queries = self._with_radius(limited_state)
            visits_per_cell, far_visits = _count_visits_per_cell(
                queries, tree, blocks, phase, near_threshold
            )
            if phase == _AWAY and far_visits.sum() > _FAR_VISIT_THRESHOLD * n_queries:
                phase = (phase[0], near_threshold)
                phases = [(near_threshold, math.inf)]
            else:
                visits_per_cell += far_visits
            visits.append(int(visits_per_cell.sum()))
            if visits[-1]:
                results.append(
                    written(
                        self._visit(queries, index, phase, visits_per_cell), scratch_dir
                    )
                )
            if visits[-1] and phases:
                distance_dfs = [state, results[-1].select("_query", self._distances)]
                state = materialize(
                    self._merged(distance_dfs, ["_query"], "_distances", n_queries)
                )
        return results, visits

    @property
    def _keys(self) -> list[Column]:
        return [col("_row")[key].alias(key) for key in self.query_keys]

    @property
    def _lane_rows(self) -> int:
        return min(self.block_rows, math.ceil(_MAX_NEIGHBOURS_PER_BUCKET / self.k))

    @property
    def _distances(self) -> Column:
        # A neighbour may shrink the radius only if it brings every mask closer to k neighbours.
        bounding_neighbours = (
            F.filter(NEAREST, lambda x: x["_sure"]) if self.leave_out else col(NEAREST)
        )
        return bounding_neighbours["distance"].alias("_distances")

    @property
    def _radius(self) -> Column:
        return coalesce(get("_distances", self.k - 1), lit(math.inf))

    def _with_radius(self, state: DataFrame) -> DataFrame:
        return state.withColumn("_radius", self._radius).drop("_distances")

    def _for_each_mask(self, queries: DataFrame) -> DataFrame:
        if not self.leave_out:
            return queries
        return queries.withColumn(MASK, explode(lit(list(self.leave_out))))

    def _merged(
        self,
        dfs: Sequence[DataFrame],
        keys: Sequence[str],
        column: str,
        n_queries: int,
        *,
        whole: bool = False,
    ) -> DataFrame:
        """Merge and sort the arrays in ``column`` per key, keeping the first ``k`` unless ``whole``."""
        union_df = _union_by_name(dfs)
        parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
        other_cols = [name for name in union_df.columns if name not in (*keys, column)]
        sorted_array = sort_array(flatten(collect_list(column)))
        merged_array = sorted_array if whole else F.slice(sorted_array, 1, self.k)
        other_aggs = [
            first(quote(name), ignorenulls=True).alias(name) for name in other_cols
        ]
        repartitioned_df = union_df.repartition(
            max(n_queries // self._lane_rows, parallelism), *quote_all(keys)
        )
        return repartitioned_df.groupBy(*quote_all(keys)).agg(
            merged_array.alias(column), *other_aggs
        )

    def _neighbour_type(self, points: DataFrame) -> StructType:
        """Return the struct type of a neighbour, with fields ordered so that sorting ranks them."""
        other_fields = points.drop(*self.point_keys, VECTOR, MASK).schema
        sort_fields = [
            *StructType().add("distance", "double"),
            *points.select(*self.point_keys).schema,
        ]
        schema = StructType([*sort_fields, *other_fields])
        if self.leave_out:
            return schema.add("_own_mask", "long").add("_sure", "boolean").toNullable()
        return schema.add("_gap", "double").toNullable()

    def _without_surplus(self, points: DataFrame) -> DataFrame:
        # Among points with the same vector, only the first k can ever be neighbours. Spark also
        # applies this limit within each task, so duplicates do not skew one partition.
        partition_cols = [name for name in (VECTOR, MASK) if name in points.columns]
        window = Window.partitionBy(xxhash64(VECTOR), *partition_cols).orderBy(
            *self.point_keys
        )
        row_number = F.row_number().over(window)
        return (
            points.withColumn("_copy", row_number)
            .where(col("_copy") <= self.k)
            .drop("_copy")
        )

    def _cut_short(self, state: DataFrame, index: _SpatialIndex) -> DataFrame:
        """Limit visits to the fraction of the radius that meets the recall target on a sample."""
        state = state.withColumn("_limit", self._radius)
        sample = materialize(
            state.orderBy(xxhash64(*self._keys)).limit(self.trial_queries)
        )
        queries, results = self._with_radius(sample), []
        visits = _count_visits_per_cell(
            queries, index.tree, index.blocks, _OTHER_CELLS
        ).sum(axis=0)
        own_cell_expr = "transform(_distances, distance -> named_struct('distance', distance, '_gap', 0.0D))"
        other_cells_expr = "transform(_nearest, n -> named_struct('distance', n.distance, '_gap', n._gap))"
        if visits.any():
            remote_results = self._visit(queries, index, _OTHER_CELLS, visits)
            results.append(remote_results.withColumn(NEAREST, expr(other_cells_expr)))
        sample = sample.withColumn(NEAREST, expr(own_cell_expr))
        exact_results = self._merged(
            [sample, *results], ["_query"], NEAREST, self.trial_queries
        )
        box_dists = exact_results.select(
            "_limit", explode("_nearest._gap").alias("gap")
        )
        required_fraction = coalesce(try_divide("gap", "_limit"), lit(0.0))
        # Aim two standard errors above the required recall to allow for sampling error.
        margin = 2 * math.sqrt(self.recall * (1 - self.recall) / self.trial_queries)
        target_recall = min(self.recall + margin, 1.0)
        radius_fraction = min(
            box_dists.agg(percentile(required_fraction, target_recall)).first()[0]
            or 0.0,
            1.0,
        )
        limit = col("_limit")
        return state.withColumn(
            "_limit", when(limit < math.inf, limit * radius_fraction).otherwise(limit)
        )

    def _visit(
        self,
        queries: DataFrame,
        index: _SpatialIndex,
        phase: _SearchPhase,
        visits: np.ndarray,
    ) -> DataFrame:
        """Return each query's ``NEAREST`` in each block of a phase, keyed by its home task."""
        grid = _TaskGrid(index.tree, index.blocks, -(-visits // self._lane_rows))
        projected_queries = queries.drop("_row", "_key").withColumnRenamed(
            "_task", "_home"
        )
        routed_queries = grid.lanes_of(projected_queries, phase)
        neighbour_type = self._neighbour_type(index.points)
        results = self._compared(
            routed_queries, grid, index.points, ["_query", "_home"], neighbour_type
        )
        return results.where(size(NEAREST) > 0).withColumnRenamed("_home", "_task")

    def _compared(
        self,
        routed_queries: DataFrame,
        grid: _TaskGrid,
        points: DataFrame,
        carried: Sequence[str],
        neighbour_type: StructType,
    ) -> DataFrame:
        """Cogroup queries and points by task, returning the ``carried`` columns and ``NEAREST``."""
        unused_cols = set(points.columns).difference(
            [VECTOR, MASK, *neighbour_type.names]
        )
        hashed_points = points.withColumn("_hash", xxhash64(*self.point_keys)).drop(
            *unused_cols
        )
        routed_schema = StructType(list(hashed_points.drop("_hash").schema)).add(
            "_task", "integer"
        )
        routed_points = hashed_points.mapInArrow(grid.deal_points, routed_schema)
        schema = StructType(list(routed_queries.select(*carried).schema)).add(
            NEAREST, ArrayType(neighbour_type)
        )
        pair = (
            partial(_find_leave_out_knn_pairs, list(self.leave_out))
            if self.leave_out
            else _find_knn_pairs
        )
        column_args = (
            carried,
            [key for key in self.point_keys if key not in unused_cols],
            neighbour_type.names,
        )
        search_fn = partial(_search_block, partial(pair, self.k), *column_args)
        # Tasks are compute-heavy for their input size, so Spark must not coalesce the partitions.
        n_partitions = max(int(grid.blocks @ grid.lanes), 1)
        routed_queries, routed_points = (
            df.repartitionById(n_partitions, "_task")
            for df in (routed_queries, routed_points)
        )
        cogrouped = routed_queries.groupBy("_task").cogroup(
            routed_points.groupBy("_task")
        )
        return cogrouped.applyInArrow(search_fn, schema.toNullable())


@dataclass(frozen=True)
class _TaskGrid:
    """Assigns a task to each pair of a cell's point ``blocks`` and query buckets (``lanes``)."""

    tree: CellTree
    blocks: np.ndarray
    lanes: np.ndarray

    def lanes_of(self, queries: DataFrame, phase: _SearchPhase) -> DataFrame:
        """Replicate each query once for every ``_task`` that it visits in a phase."""
        schema = (
            StructType(list(queries.schema))
            .add("_gap", "double")
            .add("_task", "integer")
        )
        hashed_queries = queries.withColumn("_hash", xxhash64("_query"))
        return hashed_queries.mapInArrow(
            partial(self.deal_queries, phase), schema.toNullable()
        )

    def deal_queries(
        self, phase: _SearchPhase, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each query, by bucket, to its home block or all other blocks of the cells it visits."""
        for batch in filter(len, batches):
            home_cell = self.tree.cell_of(as_matrix(batch[VECTOR]))
            bucket_hash, home_block = np.divmod(
                batch["_hash"].to_numpy(), self.blocks[home_cell]
            )
            for rows, cells, box_dists, _ in _iter_cell_visits(
                self.tree, self.blocks, phase, batch
            ):
                for visit, block in copies(self.blocks[cells]):
                    is_home = (cells[visit] == home_cell[rows[visit]]) & (
                        block == home_block[rows[visit]]
                    )
                    in_phase = is_home if phase == _HOME else ~is_home
                    row, cell, box_dist = (
                        values[visit[in_phase]] for values in (rows, cells, box_dists)
                    )
                    task = self._number(
                        cell, block[in_phase], bucket_hash[row] % self.lanes[cell]
                    )
                    routed_batch = batch.drop_columns("_hash").take(row)
                    yield routed_batch.append_column("_gap", box_dist).append_column(
                        "_task", task
                    )

    def deal_points(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each point, by block, to all query buckets of its cell; skip unvisited cells."""
        for batch in filter(len, batches):
            cell = self.tree.cell_of(as_matrix(batch[VECTOR]))
            block = batch["_hash"].to_numpy() % self.blocks[cell]
            for row, lane in copies(self.lanes[cell]):
                task = self._number(cell[row], block[row], lane)
                yield batch.drop_columns("_hash").take(row).append_column("_task", task)

    def _number(
        self, cell: np.ndarray, block: np.ndarray, lane: np.ndarray
    ) -> np.ndarray:
        n_tasks = self.blocks * self.lanes
        return (
            (n_tasks.cumsum() - n_tasks)[cell] + block * self.lanes[cell] + lane
        ).astype(np.int32)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, True), dfs)


def _iter_cell_visits(
    tree: CellTree, blocks: np.ndarray, phase: _SearchPhase, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (query index, cell, distance to its box, points in nearer cells) for a phase."""
    vectors = as_matrix(batch[VECTOR])
    if phase[0] < 0:
        cell = tree.cell_of(vectors)
        row = (
            np.arange(len(cell)) if phase == _HOME else np.flatnonzero(blocks[cell] > 1)
        )
        yield row, cell[row], np.zeros(len(row)), np.full(len(row), phase[0])
    if phase[1] > 0:
        search_radii = np.minimum(
            batch["_radius"].to_numpy(), batch["_limit"].to_numpy()
        )
        for row, cell, box_dist, n_nearer in tree.other_cells(vectors, search_radii):
            in_phase = (phase[0] <= n_nearer) & (n_nearer < phase[1])
            yield row[in_phase], cell[in_phase], box_dist[in_phase], n_nearer[in_phase]


def _count_visits_per_cell(
    queries: DataFrame,
    tree: CellTree,
    blocks: np.ndarray,
    phase: _SearchPhase,
    near_threshold: float = math.inf,
) -> np.ndarray:
    """Count visits in two rows: those with under ``near_threshold`` nearer points, and the rest."""

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = np.zeros(2 * len(blocks), np.int64)
        for batch in filter(len, batches):
            for _, cell, _, n_nearer in _iter_cell_visits(tree, blocks, phase, batch):
                np.add.at(visits, cell + len(blocks) * (n_nearer >= near_threshold), 1)
        yield pa.record_batch(
            {"entry": np.flatnonzero(visits), "visits": visits[visits > 0]}
        )

    projected_queries = queries.select(VECTOR, "_radius", "_limit")
    partial_counts = projected_queries.mapInArrow(
        count_visits, "entry long, visits long"
    )
    entries, counts = map(
        np.asarray, partial_counts.groupBy("entry").sum("visits").toArrow()
    )
    return np.bincount(entries, counts, 2 * len(blocks)).astype(np.int64).reshape(2, -1)


def _search_block(
    pair: Callable[[pa.Table, pa.Table], tuple[np.ndarray, pa.Table]],
    carried: Sequence[str],
    point_keys: Sequence[str],
    fields: Sequence[str],
    lane: pa.Table,
    block: pa.Table,
) -> pa.Table:
    """Return each query's ``carried`` columns, with its neighbours in the block as ``NEAREST``.

    Rows with a null vector hold a query's neighbours from other blocks, which are appended.
    """
    remote_rows = lane.filter(lane[VECTOR].is_null())
    lane = lane.filter(lane[VECTOR].is_valid()).sort_by("_query")
    if point_keys:
        block = block.sort_by([(key, "ascending") for key in point_keys])
    query_idx, pairs = pair(lane, block)
    neighbours = pa.StructArray.from_arrays(
        [pairs[name].combine_chunks() for name in fields], fields
    )
    if len(remote_rows):
        remote_lists = remote_rows[NEAREST].combine_chunks()
        remote_query_idx = np.searchsorted(
            lane["_query"].to_numpy(), remote_rows["_query"].to_numpy()
        )
        query_idx = np.append(
            query_idx, remote_query_idx.repeat(remote_lists.value_lengths().to_numpy())
        )
        neighbours = pa.concat_arrays(
            [neighbours.cast(remote_lists.type.value_type), remote_lists.flatten()]
        )
    order = np.argsort(query_idx, kind="stable")
    offsets = np.searchsorted(query_idx[order], np.arange(len(lane) + 1))
    nearest = pa.ListArray.from_arrays(offsets, neighbours.take(order))
    result = lane.select(carried).append_column(NEAREST, nearest)
    return pa.Table.from_batches(result.to_batches(_QUERIES_PER_BATCH), result.schema)


def _find_knn_pairs(
    k: int, lane: pa.Table, block: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Return query indices and an aligned table of each query's ``k`` nearest points."""
    queries = as_matrix(lane[VECTOR])
    points = as_matrix(block[VECTOR])
    radii = lane["_radius"].to_numpy()
    limits = lane["_limit"].to_numpy()
    results = []
    for query_rows, point_rows in _iter_mask_groups(lane, block):
        bounds = radii[query_rows], limits[query_rows]
        query_idx, point_idx, distance, box_dist = knn_kd_tree(
            queries[query_rows], points[point_rows], k, *bounds
        )
        results.append(
            (query_rows[query_idx], point_rows[point_idx], distance, box_dist)
        )
    query_idx, point_idx, distance, box_dist = map(np.concatenate, zip(*results))
    pairs = (
        block.drop_columns(VECTOR).take(point_idx).append_column("distance", [distance])
    )
    return query_idx, pairs.append_column(
        "_gap", [np.maximum(box_dist, lane["_gap"].to_numpy()[query_idx])]
    )


def _find_leave_out_knn_pairs(
    leave_out: Sequence[int], k: int, lane: pa.Table, block: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Return query indices and an aligned table of points among the ``k`` nearest for any mask."""
    queries = as_matrix(lane[VECTOR])
    points = as_matrix(block[VECTOR])
    radii = lane["_radius"].to_numpy()
    point_masks = block[MASK].to_numpy().astype(np.int64)
    subset_masks = np.not_equal.outer(leave_out, point_masks)
    query_idx, point_idx, distance, is_safe_bound = knn_per_subset(
        queries, points, k, radii, subset_masks
    )
    pairs = (
        block.drop_columns(VECTOR).take(point_idx).append_column("distance", [distance])
    )
    return query_idx, pairs.append_column(
        "_own_mask", [point_masks[point_idx]]
    ).append_column("_sure", [is_safe_bound])


def _iter_mask_groups(
    lane: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask value, yield the indices of its queries and of the points they may match."""
    if MASK not in block.column_names:
        yield np.arange(lane.num_rows), np.arange(block.num_rows)
        return
    query_masks = lane[MASK].to_numpy()
    point_masks = block[MASK].to_numpy()
    for mask in np.unique(query_masks):
        yield np.flatnonzero(query_masks == mask), np.flatnonzero(point_masks != mask)


def _build_root_cell(points: DataFrame) -> CellTree | None:
    """Build a root-only tree over the points, or return None if there are no points."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # A leading column of ones puts the count and sums in the first row of the Gram matrix.
            padded = np.pad(
                as_matrix(batch[VECTOR]), [(0, 0), (1, 0)], constant_values=1
            )
            sums = (padded.T @ padded).ravel()
            yield pa.record_batch({"entry": np.arange(len(sums)), "total": sums})

    vectors = points.select(VECTOR)
    moments_df = (
        vectors.mapInArrow(compute_moments, "entry long, total double")
        .groupBy("entry")
        .sum("total")
    )
    moments = moments_df.toArrow().sort_by("entry")[1].to_numpy()
    if len(moments) == 0:
        return None
    moments = moments.reshape(math.isqrt(len(moments)), -1)
    count = round(moments[0, 0])
    centre = moments[0, 1:] / moments[0, 0]
    return CellTree.single_cell(
        count, centre, moments[1:, 1:] / count - np.outer(centre, centre)
    )


def _choose_block_size(root: CellTree, n_columns: int) -> int:
    """Choose the rows per block, favouring large blocks since queries are replicated per cell."""
    max_rows = _MOST_BLOCK_NUMBERS // (len(root.centre) + 2 * n_columns)
    return max(
        min(math.ceil(root.counts[1] * _BLOCK_SHARE), max_rows), _LEAST_BLOCK_ROWS
    )


def _build_cell_tree(points: DataFrame, tree: CellTree, block_rows: int) -> CellTree:
    """Grow the tree by splitting its cells, computing their statistics in one aggregation per level."""

    def compute_cell_stats(
        tree: CellTree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(tree.measure_children(as_matrix(batch[VECTOR])))

    vectors = points.select(VECTOR)
    target_depth = max(
        math.ceil(math.log2(2 * tree.counts[1] / block_rows)), _MIN_TREE_DEPTH
    )
    agg_fns = {
        "count": F.sum,
        "total": F.sum,
        "squares": F.sum,
        "low": F.min,
        "high": F.max,
    }
    schema = ", ".join(
        ["cell long", "axis long", *(f"{name} double" for name in agg_fns)]
    )
    while tree.depth < target_depth and 2 * tree.n_bytes <= MAX_TREE_BYTES:
        partial_stats = vectors.mapInArrow(
            partial(compute_cell_stats, tree), schema
        ).groupBy("cell", "axis")
        stats_df = partial_stats.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )
        tree = tree.deepened(
            **dict(zip(stats_df.columns, map(np.asarray, stats_df.toArrow())))
        )
    return tree
