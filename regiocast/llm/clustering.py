"""K-means clustering of quantised embeddings using exact integer arithmetic.

Vectors are packed into bit planes and materialised once. Each iteration of Lloyd's algorithm scans
them, finds the nearest centroids using popcounts and pre-aggregates each cluster within the task.
Only these partial sums are shuffled, so skewed cluster sizes are not a problem. Only the centroids
are rounded, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat,
    lit,
    posexplode,
    sha2,
    try_sum,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from regiocast.llm import bit_planes
from regiocast.llm.arrays import to_byte_buffer, find_run_starts
from regiocast.llm.tables import stored
from regiocast.llm.vectors import Vectors
from regiocast.operators.geometry import as_matrix
from regiocast.runtime import create_small_dataframe

# Number of vector-centroid pairs compared at a time, sized to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 13

_PACKED_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "planes": pa.binary(), "norm": pa.int64()}
)
_ASSIGNMENT_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "cluster": pa.int32(), "distance": pa.int64()}
)
# The "tally" column holds a cluster's component sums, followed by its size and inertia.
_CLUSTER_STATS_SCHEMA = pa.schema(
    {"cluster": pa.int32(), "tally": pa.list_(pa.int64())}
)
_CLUSTER_SCHEMA = "cluster int, centroid array<bigint>, size bigint, inertia bigint"


class Clustering(NamedTuple):
    """The result of :func:`cluster_vectors`.

    Attributes:
        members: one row per ``vec_id``, with its ``cluster`` and squared ``distance`` to the
            centroid.
        clusters: one row per ``cluster``, with its ``centroid``, ``size`` and ``inertia`` (the sum
            of its members' squared distances).
    """

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class _BitPlaneCodec:
    """Packs vectors as offsets from the minimum component, ``least``, which preserves distances."""

    width: int
    least: int
    n_planes: int

    @classmethod
    def around(cls, vectors: Vectors) -> _BitPlaneCodec:
        bounds = F.min(array_min("embedding")), F.max(array_max("embedding"))
        return cls.between(
            vectors.width, *(bound or 0 for bound in vectors.table.agg(*bounds).first())
        )

    @classmethod
    def between(cls, width: int, min_value: int, max_value: int) -> _BitPlaneCodec:
        if width * (max_value - min_value) ** 2 >= 1 << 63:
            raise OverflowError(
                "Squared distances do not fit 64 bits; quantise more coarsely"
            )
        return cls(width, min_value, max((max_value - min_value).bit_length(), 1))

    def pack(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit planes and squared norms of the shifted vectors."""
        planes = bit_planes.pack(vectors.astype(np.int64) - self.least, self.n_planes)
        return planes, bit_planes.dot_products(planes, planes)


def cluster_vectors(
    vectors: Vectors, k: int = 8, rounds: int = 10, seed: int = 0
) -> Clustering:
    """Group integer vectors, such as those from :meth:`Vectors.quantized`, into ``k`` clusters.

    Centroids 0, 1, ... are initialised to the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Each iteration assigns every vector to its nearest centroid, breaking ties
    by lowest cluster ID, and updates each centroid to the floor of its members' mean. An empty
    cluster, such as the second of two with identical centroids, keeps its centroid. A final
    assignment follows after at most ``rounds`` iterations.

    With fewer than ``k`` vectors there is one cluster per vector, and empty input gives empty
    results. See :meth:`Vectors.of` for the handling of nulls, mismatched lengths, duplicate rows
    and extra columns. Sums that overflow 64 bits raise an error instead of wrapping around.
    """
    if k < 1 or rounds < 0:
        raise ValueError(
            "Clustering needs at least one cluster, and no fewer than 0 rounds"
        )
    _require_integer_vectors(vectors)
    grid = _BitPlaneCodec.around(vectors)
    packed_df = vectors.table.mapInArrow(
        partial(_pack_batches, grid), from_arrow_schema(_PACKED_SCHEMA)
    )
    packed_df = stored(packed_df, "bit-planes")

    centroids = _init_centroids(packed_df, grid, k, seed)
    sums, sizes, inertias = _compute_cluster_stats(packed_df, grid, centroids)
    for _ in range(rounds):
        new_centroids = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sums, sizes, inertias = _compute_cluster_stats(packed_df, grid, centroids)

    members_df = packed_df.mapInArrow(
        partial(_members, grid, centroids), from_arrow_schema(_ASSIGNMENT_SCHEMA)
    )
    cluster_rows = zip(range(k), centroids.tolist(), sizes.tolist(), inertias.tolist())
    return Clustering(
        members_df,
        create_small_dataframe(packed_df.sparkSession, cluster_rows, _CLUSTER_SCHEMA),
    )


def assign_vectors(vectors: Vectors, clusters_df: DataFrame) -> DataFrame:
    """Assign vectors, for example from a later crawl, to the nearest existing cluster.

    Takes a DataFrame like ``Clustering.clusters`` and returns one like ``Clustering.members``, in
    a single scan with no shuffle. The vectors may lie outside the range of the training vectors.
    Ties go to the lowest cluster ID. Empty input gives an empty result, but an empty
    ``clusters_df`` raises an error.
    """
    _require_integer_vectors(vectors)
    width = vectors.width
    centroid_table = (
        clusters_df.select("cluster", "centroid").toArrow().sort_by("cluster")
    )
    cluster_ids = centroid_table["cluster"].to_numpy()
    centroids = as_matrix(centroid_table["centroid"])
    if len(centroids) == 0 or width not in (0, centroids.shape[1]):
        raise ValueError(f"These vectors need centroids of {width} components")

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            stacked = np.vstack([as_matrix(batch["embedding"]), centroids])
            grid = _BitPlaneCodec.between(width, int(stacked.min()), int(stacked.max()))
            for _, _, nearest, distances in _assign_batches(
                grid, centroids, _pack_batches(grid, [batch])
            ):
                columns = [batch["vec_id"], cluster_ids[nearest], distances]
                yield pa.record_batch(columns, schema=_ASSIGNMENT_SCHEMA)

    return vectors.table.mapInArrow(
        assign_partition, from_arrow_schema(_ASSIGNMENT_SCHEMA)
    )


def _require_integer_vectors(vectors: Vectors) -> None:
    if not isinstance(
        vectors.table.schema["embedding"].dataType.elementType, IntegralType
    ):
        raise TypeError("Bit planes hold whole numbers; quantise the vectors first")


def _init_centroids(
    packed_df: DataFrame, grid: _BitPlaneCodec, k: int, seed: int
) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{seed}:"), "vec_id"), 256)
    sampled_rows = (
        packed_df.select(sample_key.alias("draw"), "planes").orderBy("draw").take(k)
    )
    planes = (
        np.frombuffer(row.planes, "<u8").reshape(1, grid.n_planes, -1)
        for row in sampled_rows
    )
    unpacked = [
        bit_planes.component_sums(row_planes, grid.width) + grid.least
        for row_planes in planes
    ]
    return np.array(unpacked, np.int64).reshape(len(sampled_rows), grid.width)


def _compute_cluster_stats(
    packed_df: DataFrame, grid: _BitPlaneCodec, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign all vectors and return each cluster's component sums, size and inertia."""
    aggregate_partition = partial(_compute_partition_stats, grid, centroids)
    partial_stats_df = packed_df.drop("vec_id").mapInArrow(
        aggregate_partition, from_arrow_schema(_CLUSTER_STATS_SCHEMA)
    )
    grouped = partial_stats_df.select("cluster", posexplode("tally")).groupBy(
        "cluster", "pos"
    )
    cluster_ids, positions, totals = grouped.agg(try_sum("col")).toArrow()
    if totals.null_count:
        raise OverflowError(
            "A cluster's inertia does not fit 64 bits; quantise more coarsely"
        )
    stats = np.zeros((len(centroids), grid.width + 2), np.int64)
    stats[cluster_ids.to_numpy(), positions.to_numpy()] = totals.to_numpy()
    sums = stats[:, :-2]
    sizes = stats[:, -2]
    inertias = stats[:, -1]
    return sums + grid.least * sizes[:, None], sizes, inertias


def _pack_batches(
    grid: _BitPlaneCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        planes, norms = grid.pack(as_matrix(batch["embedding"]))
        row_type = pa.binary(planes[0].nbytes)
        buffers = [None, pa.py_buffer(planes)]
        rows = pa.Array.from_buffers(row_type, len(planes), buffers).cast(pa.binary())
        yield pa.record_batch([batch["vec_id"], rows, norms], schema=_PACKED_SCHEMA)


def _assign_batches(
    grid: _BitPlaneCodec, centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch with its bit planes, nearest centroid indices and squared distances."""
    centroid_planes, centroid_norms = grid.pack(centroids)
    for batch in filter(len, batches):
        planes = (
            to_byte_buffer(batch["planes"])[0]
            .view("<u8")
            .reshape(len(batch), grid.n_planes, -1)
        )
        norms = batch["norm"].to_numpy()
        chunk_size = max(_PAIRS_PER_BATCH // len(centroid_planes), 16)
        nearest = np.empty(len(batch), np.int32)
        distances = np.empty(len(batch), np.int64)
        for start in range(0, len(batch), chunk_size):
            rows = slice(start, start + chunk_size)
            distance_matrix = bit_planes.squared_distances(
                planes[rows], norms[rows], centroid_planes, centroid_norms
            )
            nearest[rows], distances[rows] = distance_matrix.argmin(
                axis=0
            ), distance_matrix.min(axis=0)
        yield batch, planes, nearest, distances


def _members(
    grid: _BitPlaneCodec, centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _, nearest, distances in _assign_batches(grid, centroids, batches):
        yield pa.record_batch(
            [batch["vec_id"], nearest, distances], schema=_ASSIGNMENT_SCHEMA
        )


def _compute_partition_stats(
    grid: _BitPlaneCodec, centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stats = np.zeros((len(centroids), grid.width + 2), np.int64)
    for _, planes, nearest, distances in _assign_batches(grid, centroids, batches):
        order = np.argsort(nearest)
        for rows in np.split(order, find_run_starts(nearest[order])[1:]):
            cluster_stats = stats[nearest[rows[0]]]
            cluster_stats[:-2] += bit_planes.component_sums(planes[rows], grid.width)
            cluster_stats[-2] += len(rows)
            # Sum as Python ints to avoid wraparound; NumPy raises on assignment if the total overflows.
            cluster_stats[-1] = sum(distances[rows].tolist(), int(cluster_stats[-1]))
    nonempty_ids = np.flatnonzero(stats[:, -2])
    yield pa.record_batch(
        [nonempty_ids.astype(np.int32), list(stats[nonempty_ids])],
        schema=_CLUSTER_STATS_SCHEMA,
    )
