"""PCA whitening of embeddings: uncorrelated unit-variance components, ordered by eigenvalue.

The covariance matrix is computed in a single pass, :mod:`regiocast.llm.feast` finds its leading
eigenvectors, and the projection needs no shuffle. Regardless of the number of vectors, only
width x width matrices are shuffled, collected or sent to tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructType

from regiocast.llm.feast import leading_eigenpairs
from regiocast.llm.vectors import Vectors
from regiocast.operators.geometry import as_matrix
from regiocast.sources.files import Location

# Number of partitions in which per-task moments are merged before being collected to the driver.
_MERGE_PARTITIONS = 8


@dataclass(frozen=True)
class VectorMoments:
    """The count, sums and scatter matrix of a set of vectors; ``+`` merges two instances.

    ``sums`` is exact for integer vectors.
    """

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> VectorMoments:
        # Subtract the first row before centring so that constant dimensions become exactly zero.
        shifted = (matrix - matrix[0]).astype(float)
        centred = shifted - shifted.mean(axis=0)
        return cls(len(matrix), matrix.sum(axis=0), centred.T @ centred)

    def __add__(self, other: VectorMoments) -> VectorMoments:
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return VectorMoments(
            count, self.sums + other.sums, self.scatter + other.scatter + correction
        )

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance, zeroed where variance is only rounding error in the means."""
        covariance = self.scatter / max(self.count, 1)
        has_variance = np.diag(covariance) > np.square(1e-12 * self.mean)
        return covariance * np.outer(has_variance, has_variance)


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal components: unit ``axes`` as columns, and their ``variances``."""

    spread: VectorMoments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by :meth:`save`, with no loss of precision."""
        payload = json.loads(Location(spark, path).read_text())
        stats = payload["spread"]
        moments = VectorMoments(
            stats["count"], np.array(stats["sums"]), np.array(stats["scatter"])
        )
        return cls(moments, np.array(payload["variances"]), np.array(payload["axes"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so the same projection can be applied later."""
        Location(spark, path).write_text(
            json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.spread.covariance)

    def apply(self, vectors: Vectors) -> DataFrame:
        """Add ``whitened``: the centred vector projected onto the axes, scaled to unit variance."""
        if vectors.width != len(self.axes):
            raise ValueError(
                f"This whitening is for vectors of {len(self.axes)} entries"
            )
        mean = self.spread.mean
        weights = self.axes / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                values = (as_matrix(batch["embedding"]) - mean) @ weights
                offsets = np.arange(len(batch) + 1) * values.shape[1]
                whitened = pa.ListArray.from_arrays(offsets, values.ravel())
                yield batch.append_column("whitened", whitened)

        schema = StructType(list(vectors.table.schema)).add(
            "whitened", ArrayType(DoubleType())
        )
        return vectors.table.mapInArrow(whiten, schema)

    def identity_error(self, vectors: Vectors) -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        whitened_df = self.apply(vectors).select(
            "vec_id", col("whitened").alias("embedding")
        )
        covariance = compute_vector_moments(
            Vectors(whitened_df, len(self.variances))
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def fit_whitening(vectors: Vectors, components: int = 8) -> WhiteningModel:
    """Fit a whitening model with the leading ``components`` of all ``vectors``.

    Zero-variance directions cannot be whitened, so the model has fewer components if the vectors
    span fewer dimensions, and none if the table is empty or all vectors are identical. Components
    with equal variance form an arbitrary orthonormal basis of their eigenspace. See
    :meth:`Vectors.of` for how nulls, mismatched lengths, duplicates and extra columns are handled.
    """
    if components < 1:
        raise ValueError("A whitening needs at least one component")
    moments = compute_vector_moments(vectors)
    return WhiteningModel(moments, *leading_eigenpairs(moments.covariance, components))


def compute_vector_moments(vectors: Vectors) -> VectorMoments:
    """Compute the moments of ``vectors`` in one pass, centring each batch before multiplying."""
    element_type = vectors.table.schema["embedding"].dataType.elementType
    width = vectors.width
    dtype = np.int64 if isinstance(element_type, IntegralType) else np.float64
    sums_type = pa.list_(pa.from_numpy_dtype(dtype))
    scatter_type = pa.list_(pa.float64())
    arrow_schema = pa.schema(
        {"count": pa.int64(), "sums": sums_type, "scatter": scatter_type}
    )

    def merge(partials: Iterable[VectorMoments]) -> VectorMoments:
        return reduce(
            add,
            partials,
            VectorMoments(0, np.zeros(width, dtype), np.zeros((width, width))),
        )

    def merge_and_encode(partials: Iterable[VectorMoments]) -> Iterator[pa.RecordBatch]:
        if (total := merge(partials)).count:
            yield pa.record_batch(
                [[total.count], [total.sums], [total.scatter.ravel()]],
                schema=arrow_schema,
            )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorMoments]:
        for batch in batches:
            for count, sums, flat_scatter in zip(*batch.columns):
                scatter = flat_scatter.values.to_numpy().reshape(width, width)
                yield VectorMoments(count.as_py(), sums.values.to_numpy(), scatter)

    def compute_batch_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[VectorMoments]:
        for batch in filter(len, batches):
            yield VectorMoments.of(as_matrix(batch["embedding"]).astype(dtype))

    schema = from_arrow_schema(arrow_schema)
    partial_moments_df = (
        vectors.table.select("embedding")
        .mapInArrow(
            lambda batches: merge_and_encode(compute_batch_moments(batches)), schema
        )
        .repartition(_MERGE_PARTITIONS, spark_partition_id())
        .mapInArrow(lambda batches: merge_and_encode(decode(batches)), schema)
    )
    return merge(decode(partial_moments_df.toArrow().to_batches()))
