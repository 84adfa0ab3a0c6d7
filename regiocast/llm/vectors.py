"""Input validation and quantization for the embedding operators."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    floor,
    struct,
    transform,
)

from regiocast.llm.tables import deduplicate_by_key


@dataclass(frozen=True)
class Vectors:
    """A table with a unique ``vec_id`` and an ``embedding`` of exactly ``width`` finite numbers."""

    table: DataFrame
    width: int

    @classmethod
    def of(cls, embeddings: DataFrame, width: int | None = None) -> Vectors:
        """Validate and deduplicate a DataFrame with ``vec_id`` and ``embedding`` columns.

        A vector is dropped if it is null or empty, contains a null, NaN or infinite element, or
        its length differs from ``width``. ``width`` defaults to the most common length, with ties
        going to the largest. Rows with a null id are dropped, and duplicate ids are deduplicated
        by keeping the maximum valid vector. Identical vectors with different ids are all kept,
        and other columns are ignored.
        """
        elements = col("embedding").cast("array<double>")
        length = array_size("embedding")
        # This also rejects nulls: array_contains returns null if it finds a null but no NaN.
        has_no_missing = ~array_contains(elements, math.nan)
        is_finite = (array_min(elements) > -math.inf) & (array_max(elements) < math.inf)
        keyed_df = embeddings.select(col("vec_id").cast("long"), "embedding").dropna(
            subset="vec_id"
        )
        finite_df = keyed_df.where(has_no_missing & is_finite)
        if width is None:
            length_counts = finite_df.groupBy(length.alias("length")).count()
            width = (
                length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0]
                or 0
            )
        valid_df = finite_df.where(length == width)
        # Check uniqueness before the vector filters, so that only the id column has to be read.
        has_unique_ids = keyed_df.groupBy("vec_id").count().where("count > 1").isEmpty()
        return cls(
            valid_df if has_unique_ids else deduplicate_by_key(valid_df, "vec_id"),
            width,
        )

    def quantized(self, scale: float, offset: int = 0) -> Vectors:
        """Quantize each element x to the integer floor(``scale`` * x) + ``offset``."""
        quantized_col = transform(
            "embedding", lambda x: floor(x.cast("double") * scale) + offset
        )
        return Vectors(self.table.withColumn("embedding", quantized_col), self.width)
