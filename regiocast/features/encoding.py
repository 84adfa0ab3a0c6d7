"""Stages that index and one-hot encode string columns.

A row's category is its trimmed value, or ``Missing`` for null. A column's vocabulary consists of
``Missing`` and the categories seen during fitting, in code-point order. No category is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Estimator, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from regiocast.features.scaling import Rescale, Standardizer
from regiocast.features.stage import Stage
from regiocast.functions.sql import quote, quote_all
from regiocast.functions.text import strip
from regiocast.operators.columns import require_columns
from regiocast.operators.joins import join_lookup
from regiocast.operators.ordering import add_group_row_number
from regiocast.operators.reshape import melt
from regiocast.runtime import materialize, create_small_dataframe

FEATURES = "features"
MISSING = "Missing"
MAX_BROADCAST_CATEGORIES = 100_000


@dataclass(eq=False)
class CategoryNumbers(Stage, Transformer):
    """Sparse one-hot encoding in long format: one category index per row and ``column_name``.

    ``category_no`` is null for an unseen category. The vocabulary is kept as a DataFrame and
    joined, which supports high-cardinality columns such as one with a category per region.
    """

    categories: DataFrame
    sizes: dict[str, int]

    def _transform(self, df: DataFrame) -> DataFrame:
        id_cols = [name for name in df.columns if name not in self.sizes]
        long_df = _unpivot_categories(df, list(self.sizes), id_cols)
        size_map = create_map(
            *[lit(item) for pair in self.sizes.items() for item in pair]
        )
        lookup_df = _broadcast_if_few(self.categories, sum(self.sizes.values()))
        return join_lookup(long_df, lookup_df, ["column_name", "category"]).select(
            *quote_all(long_df.columns),
            "category_no",
            size_map[col("column_name")].cast("bigint").alias("n_categories"),
        )


@dataclass(eq=False)
class CategoryEncoder(Stage, Estimator):
    """Learns the categories of string columns and assigns them zero-based indices."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> CategoryNumbers:
        distinct_df = _distinct_categories(df, self.columns)
        ranked_df = materialize(
            add_group_row_number(distinct_df, ["column_name"], ["category"])
        )
        sizes = dict(
            ranked_df.where("place = 1").select("column_name", "group_size").collect()
        )
        categories_df = ranked_df.selectExpr(
            "column_name", "category", "place - 1 AS category_no"
        )
        return CategoryNumbers(
            categories_df, {name: sizes[name] for name in self.columns}
        )


@dataclass(eq=False)
class FeatureMatrix(Stage, Transformer):
    """Adds ``features``, a sparse vector of one-hot indicators followed by scaled numeric values.

    Each row stores at most one entry per input column, regardless of cardinality. An unseen
    category sets no indicator, and ``n_unknown`` counts the unseen categories in each row.
    """

    encoding: CategoryNumbers | None
    scaling: Rescale

    @property
    def indicators(self) -> list[int]:
        """The number of categories in each categorical column."""
        return list(self._sizes().values())

    def feature_names(self, spark: SparkSession) -> DataFrame:
        """Return the name (``feature``) of each index (``feature_no``) in ``features``."""
        *start_indices, n_indicators = self._starts()
        numeric_features = enumerate(self.scaling.offsets, n_indicators)
        names_df = create_small_dataframe(
            spark, numeric_features, "feature_no int, feature string"
        )
        for name, start in zip(self._sizes(), start_indices):
            feature_index = (col("category_no") + start).cast("int")
            feature_name = concat(lit(f"{name}="), "category")
            names_df = names_df.union(
                self._known(name).select(feature_index, feature_name)
            )
        return _broadcast_if_few(names_df, n_indicators)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self._sizes(), *self.scaling.offsets])
        *start_indices, n_indicators = self._starts()
        indexed_df = df
        index_cols = [f"_set_{i}" for i in range(len(start_indices))]
        for (name, size), start, index_col in zip(
            self._sizes().items(), start_indices, index_cols
        ):
            lookup_df = self._known(name).select("category", col("category_no") + start)
            lookup_df = _broadcast_if_few(lookup_df.toDF(name, index_col), size)
            indexed_df = join_lookup(
                indexed_df.withColumn(name, _normalize_category(quote(name))),
                lookup_df,
                [name],
            )

        n_features = n_indicators + len(self.scaling.offsets)
        active_indices = array_compact(array(*index_cols).cast("array<int>"))
        indices = concat(active_indices, lit(list(range(n_indicators, n_features))))
        numeric_values = array(*quote_all(self.scaling.offsets))
        values = concat(array_repeat(lit(1.0), F.size(active_indices)), numeric_values)
        output_cols = {
            FEATURES: _sparse_vector(n_features, indices, values),
            "n_unknown": len(index_cols) - F.size(active_indices),
        }
        return (
            self.scaling.transform(indexed_df)
            .withColumns(output_cols)
            .drop(*index_cols)
        )

    def _sizes(self) -> dict[str, int]:
        return self.encoding.sizes if self.encoding else {}

    def _starts(self) -> list[int]:
        return list(accumulate(self.indicators, initial=0))

    def _known(self, name: str) -> DataFrame:
        categories_df = self.encoding.categories.where(col("column_name") == name)
        return categories_df.select("category", "category_no")


@dataclass(eq=False)
class MatrixBuilder(Stage, Estimator):
    """Fits a sparse feature matrix on string and numeric columns; categories stay distributed."""

    texts: Sequence[str]
    numbers: Sequence[str]

    def _fit(self, df: DataFrame) -> FeatureMatrix:
        encoding = CategoryEncoder(self.texts).fit(df) if self.texts else None
        return FeatureMatrix(encoding, Standardizer(self.numbers).fit(df))


def _broadcast_if_few(df: DataFrame, n_rows: int) -> DataFrame:
    return broadcast(df) if n_rows <= MAX_BROADCAST_CATEGORIES else df


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector in the JVM via a JSON round trip, as Spark cannot cast to a vector."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_json = to_json(
        array(struct(*(expr.alias(name) for name, expr in fields.items())))
    )
    return from_json(vector_json, ArrayType(VectorUDT()))[0]


def _normalize_category(col_name: str) -> Column:
    return coalesce(strip(col_name), lit(MISSING))


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    long_df = melt(df, columns, id_cols, value_as="category")
    return long_df.withColumn("category", _normalize_category("category"))


def _distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing_rows = [(name, MISSING) for name in columns]
    missing_df = create_small_dataframe(
        df.sparkSession, missing_rows, "column_name string, category string"
    )
    return _unpivot_categories(df, columns, ()).unionByName(missing_df).distinct()
