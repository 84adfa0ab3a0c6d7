"""Adapters from named feature columns to MLlib regressors, which expect a single vector column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from regiocast.features.encoding import FEATURES
from regiocast.features.stage import Stage
from regiocast.functions.sql import quote
from regiocast.models.examples import LabelledDataset
from regiocast.models.linear import PREDICTION
from regiocast.operators.columns import nan_to_null_exprs
from regiocast.runtime import ensure_shared_folder

# Spark config keys and defaults for tree training. A fit runs many short jobs, so partitions must
# be large enough to justify a task yet fit in memory. Models never depend on the number of cores.
MIN_PARTITIONS = "spark.regiocast.trees.minPartitions", 2
ROWS_PER_PARTITION = "spark.regiocast.trees.rowsPerPartition", 100_000
CHECKPOINT_INTERVAL = "spark.regiocast.trees.checkpointInterval", 10
# Node limit per group of forest trees trained together. A group always has at least one tree.
NODES_PER_TREE_GROUP = "spark.regiocast.trees.nodesPerGrove", 1 << 17
# For scoring, trees are broadcast in chunks of this many nodes, at 28 bytes per node.
BROADCAST_NODES = "spark.regiocast.trees.broadcastNodes", 1 << 19
# Bytes of binned rows a task processes at a time. A row takes one byte per feature plus 16.
BYTES_PER_BLOCK = "spark.regiocast.trees.bytesPerBlock", 1 << 24


@dataclass(eq=False)
class MLlibModel(Stage, Transformer):
    """Adds the ``prediction`` of a fitted MLlib regressor, null where a feature is missing."""

    features: Sequence[str]
    fitted: Transformer

    @classmethod
    def train(
        cls, estimator: Estimator, vectors_df: DataFrame, features: Sequence[str]
    ) -> Self:
        # Iterative estimators only truncate their lineage if a checkpoint directory is set.
        ensure_shared_folder(vectors_df.sparkSession)
        return cls(features, estimator.fit(vectors_df))

    def _transform(self, df: DataFrame) -> DataFrame:
        has_all_features = is_complete(df, self.features)
        scored_df = self.fitted.transform(
            df.withColumn(FEATURES, _feature_vector(df, self.features))
        )
        return scored_df.withColumn(
            PREDICTION, when(has_all_features, col(PREDICTION))
        ).drop(FEATURES)


class BoostedTreesModel(MLlibModel):
    """Gradient-boosted trees persisted in MLlib's format."""


def get_tree_setting(spark: SparkSession, setting: tuple[str, int]) -> int:
    """Read one of the settings above from the session config, falling back to its default."""
    key, default = setting
    return int(spark.conf.get(key, str(default)))


def is_complete(df: DataFrame, features: Sequence[str]) -> Column:
    """Return a boolean column that is true where none of ``features`` is null or NaN."""
    exprs = nan_to_null_exprs(df, features).values()
    return F.expr(f"NOT exists(array({', '.join(exprs)}), value -> value IS NULL)")


def feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Return ``features`` as an array of doubles, filling missing values with 0."""
    exprs = [
        f"coalesce({expr}, 0.0D)" for expr in nan_to_null_exprs(df, features).values()
    ]
    return F.expr(f"array({', '.join(exprs)})")


def build_training_vectors(dataset: LabelledDataset) -> DataFrame:
    """Return ``features`` and ``label`` columns, evenly partitioned and deterministically sorted.

    Row order determines the bootstrap samples, so it must be stable across task retries.
    """
    required_partitions = math.ceil(
        dataset.count / get_tree_setting(dataset.spark, ROWS_PER_PARTITION)
    )
    num_partitions = max(
        required_partitions, get_tree_setting(dataset.spark, MIN_PARTITIONS)
    )
    sorted_df = dataset.rows.repartition(
        num_partitions, *dataset.keys
    ).sortWithinPartitions(*dataset.keys)
    return _to_labelled_vectors(sorted_df, dataset)


def _to_labelled_vectors(df: DataFrame, dataset: LabelledDataset) -> DataFrame:
    label = col(quote(dataset.label)).cast("double")
    vector = (
        _feature_vector(df, dataset.features)
        if dataset.indicators is None
        else col(FEATURES)
    )
    return df.select(vector.alias(FEATURES), label.alias("label"))


def _feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    return array_to_vector(feature_array(df, features))
