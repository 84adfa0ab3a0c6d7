"""K-nearest-neighbours regression: predict the mean label of the nearest training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from regiocast.features.stage import Stage
from regiocast.functions.sql import quote, quote_all
from regiocast.models.examples import FOLD_COL, LabelledDataset
from regiocast.models.linear import PREDICTION
from regiocast.models.trials import HELD_OUT_FOLD
from regiocast.operators.columns import require_columns
from regiocast.operators.filters import drop_incomplete_rows
from regiocast.operators.neighbours import (
    MASK,
    NEAREST,
    VECTOR,
    NeighbourJoinResult,
    NeighbourSearch,
)

NEIGHBOUR_LABEL = "neighbour_label"


@dataclass(eq=False)
class KNNModel(Stage, Transformer):
    """Adds ``prediction`` from the stored training data; null where a feature is missing."""

    points: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    k: int
    recall: float = 1.0

    @classmethod
    def remember(
        cls, dataset: LabelledDataset, k: int, recall: float = 1.0
    ) -> KNNModel:
        points_df = dataset.parted_rows.select(
            *[col(key).alias(f"neighbour_{key}") for key in dataset.keys],
            col(quote(dataset.label)).alias(NEIGHBOUR_LABEL),
            col(FOLD_COL).alias(MASK),
            _feature_vector(dataset.features),
        )
        return cls(points_df, dataset.keys, dataset.features, k, recall)

    def neighbours(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str] = (),
        leave_out: Sequence[int] = (),
    ) -> DataFrame:
        """Return the keys, label and distance of each neighbour of each complete row.

        The query row's keys and ``passthrough_cols`` are included. If ``leave_out`` is given,
        neighbours are returned for each of its folds, identified by ``HELD_OUT_FOLD``, as if the
        model had been fitted without that fold.
        """
        return self._search(df, passthrough_cols, leave_out).pairs.withColumnRenamed(
            MASK, HELD_OUT_FOLD
        )

    def predict_for_each(
        self,
        df: DataFrame,
        k_values: Sequence[int],
        passthrough_cols: Sequence[str] = (),
        leave_out: Sequence[int] = (),
    ) -> DataFrame:
        """Return the prediction and ``kth_distance`` per complete row and ``k`` in ``k_values``.

        A single search at the model's k is reused for every smaller k and every held-out fold.
        """
        if max(k_values) > self.k:
            raise ValueError(f"This model finds only {self.k} neighbours")
        results = []
        for k in k_values:
            labels = F.slice("_labels", 1, k)
            prediction = coalesce(
                _array_mean(labels), _array_mean(array_compact(labels))
            ).alias(PREDICTION)
            kth_distance = array_max(F.slice("_distances", 1, k)).alias("kth_distance")
            results.append(struct(lit(k).alias("k"), prediction, kth_distance))
        query_cols = quote_all(
            [*self.keys, *passthrough_cols, *([HELD_OUT_FOLD] if leave_out else [])]
        )
        lists_df = self._search(
            df, passthrough_cols, leave_out
        ).lists.withColumnRenamed(MASK, HELD_OUT_FOLD)
        nearest = col(NEAREST)
        neighbours_df = lists_df.select(
            *query_cols,
            nearest[NEIGHBOUR_LABEL].alias("_labels"),
            nearest["distance"].alias("_distances"),
        )
        return neighbours_df.select(
            *query_cols, inline(when(size("_labels") > 0, array(*results)))
        )

    def _search(
        self, df: DataFrame, passthrough_cols: Sequence[str], leave_out: Sequence[int]
    ) -> NeighbourJoinResult:
        require_columns(df, self.keys)
        queries_df = drop_incomplete_rows(df, self.features)
        keys = list(self.keys)
        queries_df = queries_df.select(
            *quote_all([*keys, *passthrough_cols]), _feature_vector(self.features)
        )
        point_keys = [f"neighbour_{key}" for key in self.keys]
        search = NeighbourSearch(
            self.k, point_keys, keys, self.recall, leave_out=leave_out
        )
        return search.run(queries_df, self.points)

    def _transform(self, df: DataFrame) -> DataFrame:
        predictions_df = self.predict_for_each(df, [self.k]).select(
            *self.keys, PREDICTION
        )
        return df.join(predictions_df, list(self.keys), "left")


def _array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty or contains a null."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))


def _feature_vector(features: Sequence[str]) -> Column:
    return expr(
        f"CAST(array({', '.join(quote_all(features))}) AS array<double>) AS {VECTOR}"
    )
