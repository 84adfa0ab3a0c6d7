"""Labelled datasets for training and evaluating models."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import add

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pmod, unwrap_udt, when, xxhash64

from regiocast.features.encoding import FEATURES
from regiocast.functions.sql import quote, quote_all
from regiocast.models.components import PCAProjection
from regiocast.models.linear import PREDICTION, LinearModel
from regiocast.models.moments import Moments, compute_moments_by, merge_moments
from regiocast.models.scoring import MSE, R2, is_mse_sufficient, compute_error_metrics
from regiocast.operators.columns import require_columns
from regiocast.runtime import materialize

# The fold column, and the sentinel value that marks test rows.
FOLD_COL = "_part"
_TEST_FOLD = -1


@dataclass(frozen=True)
class LabelledDataset:
    """Labelled rows with no missing values, split into cross-validation folds and a test set.

    Taking a subset, such as ``dataset.training.without(3)``, does not trigger a Spark job, and
    neither does accessing its ``count`` or ``moments``.

    Attributes:
        indicators: the cardinality of each text column, if the table has a sparse feature matrix.
            These categories must cover every training row.
    """

    table: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    label: str
    parts: dict[int, Moments]
    indicators: Sequence[int] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        *,
        reread: bool = False,
        indicators: Sequence[int] | None = None,
    ) -> LabelledDataset:
        """Build a dataset from a DataFrame with ``is_test`` and ``fold``, and compute its moments.

        Set ``reread`` for tree and k-NN models, which scan the rows many times. The rows are then
        materialized so that they are computed only once.
        """
        require_columns(df, [*keys, *features, label, "is_test", "fold"])
        fold_expr = f"IF(is_test, {_TEST_FOLD}, fold) AS {FOLD_COL}"
        input_cols = [*features, *([] if indicators is None else [FEATURES])]
        selected_df = df.selectExpr(
            *quote_all([*keys, "is_test", label, *input_cols]), fold_expr
        )
        if reread:
            selected_df = materialize(selected_df)
        fold_moments = compute_moments_by(selected_df, FOLD_COL, [*features, label])
        return cls(selected_df, keys, list(features), label, fold_moments, indicators)

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The rows of this subset, with the key, ``is_test``, label and feature columns."""
        return self.parted_rows.drop(FOLD_COL)

    @property
    def parted_rows(self) -> DataFrame:
        """The rows of this subset, including ``FOLD_COL``."""
        return self.table.where(col(FOLD_COL).isin(list(self.parts)))

    @property
    def width(self) -> int:
        """The number of features, including one-hot indicators."""
        return len(self.features) + sum(self.indicators or ())

    @property
    def count(self) -> int:
        return sum(moments.count for moments in self.parts.values())

    @cached_property
    def moments(self) -> Moments:
        """The moments of the features and the label, with the label last."""
        if not self.parts:
            raise ValueError("There are no labelled rows to learn from")
        return reduce(add, self.parts.values())

    @property
    def folds(self) -> list[int]:
        """The non-empty cross-validation folds."""
        return [fold for fold in self.parts if fold != _TEST_FOLD]

    @property
    def training(self) -> LabelledDataset:
        return self._only(self.folds)

    @property
    def test(self) -> LabelledDataset:
        return self._only([_TEST_FOLD])

    def within(self, fold: int) -> LabelledDataset:
        return self._only([fold])

    def without(self, fold: int) -> LabelledDataset:
        """Return the training rows excluding ``fold``."""
        return self._only(other for other in self.folds if other != fold)

    def in_folds(self, n_folds: int) -> LabelledDataset:
        """Merge folds by taking each training row's fold modulo ``n_folds``."""
        fold_col = col(FOLD_COL)
        return replace(
            self,
            table=self.table.withColumn(
                FOLD_COL, when(fold_col < 0, fold_col).otherwise(fold_col % n_folds)
            ),
            parts=merge_moments(
                (fold if fold < 0 else fold % n_folds, m)
                for fold, m in self.parts.items()
            ),
        )

    def redrawn(self, n_folds: int) -> LabelledDataset:
        """Reassign the rows to ``n_folds`` folds by key hash, independent of the current folds."""
        fold_expr = pmod(xxhash64(*quote_all(self.keys)), lit(n_folds)).cast("int")
        df = self.rows.withColumn(FOLD_COL, fold_expr)
        fold_moments = compute_moments_by(df, FOLD_COL, [*self.features, self.label])
        return replace(self, table=df, parts=fold_moments)

    def digest(self) -> str:
        """Return a fingerprint of the rows, their fold assignments, the features and the label.

        Values are hashed at single precision, because an imputed mean may differ in its last bits
        between runs. Row order and partitioning do not affect the result.
        """
        float_exprs = [
            f"float({name})" for name in quote_all([self.label, *self.features])
        ]
        hash_cols = [
            *quote_all([*self.keys, FOLD_COL]),
            expr(f"array({', '.join(float_exprs)})"),
        ]
        if self.indicators is not None:
            hash_cols.append(unwrap_udt(FEATURES)["indices"])
        checksum = self.parted_rows.agg(
            F.sum(xxhash64(*hash_cols).cast("decimal(28)"))
        ).first()[0]
        payload = [
            self.keys,
            self.features,
            self.label,
            self.indicators,
            self.count,
            str(checksum),
        ]
        return hashlib.sha256(json.dumps(payload).encode()).hexdigest()[:32]

    def with_features(self, features: Sequence[str]) -> LabelledDataset:
        """Return the dataset restricted to the given features."""
        indices = [*map(self.features.index, features), len(self.features)]
        return replace(
            self,
            table=self.table.drop(*set(self.features) - set(features)),
            features=list(features),
            parts={
                fold: moments.select(indices) for fold, moments in self.parts.items()
            },
        )

    def principal_components(self, *, standardize: bool = False) -> PCAProjection:
        """Fit a PCA projection on this dataset's features."""
        feature_moments = self.moments.select(range(len(self.features)))
        return PCAProjection.learn(
            self.features, feature_moments, standardize=standardize
        )

    def rotated(self, projection: PCAProjection) -> LabelledDataset:
        """Return the dataset with its features replaced by the components of ``projection``."""
        matrix = np.pad(projection.loadings, (0, 1))
        matrix[-1, -1] = 1.0
        shift = -matrix @ np.append(projection.centre, 0.0)
        return replace(
            self,
            table=projection.transform(self.table),
            features=projection.components,
            parts={
                fold: moments.mapped(matrix, shift)
                for fold, moments in self.parts.items()
            },
        )

    def mse(self, model: Transformer) -> float | None:
        """Return the mean squared error of ``model``, or None if the dataset is empty."""
        if not self.parts:
            return None
        if isinstance(model, LinearModel):
            return model.error_on(self.moments)
        error = col(PREDICTION) - col(quote(self.label))
        return model.transform(self.rows).agg(avg(error**2)).first()[0]

    def rmse(self, model: Transformer) -> float | None:
        """Return the square root of :meth:`mse`."""
        mse = self.mse(model)
        return None if mse is None else math.sqrt(mse)

    def scores(
        self, model: Transformer, metrics: Sequence[str]
    ) -> dict[str, float | None]:
        """Evaluate ``model`` on ``mse``, ``r2`` and ``metrics``; empty if there are no rows."""
        if not self.parts:
            return {}
        if is_mse_sufficient(metrics):
            return self.with_explained({MSE: self.mse(model)})
        error = col(PREDICTION) - col(quote(self.label))
        errors_df = model.transform(self.rows).select(
            lit(0).alias("group"), error.alias("error")
        )
        return self.with_explained(
            compute_error_metrics(materialize(errors_df), metrics)[0]
        )

    def with_explained(self, scores: dict[str, float]) -> dict[str, float | None]:
        """Add ``r2`` to a model's scores on this dataset; it is None if the label is constant."""
        variance = float(self.moments.deviation[-1]) ** 2
        return scores | {R2: 1 - scores[MSE] / variance if variance else None}

    def _only(self, folds: Iterable[int]) -> LabelledDataset:
        return replace(
            self, parts={fold: self.parts[fold] for fold in folds if fold in self.parts}
        )
