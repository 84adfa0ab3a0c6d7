"""Ridge regression on sparse vectors, whose Gram matrix may be too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from regiocast.features.encoding import FEATURES
from regiocast.features.stage import Stage
from regiocast.models.examples import LabelledDataset
from regiocast.models.indicators import solve_ridge_path_single_task
from regiocast.models.linear import PREDICTION
from regiocast.models.mllib import build_training_vectors
from regiocast.models.nested import solve_condensed_ridge_paths
from regiocast.operators.columns import require_columns
from regiocast.runtime import materialize

_MAX_ITERATIONS = 10_000


@dataclass(eq=False)
class SparseLinearModel(Stage, Transformer):
    """Adds ``prediction``: the intercept plus the weighted sum of the sparse ``features``."""

    intercept: float
    weights: Sequence[float] | np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [FEATURES])
        return df.withColumn(PREDICTION, prediction_array([self])[0])


def prediction_array(models: Sequence[SparseLinearModel]) -> Column:
    """Return an array column with each model's prediction from the row's ``features``."""
    coefficients = [(model.intercept, np.asarray(model.weights)) for model in models]

    def predict(indices: pa.Array, values: pa.Array) -> pa.Array:
        flat_indices = indices.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        n_rows = len(indices)
        row_ids = np.arange(n_rows).repeat(pc.list_value_length(indices).to_numpy())
        predictions = [
            intercept
            + np.bincount(row_ids, weights[flat_indices] * flat_values, n_rows)
            for intercept, weights in coefficients
        ]
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * len(coefficients), np.ravel(predictions, "F")
        )

    vector = unwrap_udt(FEATURES)
    return arrow_udf(predict, "array<double>")(vector["indices"], vector["values"])


def fit_ridges_single_task(
    dataset: LabelledDataset, alphas: Sequence[float]
) -> list[SparseLinearModel] | None:
    """Per alpha, minimise the sum of squared errors plus alpha times the sum of squared weights.

    All alphas share one pass over the data. Returns None if there are no categories, or too many
    for their sums to fit in one task; :func:`fit_condensed_ridges` then finds the same solutions.
    """
    path = solve_ridge_path_single_task(dataset, alphas) if dataset.indicators else None
    return None if path is None else _models_from_path(path)


def fit_condensed_ridges(
    dataset: LabelledDataset,
    alphas: Sequence[float],
    held_out_folds: Sequence[int | None] = (None,),
) -> Iterator[list[SparseLinearModel]] | None:
    """Fit the same models as :func:`fit_ridges_single_task`, once per held-out fold.

    By default no fold is held out. Any number of categories may be nested within those of one
    column. Returns None if there are no categories, or too many that are not nested; use
    :func:`scanned_ridges` in those cases.
    """
    paths = (
        solve_condensed_ridge_paths(dataset, alphas, held_out_folds)
        if dataset.indicators
        else None
    )
    return None if paths is None else map(_models_from_path, paths)


def scanned_ridges(
    dataset: LabelledDataset, alphas: Sequence[float], tolerance: float
) -> Iterator[SparseLinearModel]:
    """Yield the same models as :func:`fit_ridges_single_task`, for any number of features.

    MLlib runs L-BFGS until the relative improvement falls below ``tolerance``. The cost per row is
    proportional to its non-zero entries, and only the weights need to fit on one machine.
    """
    if dataset.indicators is None:
        raise ValueError("A sparse ridge needs examples with a feature matrix")
    n_rows = dataset.count
    label_stddev = dataset.moments.deviation[-1]
    if label_stddev == 0:
        constant_model = SparseLinearModel(
            float(dataset.moments.mean[-1]), [0.0] * dataset.width
        )
        yield from [constant_model] * len(alphas)
        return
    vectors_df = materialize(build_training_vectors(dataset))
    for alpha in alphas:
        # MLlib averages the errors and divides the penalty by the label's sample stddev.
        model = LinearRegression(
            regParam=alpha * label_stddev / math.sqrt(n_rows * (n_rows - 1)),
            standardization=False,
            solver="l-bfgs",
            tol=tolerance,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectors_df)

        # Shifting a column's one-hot weights against the intercept changes only the penalty, by
        # too little for the solver to detect. Centre them, as the penalty is minimal at a zero sum.
        intercept = model.intercept
        weights = model.coefficients.toArray().copy()
        for column_weights in np.split(
            weights, np.cumsum(dataset.indicators, dtype=int)
        )[:-1]:
            if (nonzero := column_weights != 0).any():
                intercept += column_weights[nonzero].mean()
                column_weights[nonzero] -= column_weights[nonzero].mean()
        yield SparseLinearModel(float(intercept), weights.tolist())


def _models_from_path(path: np.ndarray) -> list[SparseLinearModel]:
    return [SparseLinearModel(float(solution[-1]), solution[:-1]) for solution in path]
