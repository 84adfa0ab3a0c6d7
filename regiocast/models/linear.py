"""Least squares, ridge and lasso, fitted from the moments of the features and label (last column).

The intercept is never penalised, and penalties apply to the weights of the unscaled features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from regiocast.features.stage import Stage
from regiocast.functions.numbers import weighted_sum
from regiocast.models.moments import Moments
from regiocast.operators.columns import require_columns

PREDICTION = "prediction"

# Eigenvalues of the standardised feature covariance below this threshold are treated as zero.
RANK_TOLERANCE = 1e-11
_LASSO_TOLERANCE = 1e-11
_LASSO_STEPS_PER_FEATURE = 200


@dataclass(eq=False)
class LinearModel(Stage, Transformer):
    """Adds ``prediction``: the intercept plus the weighted features, null if any is missing."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def through_mean(
        cls, features: Sequence[str], weights: np.ndarray, moments: Moments
    ) -> LinearModel:
        """Build a model from ``weights``, with the intercept that makes residuals sum to zero."""
        intercept = moments.mean[-1] - weights @ moments.mean[:-1]
        return cls(float(intercept), dict(zip(features, weights.tolist(), strict=True)))

    @property
    def terms(self) -> list[tuple[str, float]]:
        """The (name, coefficient) pairs for ``intercept`` and each feature."""
        return [("intercept", self.intercept), *self.weights.items()]

    def error_on(self, moments: Moments) -> float:
        """Compute the mean squared error on a dataset from its moments alone."""
        contrast = np.array([*self.weights.values(), -1.0])
        bias = self.intercept + contrast @ moments.mean
        return float(max(contrast @ moments.covariance @ contrast, 0.0) + bias**2)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.weights)
        return df.withColumn(PREDICTION, weighted_sum(self.weights, self.intercept))


def solve_ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

    With ``alpha`` 0 this is least squares, giving the minimum-norm solution if rank-deficient.
    """
    is_varying, scale, correlation, label_cov = _standardize_moments(moments)
    penalty = np.diag(alpha / moments.count / scale**2)
    # Scale the system to a unit diagonal for numerical stability, whatever the features' units.
    unit_scale = 1 / np.sqrt(1 + np.diag(penalty))
    eigvals, eigvecs = np.linalg.eigh(
        (correlation + penalty) * np.outer(unit_scale, unit_scale)
    )
    is_nonzero = eigvals > RANK_TOLERANCE
    solution = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ (label_cov * unit_scale) / eigvals[is_nonzero]
    )
    solution *= unit_scale / scale
    null_basis = np.linalg.qr(eigvecs[:, ~is_nonzero] * (unit_scale / scale)[:, None]).Q
    weights = np.zeros(len(is_varying))
    weights[is_varying] = solution - null_basis @ (null_basis.T @ solution)
    return weights


def solve_lasso(
    moments: Moments, alpha: float, warm_start: np.ndarray | None = None
) -> np.ndarray:
    """Minimise half the mean squared error plus ``alpha`` times the sum of absolute weights.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000): add the feature with the
    largest KKT violation, solve on the active set, and drop any feature whose weight reaches zero.
    Inactive weights are exactly 0. The weights for a nearby penalty make a good ``warm_start``.
    """
    is_varying, scale, correlation, label_cov = _standardize_moments(moments)
    penalty = alpha / scale
    beta = (
        np.zeros(len(scale)) if warm_start is None else warm_start[is_varying] * scale
    )

    for _ in range(_LASSO_STEPS_PER_FEATURE * (len(beta) + 1)):
        neg_gradient = label_cov - correlation @ beta
        tolerance = _LASSO_TOLERANCE * (moments.deviation[-1] + np.abs(beta).sum())
        signs = np.sign(beta)
        if np.all(np.abs(neg_gradient - penalty * signs)[beta != 0] <= tolerance):
            violation = np.where(beta == 0, np.abs(neg_gradient) - penalty, 0.0)
            if violation.max(initial=0.0) <= tolerance:
                weights = np.zeros(len(is_varying))
                weights[is_varying] = beta / scale
                return weights
            signs[violation.argmax()] = np.sign(neg_gradient[violation.argmax()])

        active = np.flatnonzero(signs)
        gram = correlation[np.ix_(active, active)] + RANK_TOLERANCE * np.eye(
            len(active)
        )
        step = np.linalg.solve(gram, (neg_gradient - penalty * signs)[active])
        is_shrinking = beta[active] * step < 0
        zero_crossings = np.divide(
            -beta[active], step, out=np.full(len(step), np.inf), where=is_shrinking
        )
        step_size = min(zero_crossings.min(), 1.0)
        beta[active] = np.where(
            zero_crossings <= step_size, 0.0, beta[active] + step_size * step
        )
    raise ArithmeticError(f"The lasso with alpha {alpha} did not converge")


def _standardize_moments(
    moments: Moments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the non-constant features and statistics for those features.

    The statistics are standard deviations, correlations and standardised label covariances.
    """
    is_varying = moments.deviation[:-1] > 0
    scale = moments.deviation[:-1][is_varying]
    correlation = moments.covariance[:-1, :-1][
        np.ix_(is_varying, is_varying)
    ] / np.outer(scale, scale)
    return (
        is_varying,
        scale,
        correlation,
        moments.covariance[:-1, -1][is_varying] / scale,
    )
