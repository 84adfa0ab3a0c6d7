"""Principal component analysis (PCA) computed from feature moments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from regiocast.features.stage import Stage
from regiocast.functions.numbers import weighted_sum
from regiocast.models.linear import RANK_TOLERANCE
from regiocast.models.moments import Moments
from regiocast.operators.columns import require_columns


@dataclass(eq=False)
class PCAProjection(Stage, Transformer):
    """Replaces the features with centred principal components, in descending order of variance.

    Attributes:
        loadings: the feature weights of each component, starting with ``component_1``.
        variances: the sample variance of each component on the training data.
    """

    features: Sequence[str]
    centre: list[float]
    loadings: list[list[float]]
    variances: list[float]

    @classmethod
    def learn(
        cls, features: Sequence[str], moments: Moments, *, standardize: bool = False
    ) -> PCAProjection:
        """Fit all components, each signed so that its largest-magnitude entry is positive.

        With ``standardize``, features are first divided by their population standard deviations.
        """
        scale = np.where(standardize & (moments.deviation > 0), moments.deviation, 1.0)
        covariance = (
            moments.scatter / max(moments.count - 1, 1) / np.outer(scale, scale)
        )
        variances, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[::-1]
        largest_entries = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
        loadings = axes * np.sign(largest_entries)[:, None] / scale
        return cls(
            list(features),
            moments.mean.tolist(),
            loadings.tolist(),
            variances[::-1].clip(0).tolist(),
        )

    @property
    def components(self) -> list[str]:
        """The output column names."""
        return [f"component_{i + 1}" for i in range(len(self.loadings))]

    def without_flat(self) -> PCAProjection:
        """Drop components whose variance is only rounding error, always keeping the first."""
        rank = sum(
            variance > RANK_TOLERANCE * self.variances[0] for variance in self.variances
        )
        top_k = slice(max(rank, 1))
        return PCAProjection(
            self.features, self.centre, self.loadings[top_k], self.variances[top_k]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        component_cols = {
            name: weighted_sum(
                dict(zip(self.features, weights)), -np.dot(weights, self.centre)
            )
            for name, weights in zip(self.components, self.loadings)
        }
        return df.withColumns(component_cols).drop(*self.features)
