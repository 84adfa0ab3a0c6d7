"""Batches of cross-validation fits and their scores."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from regiocast.functions.sql import quote
from regiocast.models.examples import FOLD_COL, LabelledDataset
from regiocast.models.linear import PREDICTION
from regiocast.models.scoring import MEDIAN_AE, MSE, compute_error_metrics
from regiocast.runtime import materialize

HELD_OUT_FOLD = "_left_out"


class FoldScore(NamedTuple):
    """One fit's score for one metric, on its training rows and on its held-out fold."""

    fitted: float | None
    held_out: float | None


# A fit is keyed by (candidate, held-out fold); its scores are keyed by metric name.
FitKey = tuple[Hashable, int]
MetricScores = dict[str, FoldScore]


@dataclass(frozen=True)
class Trial:
    """A batch of fits, one per candidate and held-out fold, scored by the metrics in ``rules``."""

    candidates: Sequence[Hashable]
    examples: LabelledDataset
    folds: Sequence[int]
    rules: Sequence[str] = (MSE,)

    @property
    def fits(self) -> list[FitKey]:
        return list(product(self.candidates, self.folds))

    @property
    def rows(self) -> DataFrame:
        """The rows each fit is scored on: the training rows of all folds, with ``FOLD_COL``."""
        return self.examples.training.parted_rows

    @property
    def carried(self) -> list[str]:
        """The input columns that :meth:`measure` needs in addition to the prediction."""
        return [FOLD_COL, self.examples.label]

    def measure(
        self,
        predictions_df: DataFrame,
        candidate_ids: Sequence[int],
        *,
        costly: bool = True,
    ) -> dict[FitKey, MetricScores]:
        """Score all fits from one DataFrame with a ``prediction`` per row and fit.

        ``HELD_OUT_FOLD`` holds the fit's fold, and ``k`` its entry in ``candidate_ids``. Candidates
        with identical predictions may share an ID. A median takes several passes, so in that case
        the errors are materialized if the predictions are ``costly`` to recompute.
        """
        candidate_index = array_position(lit(list(candidate_ids)), col("k")) - 1
        fold_index = array_position(lit(list(self.folds)), col(HELD_OUT_FOLD)) - 1
        is_held_out = (col(FOLD_COL) == col(HELD_OUT_FOLD)).cast("int")
        errors_df = predictions_df.select(
            (2 * (candidate_index * len(self.folds) + fold_index) + is_held_out)
            .cast("int")
            .alias("group"),
            (col(PREDICTION) - col(quote(self.examples.label))).alias("error"),
        )
        if costly and MEDIAN_AE in self.rules:
            errors_df = materialize(errors_df)
        scores = compute_error_metrics(errors_df, self.rules)
        fold_indices = range(len(self.folds))
        fit_indices = [
            candidate_ids.index(candidate_id) * len(fold_indices) + i
            for candidate_id, i in product(candidate_ids, fold_indices)
        ]
        return {
            fit: self._marks(fit[1], scores[2 * i], scores[2 * i + 1])
            for i, fit in zip(fit_indices, self.fits)
        }

    def measure_models(
        self, models: Mapping[FitKey, Transformer]
    ) -> dict[FitKey, MetricScores]:
        """Score a separate model for each fit."""

        def predict(candidate: Hashable, fold: int) -> DataFrame:
            scored_df = models[candidate, fold].transform(self.rows)
            candidate_id = lit(self.candidates.index(candidate))
            return scored_df.withColumns({"k": candidate_id, HELD_OUT_FOLD: lit(fold)})

        predictions_df = reduce(
            DataFrame.unionByName, (predict(*fit) for fit in self.fits)
        )
        return self.measure(predictions_df, range(len(self.candidates)))

    def from_squares(
        self, mse_by_fit: Mapping[FitKey, FoldScore]
    ) -> dict[FitKey, MetricScores]:
        """Score the fits from their mean squared errors, for metrics derivable from the MSE."""
        return {
            fit: self._marks(
                fit[1], {MSE: mse_by_fit[fit].fitted}, {MSE: mse_by_fit[fit].held_out}
            )
            for fit in self.fits
        }

    def _marks(
        self,
        fold: int,
        train_errors: dict[str, float],
        held_out_errors: dict[str, float],
    ) -> MetricScores:
        train_scores = self.examples.without(fold).with_explained(train_errors)
        held_out_scores = self.examples.within(fold).with_explained(held_out_errors)
        return {
            metric: FoldScore(train_scores[metric], held_out_scores[metric])
            for metric in train_scores
        }
