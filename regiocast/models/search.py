"""Cross-validation and grid search for model selection."""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from operator import attrgetter
from statistics import fmean

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from regiocast.models.candidates import Candidate
from regiocast.models.components import PCAProjection
from regiocast.models.examples import LabelledDataset
from regiocast.models.ledger import FitCache
from regiocast.models.scoring import MSE, loss, validate_metrics
from regiocast.models.trials import FitKey, MetricScores, Trial
from regiocast.runtime import run_concurrently, create_small_dataframe

CANDIDATE_SCHEMA = "family string, param double, trees int"

_SCORES_SCHEMA = (
    f"{CANDIDATE_SCHEMA}, cv_rmse double, is_best boolean, test_rmse double"
)
_FOLD_SCORES_SCHEMA = (
    "family string, parameters string, fold int, fitted_mse double, held_out_mse double, "
    "scoring string, fitted_score double, held_out_score double"
)

logger = logging.getLogger(__name__)


class IncompleteSearchError(RuntimeError):
    """Raised when a search restricted to some folds still lacks fits. A later run can resume it."""


@dataclass(frozen=True)
class CandidateScore:
    """A candidate's metric scores for each held-out fold."""

    candidate: Candidate
    folds: dict[int, MetricScores]

    def cv_score(self, metric: str) -> float | None:
        """Return the unweighted mean of the held-out scores, skipping folds without a score."""
        scores = [
            metric_scores[metric].held_out for metric_scores in self.folds.values()
        ]
        valid_scores = [score for score in scores if score is not None]
        return fmean(valid_scores) if valid_scores else None

    @property
    def cv_mse(self) -> float:
        return self.cv_score(MSE)

    @property
    def cv_rmse(self) -> float:
        """The square root of the mean held-out MSE, which differs from the mean per-fold RMSE."""
        return math.sqrt(self.cv_mse)

    @property
    def train_rmse(self) -> float:
        return math.sqrt(
            fmean(metric_scores[MSE].fitted for metric_scores in self.folds.values())
        )


@dataclass(frozen=True)
class SearchResult:
    """Grid search scores, with the best candidate refitted on the full training set and tested.

    Attributes:
        scoring: the metric used to select the best candidate.
        test_scores: the model's test scores by metric; empty if there are no test rows.
    """

    examples: LabelledDataset
    scores: list[CandidateScore]
    scoring: str
    best: CandidateScore
    model: Transformer
    test_scores: dict[str, float | None]

    @property
    def test_rmse(self) -> float | None:
        return math.sqrt(self.test_scores[MSE]) if self.test_scores else None

    def as_table(self) -> DataFrame:
        """Return one row per candidate with its CV RMSE; only the best has a test RMSE."""
        rows = [
            (
                *score.candidate.summary,
                score.cv_rmse,
                score is self.best,
                self.test_rmse if score is self.best else None,
            )
            for score in self.scores
        ]
        return create_small_dataframe(self.examples.spark, rows, _SCORES_SCHEMA)

    def fold_table(self) -> DataFrame:
        """Return one row per candidate and fold, with the training and held-out MSE and score."""
        rows = [
            (score.candidate.family, json.dumps(score.candidate.parameters), fold)
            + (*metric_scores[MSE], self.scoring, *metric_scores[self.scoring])
            for score in self.scores
            for fold, metric_scores in score.folds.items()
        ]
        return create_small_dataframe(
            self.examples.spark, rows, _FOLD_SCORES_SCHEMA
        ).coalesce(1)


@dataclass(frozen=True)
class FoldFit:
    """A model fitted with one fold held out.

    Attributes:
        rotation: the PCA projection that produces the model's features, if any; fitted with the
            same fold held out.
        examples: the full dataset, with the model's features.
    """

    fold: int
    rotation: PCAProjection | None
    examples: LabelledDataset
    model: Transformer
    train_rmse: float


def cross_validate(
    dataset: LabelledDataset,
    grid: Sequence[Candidate],
    metrics: Sequence[str] = (MSE,),
    ledger: FitCache | None = None,
    only_folds: Collection[int] | None = None,
) -> list[CandidateScore]:
    """Score every candidate on the same folds. Fits run concurrently; test rows are not used.

    Fits cached in ``ledger`` are reused, and each new fit is cached as soon as it finishes.
    With ``only_folds``, new fits run only for those folds, and :class:`IncompleteSearchError`
    is raised if any others are still missing afterwards.
    """
    _require_folds(dataset)
    validate_metrics(metrics)
    if dataset.indicators and not all(candidate.takes_indicators for candidate in grid):
        raise ValueError(
            "These examples have indicators, which some candidates would ignore"
        )
    grid = list(dict.fromkeys(grid))
    cached = ledger.finished(grid, metrics) if ledger else {}
    scores = {fit: entry.marks for fit, entry in cached.items()}
    missing = [fit for fit in product(grid, dataset.folds) if fit not in scores]
    pending = [fit for fit in missing if only_folds is None or fit[1] in only_folds]
    logger.info("Reusing %d fits and making %d", len(scores), len(pending))

    def run_trial(trial: Trial) -> dict[FitKey, MetricScores]:
        results = trial.candidates[0].validate(trial)
        if ledger:
            ledger.record(results)
        return results

    for batch_key in map(attrgetter, ("kin", "batch")):
        groups = _batch_fits((fit for fit in pending if fit not in scores), batch_key)
        trials = [
            Trial(candidates, dataset, folds, metrics) for candidates, folds in groups
        ]
        for results in run_concurrently(
            dataset.spark, [partial(run_trial, trial) for trial in trials]
        ):
            scores |= results
    if len(pending) < len(missing):
        raise IncompleteSearchError(
            f"The search still lacks {len(missing) - len(pending)} fits"
        )
    return [
        CandidateScore(
            candidate, {fold: scores[candidate, fold] for fold in dataset.folds}
        )
        for candidate in grid
    ]


def search(
    dataset: LabelledDataset,
    grid: Sequence[Candidate],
    metrics: Sequence[str] = (MSE,),
    ledger: FitCache | None = None,
    only_folds: Collection[int] | None = None,
) -> SearchResult:
    """Cross-validate the grid, then refit and test the best candidate by the first metric.

    Ties go to the earliest candidate. See :func:`cross_validate` for the arguments.
    """
    if not grid:
        raise ValueError("A search needs at least one candidate")
    scores = cross_validate(dataset, grid, metrics, ledger, only_folds)
    scoring = metrics[0]
    best = min(scores, key=lambda score: loss(scoring, score.cv_score(scoring)))
    model = best.candidate.fit(dataset.training)
    test_scores = dataset.test.scores(model, [scoring])
    return SearchResult(dataset, scores, scoring, best, model, test_scores)


def fit_per_fold(
    dataset: LabelledDataset, candidate: Candidate, *, rotate: bool = False
) -> list[FoldFit]:
    """Fit and return one model per held-out fold.

    With ``rotate``, each fit standardises its training rows and uses their principal components.
    """
    _require_folds(dataset)

    def fit_fold(fold: int) -> FoldFit:
        projection, prepared = None, dataset
        if rotate:
            projection = (
                dataset.without(fold)
                .principal_components(standardize=True)
                .without_flat()
            )
            prepared = dataset.rotated(projection)
        train_set = prepared.without(fold)
        model = candidate.fit(train_set)
        return FoldFit(fold, projection, prepared, model, train_set.rmse(model))

    return run_concurrently(
        dataset.spark, [partial(fit_fold, fold) for fold in dataset.folds]
    )


def select_most_conservative_fit(fits: Sequence[FoldFit]) -> FoldFit:
    """Return the fit with the highest training RMSE; ties go to the lowest fold."""
    return max(fits, key=lambda fit: (fit.train_rmse, -fit.fold))


def _batch_fits(
    fits: Iterable[FitKey], batch_key: Callable[[Candidate], Hashable]
) -> list[tuple[Sequence[Candidate], list[int]]]:
    """Group fits into (candidates, folds) batches that share computation, adding no extra fits."""
    batches = defaultdict(list)
    groups = defaultdict(list)
    for candidate, fold in fits:
        batches[batch_key(candidate), fold].append(candidate)
    for (_, fold), batch in batches.items():
        groups[tuple(batch), None if batch[0].shares_folds else fold].append(fold)
    return [(batch, folds) for (batch, _), folds in groups.items()]


def _require_folds(dataset: LabelledDataset) -> None:
    if len(dataset.folds) < 2:
        raise ValueError("Cross-validation needs training rows in at least two folds")
