"""Candidate regressors for model selection, each with fixed hyperparameters."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from operator import or_
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode_outer

from regiocast.functions.sql import quote_all
from regiocast.models.binning import Binned, binned
from regiocast.models.boosting import EnsembleModel, boost
from regiocast.models.examples import LabelledDataset
from regiocast.models.forests import grow_forest, try_forest
from regiocast.models.knn import KNNModel
from regiocast.models.linear import PREDICTION, LinearModel, solve_lasso, solve_ridge
from regiocast.models.mllib import MLlibModel, build_training_vectors
from regiocast.models.moments import Moments
from regiocast.models.scoring import is_mse_sufficient
from regiocast.models.sparse import (
    SparseLinearModel,
    fit_condensed_ridges,
    fit_ridges_single_task,
    prediction_array,
    scanned_ridges,
)
from regiocast.models.trees import DEEPEST_MLLIB_TREE, TreeTable
from regiocast.models.trials import (
    HELD_OUT_FOLD,
    FoldScore,
    FitKey,
    MetricScores,
    Trial,
)
from regiocast.runtime import run_concurrently, create_scratch_folder
from regiocast.sources.files import Location

SEED = 42

# Forest depth is tuned on a small pilot forest, starting at _PILOT_DEPTH and growing by
# _PILOT_STEP. The smallest depth with held-out MSE within _DEPTH_TOLERANCE (relative) of the
# minimum is selected.
_PILOT_TREES = 8
_PILOT_DEPTH, _PILOT_STEP = 10, 4
_DEPTH_TOLERANCE = 0.02
# The error converges long before the weights do, so validation fits use a looser tolerance.
_VALIDATED_TOLERANCE = 1e-9
_FINAL_TOLERANCE = 1e-13

logger = logging.getLogger(__name__)


class Candidate(ABC):
    """Base class for model configurations. Subclass it to add a model family to a search."""

    family: ClassVar[str]
    # False if the family can be fitted from the dataset's moments alone.
    reads_rows: ClassVar[bool] = True
    # True if the family also uses the one-hot indicators of text columns.
    takes_indicators: ClassVar[bool] = False
    # True if validating all folds together is cheaper than validating each separately.
    shares_folds: ClassVar[bool] = False

    @abstractmethod
    def fit(self, dataset: LabelledDataset) -> Transformer:
        """Fit a model that adds ``prediction`` to a DataFrame containing the features."""

    @property
    def parameters(self) -> dict[str, object]:
        """The hyperparameters, for logs and reports."""
        return asdict(self)

    @property
    def identity(self) -> str:
        """A key that is stable across runs and shared only by equivalent candidates."""
        return json.dumps(
            [type(self).__qualname__, self.family, self.parameters], sort_keys=True
        )

    @property
    def strength(self) -> float:
        """The main hyperparameter, which distinguishes members of a family in score tables."""
        return 0.0

    @property
    def summary(self) -> tuple[str, float, int]:
        """The family, strength and tree count that identify this candidate in score tables."""
        return self.family, self.strength, self.parameters.get("trees", 0)

    @property
    def batch(self) -> Hashable:
        """The batch key. Candidates with equal keys are validated in one :meth:`validate` call."""
        return self

    @property
    def kin(self) -> Hashable:
        """The grouping key for batches that share work or may produce identical models.

        Batches with equal keys are first passed to :meth:`validate` together. It may skip entire
        candidates that cannot reuse the shared work; those are then validated batch by batch.
        """
        return self.batch

    @classmethod
    def validate(cls, trial: Trial) -> dict[FitKey, MetricScores]:
        """Fit and score each (candidate, fold) pair. Subclasses override this to share work."""
        models = {key: key[0].fit(trial.examples.without(key[1])) for key in trial.fits}
        return trial.measure_models(models)


class LinearCandidate(Candidate):
    """A linear model fitted from the dataset's moments, without running a Spark job."""

    reads_rows: ClassVar[bool] = False
    shares_folds: ClassVar[bool] = True

    @abstractmethod
    def weights(self, moments: Moments, warm_start: np.ndarray | None) -> np.ndarray:
        """Solve for the feature weights. ``warm_start`` may hold a similar candidate's weights."""

    @property
    def batch(self) -> Hashable:
        return LinearCandidate

    def fit(self, dataset: LabelledDataset) -> LinearModel:
        weights = self.weights(dataset.moments, None)
        return LinearModel.through_mean(dataset.features, weights, dataset.moments)

    @classmethod
    def validate(cls, trial: Trial) -> dict[FitKey, MetricScores]:
        """Fit the regularization path from strongest to weakest penalty, using warm starts.

        Squared errors are also derived from the moments. Other metrics take one scan for all fits.
        """
        models, errors = {}, {}
        for fold in trial.folds:
            train = trial.examples.without(fold)
            held_out = trial.examples.within(fold)
            warm_starts = {}
            for candidate in sorted(trial.candidates, key=lambda c: -c.strength):
                weights = candidate.weights(
                    train.moments, warm_starts.get(candidate.family)
                )
                model = LinearModel.through_mean(train.features, weights, train.moments)
                warm_starts[candidate.family], models[candidate, fold] = weights, model
                errors[candidate, fold] = FoldScore(
                    train.mse(model), held_out.mse(model)
                )
        if is_mse_sufficient(trial.rules):
            return trial.from_squares(errors)
        predictions_df = _predict_linear_models(trial, models)
        return trial.measure(predictions_df, range(len(trial.candidates)), costly=False)


@dataclass(frozen=True)
class LeastSquares(LinearCandidate):
    """Ordinary least squares. Normalising the features does not affect the fit."""

    normalize: bool = False
    family: ClassVar[str] = "linear"

    @property
    def strength(self) -> float:
        return float(self.normalize)

    def weights(self, moments: Moments, warm_start: np.ndarray | None) -> np.ndarray:
        return solve_ridge(moments, 0.0)


@dataclass(frozen=True)
class Ridge(LinearCandidate):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    alpha: float
    family: ClassVar[str] = "ridge"

    @property
    def strength(self) -> float:
        return float(self.alpha)

    def weights(self, moments: Moments, warm_start: np.ndarray | None) -> np.ndarray:
        return solve_ridge(moments, self.alpha)


@dataclass(frozen=True)
class Lasso(LinearCandidate):
    """Minimises half the mean squared error plus ``alpha`` times the sum of absolute weights."""

    alpha: float
    family: ClassVar[str] = "lasso"

    @property
    def strength(self) -> float:
        return float(self.alpha)

    def weights(self, moments: Moments, warm_start: np.ndarray | None) -> np.ndarray:
        return solve_lasso(moments, self.alpha, warm_start)

    def objective(self, model: LinearModel, dataset: LabelledDataset) -> float:
        """Evaluate the lasso objective for ``model`` on ``dataset``."""
        return dataset.mse(model) / 2 + self.alpha * sum(
            map(abs, model.weights.values())
        )


@dataclass(frozen=True)
class SparseRidge(Candidate):
    """:class:`Ridge` on numeric features plus one-hot indicators of any cardinality."""

    alpha: float
    family: ClassVar[str] = "ridge"
    takes_indicators: ClassVar[bool] = True
    shares_folds: ClassVar[bool] = True

    @property
    def strength(self) -> float:
        return float(self.alpha)

    @property
    def batch(self) -> Hashable:
        return SparseRidge

    def fit(self, dataset: LabelledDataset) -> SparseLinearModel:
        [model] = (
            fit_ridges_single_task(dataset, [self.alpha])
            or next(fit_condensed_ridges(dataset, [self.alpha]) or iter(()), None)
            or scanned_ridges(dataset, [self.alpha], _FINAL_TOLERANCE)
        )
        return model

    @classmethod
    def validate(cls, trial: Trial) -> dict[FitKey, MetricScores]:
        """Fit and score all alphas together, using the cheapest solver the categories allow."""
        dataset = trial.examples
        alphas = [ridge.alpha for ridge in trial.candidates]

        def score_fold(
            fold: int, models: Sequence[SparseLinearModel]
        ) -> dict[FitKey, MetricScores]:
            exploded = posexplode_outer(prediction_array(models)).alias("k", PREDICTION)
            predictions_df = trial.rows.select(
                *quote_all(trial.carried), exploded, lit(fold).alias(HELD_OUT_FOLD)
            )
            return replace(trial, folds=[fold]).measure(
                predictions_df, range(len(models))
            )

        def validate_single_task(fold: int) -> dict[FitKey, MetricScores]:
            models = fit_ridges_single_task(dataset.without(fold), alphas)
            return score_fold(fold, models) if models else {}

        def validate_iteratively(fold: int) -> dict[FitKey, MetricScores]:
            fold_scores = {}
            models = scanned_ridges(dataset.without(fold), alphas, _VALIDATED_TOLERANCE)
            for ridge, model in zip(trial.candidates, models):
                subtrial = replace(trial, candidates=[ridge], folds=[fold])
                fold_scores |= subtrial.measure_models({(ridge, fold): model})
            return fold_scores

        scores = _evaluate_concurrently(trial, validate_single_task, trial.folds)
        if pending_folds := [
            fold for fold in trial.folds if (trial.candidates[0], fold) not in scores
        ]:
            if (
                fold_models := fit_condensed_ridges(
                    dataset.training, alphas, pending_folds
                )
            ) is None:
                return scores | _evaluate_concurrently(
                    trial, validate_iteratively, pending_folds
                )
            return reduce(or_, map(score_fold, pending_folds, fold_models), scores)
        return scores


@dataclass(frozen=True)
class KNeighbours(Candidate):
    """Predicts the mean label of the ``k`` nearest neighbours; approximate if ``recall`` < 1."""

    k: int
    recall: float = 1.0
    family: ClassVar[str] = "knn"
    shares_folds: ClassVar[bool] = True

    @property
    def strength(self) -> float:
        return float(self.k)

    @property
    def batch(self) -> Hashable:
        return KNeighbours, self.recall

    def fit(self, dataset: LabelledDataset) -> KNNModel:
        return KNNModel.remember(dataset, self.k, self.recall)

    @classmethod
    def validate(cls, trial: Trial) -> dict[FitKey, MetricScores]:
        """Search one index once with the largest k, reusing the result for every fold and k."""
        k_values = [candidate.k for candidate in trial.candidates]
        model = replace(trial.candidates[0], k=max(k_values)).fit(
            trial.examples.training
        )
        predictions_df = model.predict_for_each(
            trial.rows, k_values, trial.carried, trial.folds
        )
        return trial.measure(predictions_df, k_values)


@dataclass(frozen=True)
class BoostedTrees(Candidate):
    """Gradient-boosted trees with squared error loss.

    Attributes:
        min_gain: the minimum reduction in the sum of squared errors required to split. Nodes are
            evaluated by gain per row, so this is divided by the number of training rows.
        rate: the learning rate, applied to every tree after the first.
    """

    trees: int = 100
    min_gain: float = 0.0
    depth: int = 6
    rate: float = 0.3
    family: ClassVar[str] = "boosted"

    @property
    def strength(self) -> float:
        return float(self.min_gain)

    @property
    def batch(self) -> Hashable:
        return replace(self, trees=0)

    @property
    def kin(self) -> Hashable:
        return replace(self, trees=0, min_gain=0.0)

    def fit(self, dataset: LabelledDataset) -> EnsembleModel:
        return boost(dataset, **self.parameters)

    @classmethod
    def validate(cls, trial: Trial) -> dict[FitKey, MetricScores]:
        """Fit only the largest ensemble with the lowest ``min_gain`` and score its prefixes.

        A higher ``min_gain`` has no effect until a split falls below it, so such a candidate is
        also scored if all splits in its trees meet its threshold. This is likelier with more rows.
        """
        [fold], dataset = trial.folds, trial.examples
        base_candidate = min(trial.candidates, key=lambda c: (c.min_gain, -c.trees))
        model = base_candidate.fit(dataset.without(fold))
        count_reusable_trees = model.fitted.trees_gaining
        covered = [
            c for c in trial.candidates if c.trees <= count_reusable_trees(c.min_gain)
        ]
        return _evaluate_tree_prefixes(replace(trial, candidates=covered), model)


@dataclass(frozen=True)
class RandomForest(Candidate):
    """A random forest that samples ``max_features`` features at each split.

    If ``depth`` is not set, each fit selects one with :meth:`useful_depth`.
    """

    trees: int = 30
    max_features: int = 8
    bootstrap: bool = True
    depth: int | None = None
    family: ClassVar[str] = "forest"

    @property
    def strength(self) -> float:
        return float(self.max_features)

    @property
    def batch(self) -> Hashable:
        return replace(self, trees=0)

    @property
    def kin(self) -> Hashable:
        return RandomForest

    def fit(self, dataset: LabelledDataset) -> TreeTable:
        with binned(dataset) as binned_data:
            return self._grow(
                binned_data, create_scratch_folder(dataset.spark, "forest")
            )

    def useful_depth(self, dataset: LabelledDataset) -> int:
        """Return the depth at which a small pilot forest's error plateaus on a 20% holdout.

        Trees grown to a given depth also give the error at every smaller depth. They are regrown
        deeper only while their last levels still help, which avoids growing oversized trees.
        """
        resplit = dataset.redrawn(5)
        if len(resplit.folds) < 2:
            return DEEPEST_MLLIB_TREE
        train = resplit.without(resplit.folds[0])
        held_out = resplit.within(resplit.folds[0])
        pilot = replace(
            self, trees=min(self.trees, _PILOT_TREES), depth=DEEPEST_MLLIB_TREE
        )
        with binned(train) as binned_data:
            errors, evaluate_depths = {}, try_forest(
                binned_data, held_out, **pilot.parameters, seed=SEED
            )
            for max_depth in range(_PILOT_DEPTH, DEEPEST_MLLIB_TREE + 1, _PILOT_STEP):
                errors |= evaluate_depths(range(len(errors) + 1, max_depth + 1))
                threshold = min(errors.values()) * (1 + _DEPTH_TOLERANCE)
                depth = min(
                    depth for depth, error in errors.items() if error <= threshold
                )
                logger.info("Depth %d suffices in trees of depth %d", depth, max_depth)
                if depth < max_depth - 1:
                    break
        return depth

    @classmethod
    def validate(cls, trial: Trial) -> dict[FitKey, MetricScores]:
        """Bin the rows once, then fit only each batch's largest forest and score its prefixes."""

        def evaluate_batch(batch_key: Hashable) -> dict[FitKey, MetricScores]:
            candidates = [c for c in trial.candidates if c.batch == batch_key]
            with create_scratch_folder(trial.examples.spark, "forest") as folder:
                forest = max(candidates, key=lambda c: c.trees)._grow(
                    binned_data, folder
                )
                return _evaluate_tree_prefixes(
                    replace(trial, candidates=candidates), forest
                )

        [fold], batch_keys = trial.folds, dict.fromkeys(
            c.batch for c in trial.candidates
        )
        with binned(trial.examples.without(fold)) as binned_data:
            return _evaluate_concurrently(trial, evaluate_batch, batch_keys)

    def _grow(self, binned_data: Binned, folder: Location) -> TreeTable:
        params = self.parameters | {
            "depth": self.depth or self.useful_depth(binned_data.examples)
        }
        return grow_forest(binned_data, folder, **params, seed=SEED)


@dataclass(frozen=True)
class MLlibRegressor(Candidate):
    """Wraps any MLlib regressor or pipeline that reads ``features`` and ``label``."""

    estimator: Estimator
    family: str = "mllib"

    @property
    def parameters(self) -> dict[str, object]:
        return _get_stage_params(self.estimator)

    def fit(self, dataset: LabelledDataset) -> MLlibModel:
        estimator = self.estimator.copy()
        return MLlibModel.train(
            estimator, build_training_vectors(dataset), dataset.features
        )


def reads_rows(grid: Sequence[Candidate]) -> bool:
    """Return whether any candidate needs to scan the rows rather than use only their moments."""
    return any(candidate.reads_rows for candidate in grid)


def _evaluate_concurrently(
    trial: Trial,
    evaluate: Callable[[Hashable], dict[FitKey, MetricScores]],
    keys: Iterable[Hashable],
) -> dict[FitKey, MetricScores]:
    actions = [partial(evaluate, key) for key in keys]
    return reduce(or_, run_concurrently(trial.examples.spark, actions), {})


def _evaluate_tree_prefixes(
    trial: Trial, model: TreeTable | EnsembleModel
) -> dict[FitKey, MetricScores]:
    [fold], tree_counts = trial.folds, [
        candidate.trees for candidate in trial.candidates
    ]
    predictions_df = model.predict_for_each(trial.rows, tree_counts, trial.carried)
    return trial.measure(
        predictions_df.withColumn(HELD_OUT_FOLD, lit(fold)), tree_counts
    )


def _predict_linear_models(
    trial: Trial, models: dict[FitKey, LinearModel]
) -> DataFrame:
    """Predict every row with every model in NumPy; that many SQL expressions would not compile."""
    passthrough_cols = trial.carried
    features = list(trial.examples.features)
    model_params = [
        (
            trial.candidates.index(candidate),
            fold,
            model.intercept,
            list(model.weights.values()),
        )
        for (candidate, fold), model in models.items()
    ]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([batch[name].to_numpy() for name in features])
            for k, fold, intercept, weights in model_params:
                id_columns = {
                    "k": np.full(len(matrix), k),
                    HELD_OUT_FOLD: np.full(len(matrix), fold),
                }
                columns = {name: batch[name] for name in passthrough_cols} | id_columns
                yield pa.record_batch(
                    columns | {PREDICTION: intercept + matrix @ weights}
                )

    input_df = trial.rows.select(*quote_all([*passthrough_cols, *features]))
    passthrough_ddl = (
        input_df.select(*quote_all(passthrough_cols)).schema.toNullable().toDDL()
    )
    return input_df.mapInArrow(
        predict, f"{passthrough_ddl}, k long, {HELD_OUT_FOLD} long, {PREDICTION} double"
    )


def _get_stage_params(stage: Params) -> dict[str, object]:
    if isinstance(stage, Pipeline):
        return {"stages": list(map(_get_stage_params, stage.getStages()))}
    params = {
        param.name: str(value) for param, value in stage.extractParamMap().items()
    }
    return {"class": type(stage).__name__, **params}
