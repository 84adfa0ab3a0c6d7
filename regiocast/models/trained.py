"""A trained regressor bundled with the preprocessing needed to score new rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from regiocast.features.stage import Stage, apply_stages
from regiocast.models.candidates import Candidate
from regiocast.models.components import PCAProjection
from regiocast.models.scoring import R2
from regiocast.models.search import SearchResult
from regiocast.operators.columns import require_columns
from regiocast.sources.store import RunStore


@dataclass(eq=False)
class Preprocessor(Stage, Transformer):
    """Derives ``features`` from the ``inputs`` columns using fitted ``steps``, without refitting.

    ``recipe`` holds the settings used to fit the steps, if any.
    """

    inputs: Sequence[str]
    features: Sequence[str]
    steps: Sequence[Transformer]
    recipe: dict[str, object] | None = None

    def rotated(self, projection: PCAProjection) -> Preprocessor:
        """Return a copy of this preprocessor with a PCA projection appended."""
        return Preprocessor(
            self.inputs, projection.components, [*self.steps, projection], self.recipe
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs, "The table to score")
        return apply_stages(self.steps, df)


@dataclass(eq=False)
class TrainedModel(Stage, Transformer):
    """Applies the training preprocessing to raw rows and adds the ``prediction`` of ``label``."""

    family: str
    parameters: dict[str, object]
    preparation: Preprocessor
    regressor: Transformer
    label: str | None = None

    @classmethod
    def of(
        cls,
        candidate: Candidate,
        preprocessor: Preprocessor,
        regressor: Transformer,
        label: str | None = None,
    ) -> TrainedModel:
        return cls(
            candidate.family, candidate.parameters, preprocessor, regressor, label
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.regressor.transform(self.preparation.transform(df))


class BestModel(NamedTuple):
    """A search result, its best model, and the model's name in the store (None if not saved)."""

    search: SearchResult
    model: TrainedModel
    name: str | None


def save_best_model(
    store: RunStore,
    stage: str,
    result: SearchResult,
    preprocessor: Preprocessor,
    input_name: str,
) -> BestModel:
    """Save and log the refitted best model of a search, together with its preprocessor."""
    model = TrainedModel.of(
        result.best.candidate, preprocessor, result.model, result.examples.label
    )
    return BestModel(
        result,
        model,
        store.save_model(stage, model, build_log_entry(result, input_name)),
    )


def build_log_entry(result: SearchResult, input_name: str) -> dict[str, object]:
    """Build the model log entry for the best candidate of a search."""
    dataset = result.examples
    best_candidate = result.best.candidate
    return {
        "model": best_candidate.family,
        "parameters": json.dumps(best_candidate.parameters),
        "y_value": dataset.label,
        "number_of_features": dataset.width,
        "n_train": dataset.training.count,
        "n_test": dataset.test.count,
        "cv_rmse": result.best.cv_rmse,
        "test_rmse": result.test_rmse,
        "test_r2": result.test_scores.get(R2),
        "scoring": result.scoring,
        "cv_score": result.best.cv_score(result.scoring),
        "test_score": result.test_scores.get(result.scoring),
        "input_name": input_name,
    }
