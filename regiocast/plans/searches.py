"""Model searches that span several runs and share cached fits through the store."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regiocast.models.candidates import Candidate
from regiocast.models.grids import RIDGE_GRID, SHORT_GRID
from regiocast.models.ledger import FitCache
from regiocast.models.scoring import MSE, METRICS
from regiocast.models.search import CANDIDATE_SCHEMA, IncompleteSearchError
from regiocast.plans.forecasting import run
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    FeatureRecipe,
    history_for,
    prepare_training_panels,
)
from regiocast.plans.training import TrainingConfig, train
from regiocast.runtime import run_concurrently, create_small_dataframe
from regiocast.sources.store import RunStore, get_or_create_store


def resume_model_search(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    grid: Sequence[Candidate] = SHORT_GRID,
    first_folds: Collection[int] = (0, 1),
) -> DataFrame:
    """Interrupt a model search, resume it in a later run, and report which run produced each fit.

    Three runs share only the store. The first completes a search for another label, whose fits
    must not be reused. The second stops after ``first_folds``. The third computes the missing
    fits, and only then saves the best model.
    """
    store = get_or_create_store(spark, store)
    if not store.saving:
        raise ValueError("A search can only be resumed from a store with saving on")
    notes = [f"{store.note}_{step}" for step in ("other", "started", "resumed")]
    run(
        store,
        data_dir,
        process="train",
        note=notes[0],
        goal=TrainingConfig("clienten"),
        grid=RIDGE_GRID,
    )
    run_kwargs = {"process": "train", "source": "saved", "grid": grid}
    with suppress(IncompleteSearchError):
        run(store, note=notes[1], only_folds=first_folds, **run_kwargs)
    result = run(store, note=notes[2], **run_kwargs).search

    run_numbers = {note: number for number, note in enumerate(notes, start=1)}
    rows = [
        (
            *candidate.summary,
            fold,
            run_numbers.get(fit.note),
            result.examples.within(fold).count,
            fit.marks[MSE].held_out,
            candidate == result.best.candidate,
        )
        for (candidate, fold), fit in FitCache.of(store, result.examples)
        .finished(grid)
        .items()
    ]
    schema = (
        "fold int, run_no int, n_held_out bigint, held_out_mse double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, f"{CANDIDATE_SCHEMA}, {schema}")


def train_any_label(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    label: str = "nettoarbeidsparticipatie",
    rules: Sequence[str] = METRICS,
    grid: Sequence[Candidate] = SHORT_GRID,
    recipe: FeatureRecipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Train with any panel measure as the label, and save the best model per metric in ``rules``.

    The first search evaluates its fits on every metric, so the remaining searches only refit
    their best candidate. Those searches run concurrently.
    """
    store = get_or_create_store(spark, store)
    configs = [
        TrainingConfig(label, scoring=metric, also_scored=tuple(rules))
        for metric in rules
    ]
    history = history_for(spark, data_dir, recipe, label)
    [prepared] = prepare_training_panels(history.table, [recipe], label=label)

    def run_search(config: TrainingConfig) -> list[tuple]:
        metric_store = store.with_note(f"{store.note}_{config.scoring}")
        result = train(metric_store, history, prepared, grid, config).search
        return [
            (
                config.scoring,
                *score.candidate.summary,
                result.examples.training.count,
                result.examples.test.count,
                score.cv_score(config.scoring),
                score is result.best,
                (
                    result.test_scores.get(config.scoring)
                    if score is result.best
                    else None
                ),
            )
            for score in result.scores
        ]

    rows = []
    for batch in (configs[:1], configs[1:]):
        for metric_rows in run_concurrently(
            spark, [partial(run_search, config) for config in batch]
        ):
            rows += metric_rows
    schema = "n_train bigint, n_test bigint, cv_score double, is_best boolean, test_score double"
    return create_small_dataframe(
        spark, rows, f"scoring string, {CANDIDATE_SCHEMA}, {schema}"
    )
