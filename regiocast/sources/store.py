"""Storage for timestamped snapshots and models, and their audit logs.

A store is an append-only directory::

    snapshots/<stage><minute timestamp>_<note>/    gzip Parquet
    models/<stage><minute timestamp>_<note>/       a fitted stage or a trained model
    run_log/, model_log/                           one JSON row per saved result
    fits/                                          scores of completed hyperparameter search fits

Names sort chronologically, so the latest result of a stage is the last complete one by name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, is_dataclass, replace
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from regiocast.functions.periods import format_minute_timestamp
from regiocast.runtime import materialize, new_shared_path, session_settings
from regiocast.sources.files import Location

Loadable = TypeVar("Loadable", bound=MLReadable)

RUN_LOG_SCHEMA = (
    "snapshot_name string, timestamp_run timestamp_ntz, n_rows bigint, n_columns int, "
    "column_names array<string>, inputs array<struct<name:string, n_rows:bigint, n_columns:int>>, "
    "settings string, personal_note string"
)
MODEL_LOG_SCHEMA = (
    "output_name string, timestamp_run timestamp_ntz, input_name string, model string, "
    "parameters string, y_value string, number_of_features int, n_train bigint, n_test bigint, "
    "cv_rmse double, test_rmse double, test_r2 double, scoring string, cv_score double, "
    "test_score double, personal_note string"
)

# Path separators and glob metacharacters.
_UNSAFE_NAME_CHARS = set("/\\:*?[]{}")
# With one open writer per period, a task need not buffer and sort its rows before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def utc_now() -> datetime:
    """Return the current UTC time, so that timestamps sort consistently across zones and DST."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Snapshot:
    """A materialised stage result. Reading ``table`` does not recompute the stage."""

    name: str
    table: DataFrame
    n_rows: int

    @classmethod
    def unsaved(cls, stage: str, table: DataFrame) -> Snapshot:
        """Materialise a stage result for the current run without saving it to a store."""
        observed_df, get_row_count = _observe_row_count(table)
        return cls(f"{stage}unsaved", materialize(observed_df), get_row_count())


@dataclass(frozen=True)
class RunStore:
    """Storage for the results of a run, with ``note`` appended to each result's name.

    If ``saving`` is false, the store is read-only and stage results are checkpointed instead.
    """

    spark: SparkSession
    root: str
    note: str = "run"
    saving: bool = True
    clock: Callable[[], datetime] = utc_now

    def __post_init__(self) -> None:
        if _UNSAFE_NAME_CHARS & set(self.note):
            raise ValueError(f"The note {self.note!r} cannot be part of a file name")

    def with_note(self, note: str) -> RunStore:
        return replace(self, note=note)

    def folder(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    def save(
        self,
        stage: str,
        table: DataFrame,
        settings: object = None,
        inputs: Sequence[Snapshot] = (),
    ) -> Snapshot:
        """Write a snapshot and log it on completion. Existing snapshots are never overwritten."""
        if not self.saving:
            return Snapshot.unsaved(stage, table)
        timestamp = self.clock()
        target = self._unused("snapshots", stage, timestamp)
        observed_df, get_row_count = _observe_row_count(table)
        observed_df.write.parquet(target.path, compression="gzip")
        saved_df = self.spark.read.schema(table.schema).parquet(target.path)
        snapshot = Snapshot(target.name, saved_df, get_row_count())
        self._complete(snapshot, timestamp, settings, inputs)
        return snapshot

    def save_per_period(
        self,
        stage: str,
        table: DataFrame,
        period_col: str,
        get_run_time: Callable[[int], datetime],
    ) -> list[Snapshot]:
        """Save one snapshot per period, newest first, in a single pass over the table.

        ``get_run_time`` maps a period to the timestamp of its snapshot.
        """
        if not self.saving:
            raise ValueError("Snapshots per period need a store with saving on")
        staging_dir = self.folder("drafts").unique_child()
        writer = table.withColumn("draft_of", col(period_col)).write.partitionBy(
            "draft_of"
        )
        with session_settings(self.spark, _UNSORTED_WRITE_CONF):
            writer.parquet(staging_dir.path, compression="gzip")
        reader = self.spark.read.schema(table.schema)
        row_counts = dict(
            reader.parquet(staging_dir.path).groupBy(period_col).count().collect()
        )
        if None in row_counts:
            raise ValueError(f"Rows without {period_col} belong to no snapshot")
        targets = {
            period: self._unused("snapshots", stage, get_run_time(period))
            for period in row_counts
        }

        snapshots = []
        for period in sorted(row_counts, reverse=True):
            target = targets[period]
            (staging_dir / f"draft_of={period}").publish_as(target)
            snapshots.append(
                Snapshot(target.name, reader.parquet(target.path), row_counts[period])
            )
            self._complete(
                snapshots[-1], get_run_time(period), {period_col: period}, ()
            )
        return snapshots

    def snapshot_names(self, substring: str = "") -> list[str]:
        """Return the sorted names of complete snapshots whose name contains ``substring``."""
        return [
            entry.name
            for entry in self._named("snapshots", substring)
            if entry.is_complete()
        ]

    def load_latest(self, substring: str) -> Snapshot:
        """Load the last complete snapshot, in name order, whose name contains ``substring``."""
        location = self._latest("snapshots", substring)
        table = self.spark.read.parquet(location.path)
        return Snapshot(location.name, table, table.count())

    def save_model(
        self, stage: str, model: MLWritable, report: Mapping | None = None
    ) -> str | None:
        """Save a fitted model or stage and return its name; ``report`` is its model log entry."""
        if not self.saving:
            return None
        timestamp = self.clock()
        target = self._unused("models", stage, timestamp)
        model.write().session(self.spark).save(target.path)
        target.mark_complete()
        if report is not None:
            self._append(
                "model_log",
                target.name,
                timestamp,
                {"output_name": target.name, **report},
            )
        return target.name

    def model_names(self, substring: str = "") -> list[str]:
        """Return the sorted names of complete models whose name contains ``substring``."""
        return [
            entry.name
            for entry in self._named("models", substring)
            if entry.is_complete()
        ]

    def latest_model_name(self, substring: str) -> str:
        """Return the name of the model that :meth:`load_model` would load."""
        return self._latest("models", substring).name

    def load_model(self, substring: str, model_class: type[Loadable]) -> Loadable:
        """Load the last complete model, in name order, whose name contains ``substring``."""
        return (
            model_class.read()
            .session(self.spark)
            .load(self._latest("models", substring).path)
        )

    def run_log(self) -> DataFrame:
        """Return the run log, with one row per saved snapshot."""
        return self._read_log("run_log", RUN_LOG_SCHEMA)

    def model_log(self) -> DataFrame:
        """Return the model log, with one row per model saved with a report."""
        return self._read_log("model_log", MODEL_LOG_SCHEMA)

    def _unused(self, subdir: str, stage: str, timestamp: datetime) -> Location:
        target = (
            self.folder(subdir)
            / f"{stage}{format_minute_timestamp(timestamp)}_{self.note}"
        )
        if target.exists():
            raise FileExistsError(f"{target.path} already exists; use another note")
        return target

    def _named(self, subdir: str, substring: str) -> list[Location]:
        return [
            entry for entry in self.folder(subdir).children() if substring in entry.name
        ]

    def _latest(self, subdir: str, substring: str) -> Location:
        matches = self._named(subdir, substring)
        # An exact match takes precedence, even if it is a prefix of a later name.
        for entry in [
            candidate for candidate in matches if candidate.name == substring
        ] or reversed(matches):
            if entry.is_complete():
                return entry
        raise FileNotFoundError(
            f"Nothing complete in {self.folder(subdir).path} has {substring!r} in its name"
        )

    def _complete(
        self,
        snapshot: Snapshot,
        timestamp: datetime,
        settings: object,
        inputs: Sequence[Snapshot],
    ) -> None:
        (self.folder("snapshots") / snapshot.name).mark_complete()
        entry = {
            "snapshot_name": snapshot.name,
            "n_rows": snapshot.n_rows,
            "n_columns": len(snapshot.table.columns),
            "column_names": snapshot.table.columns,
            "inputs": [
                {
                    "name": upstream.name,
                    "n_rows": upstream.n_rows,
                    "n_columns": len(upstream.table.columns),
                }
                for upstream in inputs
            ],
            "settings": json.dumps(
                asdict(settings) if is_dataclass(settings) else settings or {}
            ),
        }
        self._append("run_log", snapshot.name, timestamp, entry)

    def _append(
        self, log_name: str, entry_name: str, timestamp: datetime, entry: Mapping
    ) -> None:
        row = {
            **entry,
            "timestamp_run": timestamp.isoformat(),
            "personal_note": self.note,
        }
        (self.folder(log_name) / f"{entry_name}.json").write_text(
            json.dumps(row) + "\n"
        )

    def _read_log(self, log_name: str, schema: str) -> DataFrame:
        log_dir = self.folder(log_name)
        return self.spark.read.schema(schema).json(
            [log_dir.path] if log_dir.exists() else []
        )


def get_or_create_store(spark: SparkSession, store: RunStore | None) -> RunStore:
    """Return ``store``, or a new store in the session's shared directory if it is ``None``."""
    return store or RunStore(spark, new_shared_path(spark, "store"))


def _observe_row_count(table: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``table`` with a row count observation, and a getter to call after it is written."""
    observation = Observation()
    return (
        table.observe(observation, count(lit(1)).alias("rows")),
        lambda: observation.get["rows"],
    )
