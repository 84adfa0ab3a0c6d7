"""File stream sources that read source tables from landing directories."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from regiocast.operators.columns import nan_to_null
from regiocast.sources.files import Location
from regiocast.sources.store import RunStore
from regiocast.sources.tables import read_table, table_path, table_schema

# By default Spark ignores files over a week older than the newest one. Never drop late files.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of incoming Parquet files for the source table ``table``.

    Attributes:
        files_per_batch: maximum number of files per micro-batch.
        poll: trigger interval, such as ``"5 minutes"``. If unset, a job processes the available
            files and returns; the next run resumes from its checkpoint.
    """

    folder: Location
    table: str
    files_per_batch: int = 1000
    poll: str | None = None

    @classmethod
    def backfill(
        cls, store: RunStore, data_dir: str, table_name: str, min_batches: int = 3
    ) -> FileStreamSource:
        """Create a source that replays a whole table unchanged in at least ``min_batches`` batches.

        A directory with enough files is read in place. Otherwise the table is copied into smaller
        files in the store, only once, so that a restart sees the files it has already processed.
        """
        source_df = read_table(store.spark, data_dir, table_name, keep_nan=True)
        folder = Location(store.spark, table_path(data_dir, table_name))
        n_files = len(source_df.inputFiles())
        if n_files < min_batches:
            folder = store.folder("inboxes") / table_name
            if not folder.exists():
                staging_dir = store.folder("drafts").unique_child()
                rows_per_file = math.ceil(source_df.count() / min_batches)
                source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_dir.path
                )
                staging_dir.publish_as(folder)
            n_files = len(folder.children())
        return cls(
            folder, table_name, min(max(n_files // min_batches, 1), cls.files_per_batch)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame with the declared schema and NaN converted to null."""
        reader = self.folder.spark.readStream.schema(table_schema(self.table))
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return nan_to_null(reader.parquet(self.folder.path))

    def drain(
        self,
        stream_df: DataFrame,
        checkpoint_dir: Location,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Run ``process_batch`` on each micro-batch of ``stream_df``, derived from :meth:`stream`.

        Offsets and state are stored in ``checkpoint_dir``. After a restart the last batch may be
        replayed with the same batch ID, so ``process_batch`` must be idempotent.
        """
        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", checkpoint_dir.path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of ``key``, however late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the one task holding its key's state.
    To avoid skew, first deduplicate on the key salted with the input partition ID, so that a hot
    key contributes only one row per partition to the final shuffle.
    """
    salted_df = stream_df.withColumn("_partition", spark_partition_id())
    return (
        salted_df.dropDuplicates([key, "_partition"])
        .drop("_partition")
        .dropDuplicates([key])
    )
