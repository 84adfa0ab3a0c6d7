"""Spark runtime helpers: shared scratch space, small DataFrames and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regiocast.sources.files import Location, ScratchFolder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

_checkpoint_lock = threading.Lock()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if needed.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session, whose tasks share
    one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="regiocast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    return ScratchFolder(Location(spark, ensure_shared_folder(spark)), prefix)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the shared folder so that it survives executor loss.

    The checkpoint is deleted on application exit, even if Spark's cleaner never removes it.
    """
    ensure_shared_folder(table.sparkSession)
    checkpointed_df = table.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    Location(table.sparkSession, checkpoint_file.get()).expire()
    return checkpointed_df


def written(table: DataFrame, folder: Location) -> DataFrame:
    """Write ``table`` under ``folder`` and read it back, as compressed Parquet for column pruning."""
    path = folder.unique_child().path
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` within a ``with`` block; lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few result rows, such as coefficients or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
