"""Helpers for normalizing corpus operator input and materializing intermediate results."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, max_by, struct

from regiocast.functions.sql import quote, quote_all
from regiocast.runtime import create_scratch_folder, session_settings
from regiocast.sources.files import ScratchFolder

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_UNORDERABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")

_intermediates: ContextVar[list[ScratchFolder]] = ContextVar("intermediates")


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def deduplicate_by_key(df: DataFrame, key: str = "doc_id", *subkeys: str) -> DataFrame:
    """Return one row for each combination of ``key`` and ``subkeys``.

    Rows with a null ``key`` are dropped, since results could not reference them. Among duplicates,
    the greatest row is kept, comparing columns from left to right; maps and variants are not
    orderable and are compared as strings. Only the keys are shuffled unless duplicates exist.
    """
    valid_rows = df.where(col(key).isNotNull())
    groups = valid_rows.groupBy(key, *subkeys)
    if groups.agg(count("*").alias("rows")).where("rows > 1").isEmpty():
        return valid_rows
    sort_columns = [
        (
            col(quote(name)).cast("string")
            if _UNORDERABLE_TYPE_PATTERN.search(dtype)
            else col(quote(name))
        )
        for name, dtype in valid_rows.dtypes
    ]
    # max_by shuffles the sort key in addition to the row, so use it only when max is unsupported.
    has_unorderable = any(
        _UNORDERABLE_TYPE_PATTERN.search(dtype) for _, dtype in valid_rows.dtypes
    )
    max_row = (
        max_by(struct("*"), struct(*sort_columns))
        if has_unorderable
        else F.max(struct("*"))
    )
    return groups.agg(max_row.alias("row")).select("row.*")


def select_document_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, deduplicated by ``doc_id``."""
    doc_id = col("doc_id").cast("long")
    return deduplicate_by_key(
        documents.select(doc_id, null_to_empty("text").alias("text"), *extra_columns)
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, where it survives executor loss, and read it back."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, purpose)
    _intermediates.get([]).append(folder)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediates it wrote with ``stored``."""
    scratch_folders: list[ScratchFolder] = []
    token = _intermediates.set(scratch_folders)
    try:
        result = compute()
    finally:
        _intermediates.reset(token)
    result = stored(result, purpose)
    for folder in scratch_folders:
        folder.discard()
    return result


def replace_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``documents`` with a match in ``texts``, updating ``text`` and ``n_chars``."""
    metadata = deduplicate_documents(documents).drop("text")
    updated = metadata.join(texts.select("doc_id", "text"), "doc_id")
    updated = updated.withColumn("n_chars", length("text").cast("long"))
    return updated.select(quote_all(documents.columns))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ``documents`` whose id is not in ``excluded``.

    The ids are materialized first so that Spark knows their size. If they are small enough to
    broadcast, no text is shuffled.
    """
    excluded_ids = stored(excluded.select("doc_id").hint("rebalance"), "dropped-ids")
    remaining = deduplicate_documents(documents).join(
        excluded_ids, "doc_id", "left_anti"
    )
    return remaining.select(quote_all(documents.columns))


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping all columns of the rows ``select_document_texts`` picks."""
    leading_columns = [
        name for name in ("doc_id", "text", "source") if name in documents.columns
    ]
    return deduplicate_by_key(
        documents.select(
            *leading_columns, *quote_all(documents.drop(*leading_columns).columns)
        )
    )
