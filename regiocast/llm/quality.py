"""Quality filtering based on per-document text metrics and per-host boilerplate lines.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from regiocast.llm.expressions import let
from regiocast.llm.tables import select_document_texts, stored, materialize_with_cleanup

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the base quality checks, boilerplate detection and remaining text length.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows. A line is boilerplate for a host if it
    appears in more than ``max_line_documents`` of the host's distinct texts and in more than
    ``max_line_share`` of them. A document is too short after boilerplate removal if fewer than
    ``min_words_left`` words or less than ``min_share_left`` of its words remain.

    With ``count_versions_once``, texts that consist mostly of boilerplate lines and share the same
    longest one count as a single text. This prevents near-duplicates from turning their shared
    article into boilerplate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words_left: int = 10
    min_share_left: float = 0.3
    count_versions_once: bool = False


def apply_quality_rules(
    documents: DataFrame,
    host: str | Column = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines and flag the documents to keep.

    Words are split on ASCII whitespace. Lines are compared after lowercasing, replacing every
    number with 0 and collapsing whitespace. Exact duplicates count as one document, so duplicating
    a text does not turn it into boilerplate.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one), ``n_repeat_words`` (words in eight-word windows that repeat
    within the text), ``base_failed``, ``kept`` (passes the base checks and is long enough after
    boilerplate removal), ``n_removed_lines``, ``n_removed_words`` and the cleaned ``text``.

    Null text is treated as empty and fails, very long texts are not truncated, and null hosts are
    grouped as one host. Rows with a null id are dropped, duplicate ids keep the greatest text,
    other columns are ignored, and empty input produces an empty result.
    """
    host = col(host) if isinstance(host, str) else host
    texts = select_document_texts(documents, xxhash64(host).alias("host"))
    metrics = texts.select(
        "doc_id", "text", inline(array(_compute_text_metrics(col("text"))))
    )
    boilerplate = materialize_with_cleanup(
        lambda: _find_boilerplate(texts, limits), "quality-removals"
    )
    joined = metrics.join(boilerplate, "doc_id", "left")

    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    min_remaining = greatest(
        lit(limits.min_words_left), limits.min_share_left * n_words
    )
    too_short = (n_removed > 0) & (n_words - n_removed < min_remaining)
    cleaned_text = _remove_lines(col("text"), col("removed_lines"))
    return joined.select(
        *metrics.drop("text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_short).alias("kept"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        when(n_removed > 0, cleaned_text).otherwise(col("text")).alias("text"),
    )


def _find_boilerplate(texts: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    numbered_lines = texts.select(
        "doc_id",
        "host",
        xxhash64("text").alias("copy"),
        split("text", "\n").alias("lines"),
    ).select("doc_id", "host", "copy", posexplode("lines").alias("number", "line"))
    normalized_words = _split_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    summary = let(
        normalized_words,
        lambda words: array(_fields(line=xxhash64(words), n=size(words))),
    )
    lines = numbered_lines.select(
        "doc_id", "host", "copy", "number", inline(summary)
    ).where("n > 0")
    lines = stored(lines, "quality-lines")

    host_sizes = lines.groupBy("host").agg(
        count_distinct("copy").alias("host_documents")
    )
    host_sizes = stored(host_sizes, "quality-hosts")
    frequent_lines = _find_frequent_lines(lines, host_sizes, limits)
    if limits.count_versions_once:
        frequent_lines = _find_frequent_lines(
            _collapse_near_duplicates(frequent_lines, lines), host_sizes, limits
        )
    return frequent_lines.groupBy("doc_id").agg(
        collect_list("number").alias("removed_lines"), F.sum("n").alias("removed_words")
    )


def _find_frequent_lines(
    lines: DataFrame, host_sizes: DataFrame, limits: QualityLimits
) -> DataFrame:
    """Return the ``lines`` that appear in too many of their host's distinct texts (by ``copy``)."""
    frequent_keys = (
        lines.groupBy("host", "line")
        .agg(count_distinct("copy").alias("documents"))
        .where(col("documents") > limits.max_line_documents)
        .join(host_sizes, "host")
        .where(col("documents") > limits.max_line_share * col("host_documents"))
        .select("host", "line")
    )
    return lines.join(
        stored(frequent_keys, "quality-boilerplate"), ["host", "line"], "left_semi"
    )


def _collapse_near_duplicates(frequent_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``frequent_lines`` with a shared ``copy`` key for near-duplicate texts.

    A text that consists mostly of frequent lines uses the hash of the longest one as its key.
    """
    frequent_lines = stored(frequent_lines, "quality-common")
    longest_line = F.max(struct("n", "line"))["line"].alias("version")
    versions = (
        frequent_lines.groupBy("doc_id")
        .agg(F.sum("n").alias("shared"), longest_line)
        .join(lines.groupBy("doc_id").agg(F.sum("n").alias("words")), "doc_id")
        .where("2 * shared > words")
    )
    versions = stored(versions.select("doc_id", "version"), "quality-versions")
    return frequent_lines.join(versions, "doc_id", "left").withColumn(
        "copy", coalesce("version", "copy")
    )


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return let(
        _split_words(text),
        lambda words: _fields(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_symbols=regexp_count(text, lit(_SYMBOL_PATTERN)),
            n_dup_lines=let(non_blank_lines, _count_duplicates),
            n_repeat_words=_count_repeated_words(words),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. A hash pre-check skips the sort for most texts."""
    starts = sequence(lit(1), size(words) - (_REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        content = concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
        return struct(content.alias("content"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (window["content"] == before["content"]) | (
                window["content"] == after["content"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                start - get(repeated_starts, i - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    exact_count = let(
        let(sort_array(transform(starts, build_window)), find_repeated_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: get(lines, i)))

    return let(split(text, "\n"), join_remaining)


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _WHITESPACE_PATTERN), "")


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _fields(**columns: Column) -> Column:
    return struct(
        *(column.cast("long").alias(name) for name, column in columns.items())
    )
