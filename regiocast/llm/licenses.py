"""Detect license statements in documents using prioritized regex rules.

Uses only built-in Spark functions. Document text is read once and never shuffled: a keyword
prefilter selects the rules to run on each text, and only match positions are passed downstream.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    get,
    inline,
    inline_outer,
    lag,
    lead,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from regiocast.llm.expressions import let
from regiocast.llm.license_rules import RULES, LicenseRule
from regiocast.llm.tables import select_document_texts

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_TYPE = (
    "priority int, label string, keywords array<string>, pattern string, confidence double, "
    "base boolean"
)


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and each document's ``detections``, sorted by position.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each detection
    has zero-based ``first_word`` and ``last_word`` offsets, its rule's ``label``, ``confidence``
    and ``base``, and a ``suppressed`` flag. A match is suppressed if another match contains it or
    if, among the remaining matches, it overlaps an adjacent one from a higher-priority (earlier)
    rule. For identical spans, the higher-priority match is kept. Suppressed detections are
    returned only for base rules.

    Null or empty text yields no words and no detections, and long text is not truncated. Rows with
    a null ID are dropped, duplicate IDs are deduplicated by keeping the maximum text, and other
    columns are ignored. Empty input produces an empty result.
    """
    matches = _find_matches(select_document_texts(documents), rules).repartition(
        "doc_id"
    )
    doc_window = Window.partitionBy("doc_id")
    rule_window = Window.partitionBy("doc_id", "priority").orderBy("turn")
    last_word = F.sum(col("skipped") + col("matched")).over(rule_window) - 1
    spans = matches.withColumn("last_word", last_word)
    spans = spans.withColumn("first_word", col("last_word") - col("matched") + 1)

    span_window = doc_window.orderBy("first_word", desc("last_word"), "priority")
    max_prev_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "contained", coalesce(max_prev_end >= col("last_word"), lit(False))
    )

    span = struct("first_word", "last_word", "priority")
    neighbor_window = Window.partitionBy("doc_id", "contained").orderBy("first_word")
    prev_span = lag(span).over(neighbor_window)
    next_span = lead(span).over(neighbor_window)
    is_superseded = _supersedes(prev_span, span) | _supersedes(next_span, span)
    resolved = flagged.withColumn("suppressed", col("contained") | is_superseded)

    detection = struct(
        "first_word", "last_word", "label", "confidence", "base", "suppressed"
    )
    reported = when(
        col("label").isNotNull() & (col("base") | ~col("suppressed")), detection
    )
    return resolved.groupBy("doc_id", "n_words").agg(
        sort_array(collect_list(reported)).alias("detections")
    )


def _find_matches(texts: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, or one row with null match fields for a document with no matches.

    ``matched`` is the match length in words, and ``skipped`` is the number of words since the same
    rule's previous match (or the start of the text).
    """
    lowercased = translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    rule_records = [
        rule._asdict() | {"priority": priority, "pattern": f" (?:{rule.pattern})(?= )"}
        for priority, rule in enumerate(rules)
    ]
    all_rules = _nested_literal(rule_records, f"array<struct<{_RULE_TYPE}>>")

    def prefilter_rules(keyword_hits: Column) -> Column:
        applicable = F.filter(
            all_rules, lambda rule: arrays_overlap(rule["keywords"], keyword_hits)
        )
        return when(size(keyword_hits) > 0, applicable)

    def scan_words(words: Column) -> Column:
        candidates = let(
            array_intersect(words, _nested_literal(keywords, "array<string>")),
            prefilter_rules,
        )
        padded_text = concat(lit(" "), array_join(words, " "), lit(" "))
        rule_matches = let(
            padded_text,
            lambda text: transform(candidates, lambda rule: _apply_rule(rule, text)),
        )
        n_words = size(words).cast("long").alias("n_words")
        return array(struct(n_words, flatten(rule_matches).alias("found")))

    words = array_remove(split(lowercased, _SEPARATOR_PATTERN), "")
    scanned = texts.select("doc_id", inline(let(words, scan_words)))
    return scanned.select("doc_id", "n_words", inline_outer("found"))


def _apply_rule(rule: Column, text: Column) -> Column:
    """Return one rule's matches. Every word follows a space, so word counts are space counts."""

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def build_match_structs(matches: Column, segments: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                *(
                    rule[name].alias(name)
                    for name in ("priority", "label", "confidence", "base")
                ),
                index.alias("turn"),
                count_words(get(segments, index)).alias("skipped"),
                count_words(match).alias("matched"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        split_text = when(size(matches) > 0, split(text, rule["pattern"]))
        return let(split_text, lambda segments: build_match_structs(matches, segments))

    return let(regexp_extract_all(text, rule["pattern"], 0), locate_matches)


def _supersedes(other: Column, span: Column) -> Column:
    is_disjoint = (other["last_word"] < span["first_word"]) | (
        other["first_word"] > span["last_word"]
    )
    return coalesce(~is_disjoint & (other["priority"] < span["priority"]), lit(False))


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal that is constant-folded once, avoiding a column per rule in the plan."""
    return from_json(lit(json.dumps(value)), schema)
