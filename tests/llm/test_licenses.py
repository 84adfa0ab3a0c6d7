"""Tests for license detection on known statements and for keyword prefilter soundness."""

import random
import re
import string

from regiocast.llm.license_rules import RULES, LicenseRule
from regiocast.llm.licenses import scan_licenses
from tests.llm.made_up import collect_by_id, documents
from tests.support import get_executed_plan

# Synthetic license statements mapped to the labels expected after suppression.
LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "the GNU Lesser General Public Licence, version 2.1": ["lgpl-2"],
    "GNU General Public License, version 3. All rights reserved": [
        "gpl-3",
        "all-rights-reserved",
    ],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "This is not licensed under the MIT license.": [],
    "Wir gehen mit dem Hund; submit license; apache helicopter": [],
    "": [],
    None: [],
}


def test_detects_most_specific_license_without_python_udfs(spark):
    result_df = scan_licenses(documents(spark, dict(enumerate(LICENSE_STATEMENTS))))
    rows = collect_by_id(result_df)
    labels = [
        [d.label for d in rows[doc_id].detections if not d.suppressed]
        for doc_id in sorted(rows)
    ]
    assert labels == list(LICENSE_STATEMENTS.values())
    assert [(d.label, d.base) for d in rows[4].detections if d.suppressed] == [
        ("cc-by-nc", True)
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_match_positions_are_word_offsets(spark):
    texts = {
        1: "--CC_BY*nc, é’x 2 cc by nc\ncc by ncé",
        2: "word " * 40_000 + "cc by nc " * 3000,
    }
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert rows[1].n_words == 11
    assert [(d.first_word, d.last_word) for d in rows[1].detections] == [(0, 2), (5, 7)]
    assert [d.first_word for d in rows[2].detections] == list(range(40_000, 49_000, 3))


def test_earlier_rule_takes_priority_for_equal_and_overlapping_spans(spark):
    patterns = {
        "first": "b c",
        "equal": "b c",
        "before": "a b",
        "after": "c d",
        "apart": "e",
    }
    rules = [
        LicenseRule(label, (pattern[0],), pattern, 1.0)
        for label, pattern in patterns.items()
    ]
    [row] = scan_licenses(documents(spark, {1: "a b c d e"}), rules).collect()
    assert [detection.label for detection in row.detections] == ["first", "apart"]


def expand_pattern(pattern):
    """Return all strings matched by a regex of groups, character classes and optional parts."""
    match = re.search(r"(?:\(\?:([^()\[?]*)\)|(\[.*?\]))(\??)|([\w ])\?", pattern)
    if not match:
        return {pattern}
    group, char_class, optional, optional_char = match.groups()
    options = (
        re.findall(char_class, string.printable + "’")
        if char_class
        else [optional_char, ""]
    )
    options = (group.split("|") if group else options) + [""] * bool(optional)
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return {
        expanded
        for option in options
        for expanded in expand_pattern(prefix + option + suffix)
    }


def test_every_rule_match_contains_a_prefilter_keyword():
    assert len(RULES) >= 200
    for rule in RULES:
        for phrase in expand_pattern(re.sub(r"\(\?!.*?\)", "", rule.pattern)):
            assert re.fullmatch(rule.pattern, phrase)
            assert set(rule.keywords) & set(phrase.split()), phrase


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, {})).collect() == []


def test_suppression_matches_brute_force(spark):
    patterns = ["a b", "b c a", "c", "a b", "a(?: a)+", "b(?: c)? b", "c a b c"]
    rules = [
        LicenseRule(str(i), (pattern[0],), pattern, 0.5)
        for i, pattern in enumerate(patterns)
    ]
    rng = random.Random(0)
    texts = {doc_id: " ".join(rng.choices("abcx", k=25)) for doc_id in range(80)}
    rows = collect_by_id(scan_licenses(documents(spark, texts), rules))

    def subsumes(a, b):
        bounds_differ = a[:2] != b[:2]
        return a[0] <= b[0] and b[1] <= a[1] and (bounds_differ or a[2] < b[2])

    def overlaps_with_higher_priority(a, b):
        return a[0] <= b[1] and b[0] <= a[1] and a[2] < b[2]

    for doc_id, text in texts.items():
        spans = [
            (match.start() // 2, match.end() // 2, priority)
            for priority, pattern in enumerate(patterns)
            for match in re.finditer(pattern, text)
        ]
        maximal_spans = sorted(
            span for span in spans if not any(subsumes(other, span) for other in spans)
        )
        expected = [
            (*span[:2], str(span[2]))
            for i, span in enumerate(maximal_spans)
            if not any(
                overlaps_with_higher_priority(other, span)
                for other in maximal_spans[max(i - 1, 0) : i + 2]
            )
        ]
        assert [detection[:3] for detection in rows[doc_id].detections] == expected
