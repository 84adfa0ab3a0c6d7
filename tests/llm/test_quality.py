"""Test quality rules against a pure-Python reference and hand-written per-host cases."""

import random
import re
from collections import Counter, defaultdict

from regiocast.llm.quality import QualityLimits, apply_quality_rules
from tests.llm.made_up import collect_by_id, documents, generate_text
from tests.support import get_executed_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference_without_python_udfs(spark):
    phrase = generate_text("phrase", 9)
    texts = [
        generate_text(0, 20),
        generate_text(1, 19),
        None,
        "",
        " \n\t\n \n",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        "x\ny\nx\n\n\nx \r\nx\x0b😀 z <#> $|",
        f"{generate_text(2, 30_000)} {phrase}\n{phrase}",
    ]
    texts += [
        f"{phrase} {generate_text(3, n_filler_words)}\t{phrase}"
        for n_filler_words in (41, 42)
    ]
    result_df = apply_quality_rules(documents(spark, dict(enumerate(texts))))
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        assert measures(text or "").items() <= rows[doc_id].asDict().items()
        assert rows[doc_id].kept != rows[doc_id].base_failed
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(spark):
    boilerplate = generate_text("notice", 30)
    texts = {
        i: f"{generate_text(i, 40)}\n  {boilerplate.upper()} {i}\n\nend{'x' * i}"
        for i in range(5)
    }
    texts[5] = f"{boilerplate}   2024\nfew own words"
    texts[20] = f"{generate_text(20, 40)}\n{boilerplate} 1"
    texts |= dict.fromkeys(range(30, 60), generate_text("copied", 25))
    docs_df = documents(
        spark, texts, source=lambda doc_id: "a" if doc_id < 20 else None
    )
    rows = collect_by_id(apply_quality_rules(docs_df))

    assert rows[2].text == f"{generate_text(2, 40)}\n\nendxx"
    assert (rows[2].kept, rows[2].n_removed_lines, rows[2].n_removed_words) == (
        True,
        1,
        31,
    )
    assert (rows[5].base_failed, rows[5].kept, rows[5].text) == (
        False,
        False,
        "few own words",
    )
    assert all(
        rows[doc_id].kept and rows[doc_id].text == texts[doc_id]
        for doc_id in (20, 30, 59)
    )
    lenient_df = apply_quality_rules(docs_df, limits=QualityLimits(max_line_share=1.0))
    assert lenient_df.where("n_removed_lines > 0").isEmpty()


def test_boilerplate_removal_matches_reference(spark):
    rng = random.Random(0)
    line_pool = [generate_text(f"line {i}", 3 + i % 9) for i in range(90)]
    weights = [1 / (1 + i) for i in range(90)]
    texts = {}
    for doc_id in range(150):
        lines = [
            f"{line} {rng.randint(0, 99)}"
            for line in rng.choices(line_pool, weights, k=4)
        ]
        texts[doc_id] = "\n".join(
            [*lines, "", generate_text(doc_id, rng.randint(1, 30))]
        )
    texts |= dict.fromkeys(range(150, 210, 3), texts[0])

    def normalize(line):
        return tuple(WORD.findall(re.sub("[0-9]+", "0", line.lower())))

    texts_by_host_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in filter(None, map(normalize, text.split("\n"))):
            texts_by_host_line[doc_id % 3, line].add(text)
    rows = collect_by_id(
        apply_quality_rules(
            documents(spark, texts, source=lambda doc_id: str(doc_id % 3))
        )
    )
    for doc_id, text in texts.items():
        cleaned = "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_host_line[doc_id % 3, normalize(line)]) <= 5
        )
        too_short = cleaned != text and len(normalize(cleaned)) < max(
            10, 0.3 * len(normalize(text))
        )
        assert (rows[doc_id].text, rows[doc_id].kept) == (
            cleaned,
            not (too_short or rows[doc_id].base_failed),
        )
    assert any(not (row.kept or row.base_failed) for row in rows.values())


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, {})).collect() == []
