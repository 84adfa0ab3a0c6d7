"""Small test corpora. All texts, addresses and insults in these tests are synthetic."""

import math
import random

from regiocast.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "start",
    "length",
    "block",
    "label",
    "count",
    "host",
    "words",
    "a.b",
)
CONFLICTING_COLUMNS += ("size", "rate", "row", "cluster", "planes", "whitened")


def words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def replace_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(f"edit {seed}", num_edits)
    ):
        tokens[i] = word
    return " ".join(tokens)


def create_df_with_edge_cases(spark, rows, schema):
    """Create a DataFrame of ``rows`` plus a duplicate row, a null-id row and conflicting columns."""
    edge_case_rows = [rows[0], (None, *rows[0][1:])] if rows else []
    df = create_small_dataframe(spark, [*rows, *edge_case_rows], schema).coalesce(2)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, texts, lang=lambda doc_id: None, source=lambda doc_id: None):
    """Create a documents DataFrame, including edge-case rows, from a dict of texts by id."""
    rows = [
        (doc_id, text, lang(doc_id), source(doc_id), len(text or ""))
        for doc_id, text in texts.items()
    ]
    return create_df_with_edge_cases(spark, rows, DOCUMENT_SCHEMA)


def pages(spark, rows):
    return create_df_with_edge_cases(
        spark, rows, "page_id long, url string, html string"
    )


def embeddings(spark, vectors, element_type="double"):
    """Create an embeddings DataFrame from a dict by id, adding edge-case rows and invalid vectors."""
    rows = [(vec_id, list(vector)) for vec_id, vector in vectors.items()]
    if rows:
        truncated = rows[0][1][1:]
        invalid_values = (
            [None] if element_type == "long" else [None, math.nan, math.inf, -math.inf]
        )
        invalid_vectors = [
            None,
            [],
            truncated,
            *([value, *truncated] for value in invalid_values),
        ]
        rows += [*enumerate(invalid_vectors, start=10**6), (rows[0][0], None)]
    return create_df_with_edge_cases(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def collect_by_id(df, key="doc_id"):
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
