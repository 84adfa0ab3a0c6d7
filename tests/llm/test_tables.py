"""Tests for how operators and stages handle pass-through columns."""

from pyspark.sql.functions import array, col, create_map, lit, parse_json, to_json

from regiocast.llm.tables import replace_texts, exclude_documents
from tests.llm.made_up import collect_by_id, documents


def test_duplicate_rows_support_non_orderable_columns(spark):
    tags = create_map(lit("id"), col("doc_id"))
    non_orderable_cols = {
        "tags": tags,
        "nested": array(tags),
        "parsed": parse_json(to_json(tags)),
    }
    docs_df = documents(spark, {1: "one", 2: "two"}).withColumns(non_orderable_cols)

    [row] = exclude_documents(docs_df, docs_df.where("doc_id = 2")).collect()
    assert (row.text, row.tags, row.nested) == ("one", {"id": 1}, [{"id": 1}])
    assert row.parsed.toPython() == {"id": 1}
    updated_rows = collect_by_id(
        replace_texts(docs_df, spark.sql("SELECT 1L AS doc_id, 'other' AS text"))
    )
    assert (updated_rows[1].text, updated_rows[1].n_chars, updated_rows[1].tags) == (
        "other",
        5,
        {"id": 1},
    )
