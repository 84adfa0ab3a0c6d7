"""Tests for row numbering, ranking, sampling and medians across multiple partitions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from regiocast.operators import ordering
from regiocast.operators.quantiles import medians
from regiocast.runtime import session_settings, create_small_dataframe
from tests.support import assert_same_rows, column_values

SCHEMA = "id int, label string, score double"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    labels = ["hot", "hot", "hot", "cold", None]
    scores = [None, 9.0, 9.0, 9.0, 10.0, -1.5]
    return [(row_id, rng.choice(labels), rng.choice(scores)) for row_id in range(500)]


def test_global_row_numbers_are_consecutive_across_partitions(spark, rows):
    numbered_df = ordering.add_global_row_number(
        create_small_dataframe(spark, rows, SCHEMA), [desc("score"), "id"]
    )
    expected = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df, [(*row, row_no) for row_no, row in enumerate(expected, start=1)]
    )


def test_group_rank_handles_ties_and_null_group_keys(spark, rows):
    def expected_rank(label, score):
        group_scores = [
            row[2] for row in rows if row[1] == label and row[2] is not None
        ]
        return (
            None if score is None else 1 + sum(other < score for other in group_scores)
        )

    ranked_df = ordering.add_group_rank(
        create_small_dataframe(spark, rows, SCHEMA), ["label"], "score", "id"
    )
    assert_same_rows(ranked_df, [(*row, expected_rank(*row[1:])) for row in rows])


def test_group_row_number_handles_empty_input(spark):
    assert ordering.add_group_row_number(
        create_small_dataframe(spark, [], SCHEMA), ["label"], ["id"]
    ).isEmpty()


def test_sample_depends_on_seed_not_partitioning(spark, rows):
    def sample_ids(df, seed):
        return column_values(ordering.sample_rows(df, ["id"], 5, seed), "id", "place")

    df = create_small_dataframe(spark, rows, SCHEMA)
    assert sample_ids(df, 1) == sample_ids(df.repartition(3), 1) != sample_ids(df, 2)
    assert sorted(sample_ids(df.where("id < 2"), 1)) == [0, 1]


@pytest.mark.parametrize("size", [1, 2, 7, 6000, 6001])
def test_medians_are_exact_for_tightly_clustered_values(spark, size):
    rng = np.random.default_rng(size)
    skewed = rng.lognormal(0, 4, size)
    columns = {
        "skewed": skewed,
        "mostly_equal": np.where(rng.random(size) < 0.6, 1.0, skewed),
        "crowded": 1e9 + skewed * 1e-3,
        "around_zero": np.round(rng.normal(size=size)) * 1e-300,
        "two_halves": np.arange(size) % 2 * 1e9,
        "with_gaps": np.where(np.arange(size) % 3 == 1, math.nan, -skewed),
    }
    schema = ", ".join(f"{name} double" for name in [*columns, "empty"])
    df = create_small_dataframe(spark, zip(*columns.values(), [None] * size), schema)
    expected = {name: np.nanmedian(values) for name, values in columns.items()}
    assert medians(df, df.columns) == {**expected, "empty": None}

    approx = medians(df, df.columns, rank_error=0.002)
    assert approx["empty"] is None
    assert (
        max(np.mean(skewed < approx["skewed"]), np.mean(skewed > approx["skewed"]))
        <= 0.502
    )
