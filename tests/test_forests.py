"""Tests for random forests stored as node tables, checked against their source MLlib models."""

import numpy as np
import pytest
from regiocast.models.candidates import RandomForest
from regiocast.models.examples import LabelledDataset
from regiocast.models.mllib import (
    BROADCAST_NODES,
    BYTES_PER_BLOCK,
    NODES_PER_TREE_GROUP,
    ROWS_PER_PARTITION,
)
from regiocast.runtime import create_small_dataframe
from tests.support import assert_same_rows, count_jobs, get_executed_plan

FEATURES = ["x", "noise", "constant"]


def make_examples(spark, num_rows, label, features=FEATURES):
    df = spark.range(num_rows).selectExpr(
        "id",
        "false AS is_test",
        "0 AS fold",
        "double(id % 20) AS x",
        "hash(id) / 2e9 AS noise",
        "0.5D AS constant",
        *(f"double(getbit(id, {i})) AS bit{i}" for i in range(11)),
    )
    labelled_df = df.selectExpr("*", f"double({label}) AS y")
    return LabelledDataset.of(labelled_df, ["id"], features, "y", reread=True)


@pytest.fixture(
    params=[10_000, 20, 2], ids=["broadcast", "by grove", "never broadcast"]
)
def small_groves_and_lanes(spark, request):
    settings = {NODES_PER_TREE_GROUP[0]: 70, ROWS_PER_PARTITION[0]: 100}
    settings[BROADCAST_NODES[0]] = request.param
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_edge_case_predictions_match_across_broadcast_thresholds(
    spark, small_groves_and_lanes
):
    forest = RandomForest(8, 3, False, 3).fit(
        make_examples(spark, 100, "IF(x < 10, 1, 5)")
    )
    rows = [(1, 2.0), (1, 2.0), (None, 15.0), (2, None), (3, float("nan"))]
    df = create_small_dataframe(spark, rows, "id long, x double")
    scored_df = forest.transform(
        df.selectExpr("*", "0 AS noise", "0.5F AS constant", "'own' AS k")
    )
    expected = [(1, 1.0), (1, 1.0), (None, 5.0), (2, None), (3, None)]
    assert scored_df.columns == ["id", *FEATURES, "k", "prediction"]
    assert_same_rows(scored_df.select("id", "prediction"), expected)


def test_small_forest_scores_without_shuffle_and_supports_streaming(spark, tmp_path):
    dataset = make_examples(spark, 100, "IF(x < 10, 1, 5)")
    path = str(tmp_path / "rows")
    forest = RandomForest(2, 3, False, 2).fit(dataset)
    assert "Exchange" not in get_executed_plan(forest.transform(dataset.rows))
    assert "Exchange" not in get_executed_plan(
        forest.predict_for_each(dataset.rows, [1, 2])
    )

    dataset.rows.write.parquet(path)
    stream_df = spark.readStream.schema(dataset.rows.schema).parquet(path)
    writer = forest.transform(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        f"{path}-scored", checkpointLocation=f"{path}-state"
    ).awaitTermination()
    assert spark.read.parquet(f"{path}-scored").where("prediction = y").count() == 100


def test_truncated_tree_has_same_mse_as_tree_trained_to_that_depth(spark):
    dataset = make_examples(spark, 300, "x + 3 * noise")
    shallow, deep = (RandomForest(1, 3, False, depth).fit(dataset) for depth in (2, 5))
    errors = deep.errors_by_depth(dataset, [0, 2, 5, 9])
    expected = [
        dataset.moments.covariance[-1, -1],
        *map(dataset.mse, (shallow, deep, deep)),
    ]
    assert [errors[depth] for depth in (0, 2, 5, 9)] == pytest.approx(expected)


def test_depth_is_selected_by_holdout_error(spark):
    noisy_step_dataset = make_examples(
        spark, 2000, "IF(x < 10, 0, 3) + hash(id, 1) / 1e9"
    )
    assert RandomForest(3, max_features=3).useful_depth(noisy_step_dataset) <= 2
    bit_cols = [f"bit{i}" for i in range(11)]
    bit_count_dataset = make_examples(spark, 1 << 14, "bit_count(id % 2048)", bit_cols)
    assert (
        RandomForest(1, max_features=11, bootstrap=False).useful_depth(
            bit_count_dataset
        )
        == 11
    )


def test_single_row_forest_has_zero_feature_importances(spark):
    dataset = make_examples(spark, 1, "7")
    forest = RandomForest(2, bootstrap=False).fit(dataset)
    assert dataset.mse(forest) == 0 and set(forest.importances().values()) == {0}


def test_job_count_is_independent_of_tree_count_and_depth(spark):
    dataset = make_examples(spark, 3000, "x + 3 * noise + hash(id, 1) / 1e9")

    def count_fit_jobs(forest):
        return count_jobs(spark, lambda: forest.fit(dataset))

    assert count_fit_jobs(RandomForest(30, 2, depth=16)) == count_fit_jobs(
        RandomForest(2, 2, depth=2)
    )


def test_predictions_are_independent_of_block_size(spark):
    dataset = make_examples(spark, 600, "x + 3 * noise")
    forest = RandomForest(3, 2, depth=7)
    expected = forest.fit(dataset).transform(dataset.rows).toArrow()
    spark.conf.set(BYTES_PER_BLOCK[0], 2500)
    try:
        assert_same_rows(forest.fit(dataset).transform(dataset.rows), expected)
    finally:
        spark.conf.unset(BYTES_PER_BLOCK[0])
