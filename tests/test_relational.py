"""Tests for the column selection, filter, join and reshape operators."""

import math

import pytest
from pyspark.sql.functions import col, md5, when

from regiocast.operators import columns, filters, joins, reshape
from regiocast.runtime import session_settings, create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan


def test_rename_and_subset(spark):
    df = create_small_dataframe(spark, [(1, 2, 3)], "a int, b int, c int")
    renames = {"a": "x.1", "unknown": "y"}
    assert columns.rename_and_subset(df, renames, keep=["c", "x.1"]).columns == [
        "c",
        "x.1",
    ]
    assert columns.rename_and_subset(df, renames, drop=["b"]).columns == ["x.1", "c"]
    with pytest.raises(columns.MissingColumnsError, match="a, z"):
        columns.rename_and_subset(df, renames, drop=["a", "z"])


def test_normalize_names_rejects_columns_differing_only_by_numeric_suffix(spark):
    df = create_small_dataframe(spark, [], "Flat_48 int, Flat_56 int")
    with pytest.raises(ValueError, match="flat"):
        columns.normalize_names(df, {})
    assert columns.normalize_names(df, {"Flat_56": "GasFlat"}).columns == [
        "flat",
        "gasflat",
    ]


def test_union_preserves_values_under_schema_drift(spark):
    old_df = create_small_dataframe(
        spark, [(1, 7, "x")], "n int, code int, gone string"
    )
    new_df = create_small_dataframe(spark, [(2.5, "n.v.t.")], "n double, code string")
    assert_same_rows(
        columns.union_tables([old_df, new_df]), [("7", "x", 1.0), ("n.v.t.", None, 2.5)]
    )


def test_filter_subset_and_exclude_values(spark):
    rows = [("GM1", "2019", "a"), ("GM1", None, "a"), ("GM1", "1e halfjaar 2019", "a")]
    rows += [("WK1", "2019", "a"), (None, "2019", "a"), ("GM2", "2019", "b")]
    df = create_small_dataframe(
        spark, rows, "codering string, perioden string, kind string"
    )
    yearly_df = filters.filter_subset(
        df, level="gemeente", grain="jaar", equal_to={"kind": "a"}
    )
    assert_same_rows(yearly_df, rows[:2])
    assert_same_rows(filters.filter_subset(df, grain="halfjaar"), [rows[2]])
    assert_same_rows(filters.exclude_values(df, "codering", ["GM1", "WK1"]), rows[4:])
    with pytest.raises(ValueError, match="maand"):
        filters.filter_subset(df, grain="maand")


def test_drop_incomplete_rows_removes_null_and_nan(spark):
    df = create_small_dataframe(
        spark, [(1.0, None), (math.nan, 1), (None, 2)], "x double, y int"
    )
    assert_same_rows(filters.drop_incomplete_rows(df, ["x"]), [(1.0, None)])


def test_get_latest_per_key_keeps_latest_row_with_null_value(spark):
    rows = [
        ("a", 5.0, 1, 9),
        ("a", 6.0, 2, 1),
        *[("a", None, 2, 2)] * 2,
        ("b", 1.0, 0, 3),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, value double, day int, id int"
    )
    assert_same_rows(filters.get_latest_per_key(df, ["key"], ["day", "id"]), rows[3:])


def test_null_join_keys_match_only_when_null_safe(spark):
    left = create_small_dataframe(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = create_small_dataframe(spark, [(None, 3)], "key string, y int")
    assert_same_rows(
        joins.join_lookup(left, right, ["key"]), [(None, 1, None), ("a", 2, None)]
    )
    assert_same_rows(
        joins.join_lookup(left, right, ["key"], "inner", null_safe=True), [(None, 1, 3)]
    )
    with pytest.raises(ValueError, match="Both sides.*x"):
        joins.join_lookup(left, left, ["key"])
    with pytest.raises(TypeError, match="key"):
        joins.join_lookup(left, spark.range(1).toDF("key"), ["key"])


def test_skew_join_optimization_applies_with_aggregated_lookup(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, md5(col("id").cast("string"))
    )
    lookup_df = spark.range(60_000).groupBy((col("id") % 50_000).alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_conf):
        assert "skew=true" in get_executed_plan(
            joins.join_lookup(skewed_df, lookup_df, ["key"])
        )


def test_semi_join_does_not_duplicate_rows_for_duplicate_keys(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), (None, 1)], "code string, year int"
    )
    keys_df = create_small_dataframe(
        spark, [("a", 1), ("a", 1), (None, 1), ("b", 2)], "code string, year int"
    )
    assert_same_rows(joins.semi_join(df, keys_df), [("a", 1)])


def test_pivot_sum_distinguishes_missing_values_from_missing_rows(spark):
    rows = [("a", "x", 1.0), ("a", "x", 1.0), ("a", "y", None), ("a", "y", math.nan)]
    rows += [("b", "x", -2.0), ("c", "other", 5.0), ("d", None, 5.0), (None, "x", 5.0)]
    df = create_small_dataframe(spark, rows, "key string, label string, value double")
    pivot_columns = [
        reshape.PivotColumn(f"{label}, (sum)", label, "value") for label in "xy"
    ]
    expected = [("a", 2.0, 0.0), ("b", -2.0, None)]
    assert_same_rows(reshape.pivot_sum(df, ["key"], "label", pivot_columns), expected)
    assert_same_rows(
        reshape.pivot_sum(df, ["key"], "label", pivot_columns, keep_empty=True),
        [*expected, ("c", None, None), ("d", None, None)],
    )


def test_sum_by_returns_zero_when_all_values_are_missing(spark):
    rows = [("a", math.nan), ("a", None), ("b", 2.0), (None, 1.0)]
    df = create_small_dataframe(spark, rows, "key string, x double")
    assert_same_rows(
        reshape.sum_by(df, ["key"], ["x"], "n"), [("a", 2, 0.0), ("b", 1, 2.0)]
    )
