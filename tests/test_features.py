"""Tests for fitting, applying and persisting feature pipeline stages."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer
from pyspark.ml.linalg import SparseVector

from regiocast.features.encoding import CategoryEncoder, CategoryNumbers, MatrixBuilder
from regiocast.features.imputation import CentreImputer, FillValues, SeriesFiller
from regiocast.features.scaling import RangeScaler, Rescale, Shares, Standardizer
from regiocast.features.selection import FreezeColumns, SparseColumnFilter
from regiocast.operators.columns import MissingColumnsError
from regiocast.runtime import create_small_dataframe
from tests.support import assert_same_rows, column_values


def test_keeps_column_exactly_at_missing_threshold(spark):
    rows = [
        (None, "t", math.nan, None),
        (None, "t", 1.0, None),
        *[("k", "t", 1.0, 1)] * 2,
    ]
    df = create_small_dataframe(
        spark, rows, "key string, text string, quarter double, half int"
    )
    selector = SparseColumnFilter(always_keep=["key"]).fit(df)
    assert selector.columns == ["key", "quarter"]
    with pytest.raises(MissingColumnsError, match="quarter"):
        selector.transform(df.drop("quarter"))


@pytest.mark.parametrize("strategy", ["mean", "median"])
def test_integer_columns_are_imputed_without_truncation(spark, strategy):
    rows = [(1.0, 1, None), (2.0, 2, None), (math.nan, None, None)]
    df = create_small_dataframe(spark, rows, "x double, n int, empty double")
    imputed_df = CentreImputer(strategy=strategy).fit(df).transform(df)
    assert_same_rows(imputed_df, [(1.0, 1.0, None), (2.0, 2.0, None), (1.5, 1.5, None)])


def test_null_strings_are_filled_with_constant(spark):
    df = create_small_dataframe(spark, [(None,), ("",)], "x string")
    assert_same_rows(FillValues({"x": "Missing"}).transform(df), [("Missing",), ("",)])


def test_shares_use_original_values(spark, caplog):
    rows = [(10.0, 5.0, 1.0), (0.0, 5.0, None), (None, 5.0, 5.0)]
    df = create_small_dataframe(spark, rows, "whole double, part double, bit double")
    shares_df = Shares(
        {"whole": ["part", "absent"], "part": ["bit"]}, prefix=""
    ).transform(df)
    assert_same_rows(
        shares_df, [(10.0, 0.5, 0.2), (0.0, None, None), (None, None, 1.0)]
    )
    assert "absent" in caplog.text
    with pytest.raises(MissingColumnsError, match="no_base"):
        Shares({"no_base": ["part"]}).transform(df)


def test_range_scaler_does_not_clip_out_of_range_values(spark):
    schema = "x double, constant double, empty double"
    train_df = create_small_dataframe(
        spark, [(0.0, 3.0, None), (10.0, 3.0, math.nan)], schema
    )
    new_df = create_small_dataframe(spark, [(20.0, 3.0, 1.0), (None, 5.0, 1.0)], schema)
    scaled_df = RangeScaler(train_df.columns).fit(train_df).transform(new_df)
    assert_same_rows(scaled_df, [(2.0, 0.0, None), (None, 2.0, None)])


def test_standardizer_includes_imputed_values_and_zeroes_constant_columns(spark):
    rows = [(1.0, 0.1, None), (None, 0.1, None), (3.0, 0.1, None)]
    df = create_small_dataframe(spark, rows, "x double, constant double, empty double")
    scaled_df = Standardizer(df.columns).fit(df).transform(df)
    assert column_values(scaled_df, "x", "x") == pytest.approx([-1.224745, 0, 1.224745])
    assert set(scaled_df.select("constant", "empty").collect()) == {(0.0, 0.0)}


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_unknown_categories_encode_as_all_zeros(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(
        "regiocast.features.encoding.MAX_BROADCAST_CATEGORIES", max_broadcast
    )
    schema = "id int, kind string, x double"
    train_df = create_small_dataframe(spark, [(1, "b ", 1.0), (2, "Z", 3.0)], schema)
    new_df = create_small_dataframe(
        spark, [(3, " b", None), (4, "B", 3.0), (5, None, 5.0)], schema
    )

    CategoryEncoder(["kind"]).fit(train_df).save(str(tmp_path / "categories"))
    encoded_df = CategoryNumbers.load(str(tmp_path / "categories")).transform(new_df)
    assert column_values(encoded_df, "category_no", "id") == [2, None, 0]

    encoder = MatrixBuilder(["kind"], ["x"]).fit(train_df)
    names = column_values(encoder.feature_names(spark), "feature", "feature_no")
    assert names == ["kind=Missing", "kind=Z", "kind=b", "x"]
    vectors = column_values(encoder.transform(new_df), "features", "id")
    assert [list(vec.toArray()) for vec in vectors] == [
        [0, 0, 1, 0],
        [0, 0, 0, 1],
        [1, 0, 0, 3],
    ]
    assert column_values(encoder.transform(new_df), "n_unknown", "id") == [0, 1, 0]
    with pytest.raises(TypeError, match="CategoryNumbers"):
        Rescale.load(str(tmp_path / "categories"))


def test_pipeline_with_custom_and_mllib_stages_round_trips(spark, tmp_path):
    rows = [("a", 1, None), ("a", 2, 2.0), ("a", 3, None), ("a", 4, 6.0)]
    df = create_small_dataframe(spark, rows, "region string, year int, x double")
    stages = [
        FreezeColumns(),
        SeriesFiller(["region"], "year"),
        CentreImputer(["x"]),
        RangeScaler(["x"]),
        Binarizer(threshold=0.75, inputCol="x", outputCol="high"),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "fitted"))
    reloaded = PipelineModel.load(str(tmp_path / "fitted"))
    result = reloaded.transform(df.selectExpr("*", "1 AS new"))
    expected = [
        ("a", 1, 0.5, 0.0),
        ("a", 2, 0.0, 0.0),
        ("a", 3, 0.5, 0.0),
        ("a", 4, 1.0, 1.0),
    ]
    assert_same_rows(result, expected)


def test_matrix_builder_supports_high_cardinality_columns(spark):
    df = spark.range(12_000).selectExpr(
        "id", "lpad(id, 5, '0') AS kind", "double(id) AS x"
    )
    [row] = (
        MatrixBuilder(["kind"], ["x"])
        .fit(df)
        .transform(df.where("id = 11000"))
        .collect()
    )
    assert isinstance(row.features, SparseVector) and len(row.features) == 12_002
    assert (
        row.features.indices.tolist() == [11_000, 12_001] and row.features[11_000] == 1
    )
