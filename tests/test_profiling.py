"""Edge-case tests for distributions, correlations, type audits and approximate aggregations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from regiocast.operators import casting, correlation, distribution
from regiocast.plans.care import approx_region_counts
from regiocast.plans.cleaning import impute_median_approx
from regiocast.plans.exploration import panel_summary
from regiocast.runtime import create_small_dataframe
from regiocast.sources.tables import table_path
from regiocast.vocabulary import KEY_FIGURES
from tests.brute_force import read_source_rows
from tests.support import (
    assert_same_rows,
    column_values,
    get_executed_plan,
    sample_dir,
    write_sources,
)


def values(spark, numbers):
    return create_small_dataframe(spark, [(number,) for number in numbers], "x double")


def test_histogram_includes_max_value_in_last_bin(spark):
    bins = distribution.histogram_by_bin_count(
        values(spark, [0.0, 1.0, 10.0, math.nan, None]), "x", 10
    )
    assert column_values(bins, "n_values", "bin_no") == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_constant_column_has_histogram_but_no_density(spark):
    df = values(spark, [-0.25, -0.25])
    assert_same_rows(
        distribution.histogram_by_bin_count(df, "x", 2),
        [(0, -0.75, -0.25, 0), (1, -0.25, 0.25, 2)],
    )
    assert_same_rows(
        distribution.histogram_by_bin_width(df, "x", 0.5), [(-1, -0.5, 0.0, 2)]
    )
    assert distribution.estimate_densities(df, "x", 10).isEmpty()
    assert distribution.histogram_by_bin_count(values(spark, [None]), "x", 2).isEmpty()


def test_density_returns_all_grid_points_with_extreme_outlier(spark):
    samples = np.append(np.random.default_rng(0).normal(size=3000), 5000.0)
    actual = (
        distribution.estimate_densities(values(spark, samples), "x", 50)
        .orderBy("point_no")
        .toPandas()
    )
    bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
    kernels = np.exp(
        -0.5 * ((actual.grid_value.to_numpy()[:, None] - samples) / bandwidth) ** 2
    )
    expected = kernels.mean(1) / (bandwidth * math.sqrt(2 * math.pi))
    assert list(actual.point_no) == list(range(50))
    np.testing.assert_allclose(
        actual.kernel_density, np.where(expected < 1e-12, 0, expected)
    )


def test_correlations_use_complete_pairs_and_handle_constant_columns(spark):
    pdf = pd.DataFrame(
        {
            "label": [1.0, 2.0, 4.0, 8.0, math.nan, math.nan],
            "gappy": [9.0, math.nan, 3.0, 1.0, 5.0, 2.0],
            "constant_with_label": [0.1, 0.1, 0.1, math.nan, 7.0, 2.0],
            "apart": [math.nan] * 4 + [1.0, 3.0],
        }
    )
    df = create_small_dataframe(
        spark, pdf.to_numpy(), ", ".join(f"{name} double" for name in pdf)
    )
    pair_counts = pdf.notna().T.astype(int) @ pdf.notna().astype(int)
    corr = pdf.corr()
    expected = [
        (
            a,
            b,
            None if math.isnan(corr.at[a, b]) else corr.at[a, b],
            pair_counts.at[a, b],
        )
        for a in pdf
        for b in pdf
    ]
    assert_same_rows(correlation.pairwise_correlations(df, df.columns), expected)
    strong_corr_df = correlation.strong_correlations(df, df.columns, "label")
    assert column_values(strong_corr_df, "column_name", "place") == ["gappy", "label"]
    assert correlation.pairwise_correlations(df, []).isEmpty()


def test_wide_panel_correlation_does_not_explode_rows(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(300, 470)) + rng.normal(size=(300, 1))
    data[rng.random(data.shape) < 0.2] = np.nan
    pdf = pd.DataFrame(data).add_prefix("m.")
    actual = correlation.pairwise_correlations(spark.createDataFrame(pdf), list(pdf))
    assert "Generate" not in get_executed_plan(actual.where("column_a = 'm.0'"))
    matrix = actual.toArrow().to_pandas().pivot(index="column_a", columns="column_b")
    non_null = pdf.notna().astype(int)
    np.testing.assert_allclose(
        matrix.r.loc[list(pdf), list(pdf)], pdf.corr(), atol=1e-12
    )
    np.testing.assert_array_equal(
        matrix.n_pairs.loc[list(pdf), list(pdf)], non_null.T @ non_null
    )
    np.testing.assert_array_equal(matrix.r, matrix.r.T)


@pytest.mark.parametrize("partitions", [1, 7])
def test_incomplete_pairs_do_not_affect_correlation(spark, partitions):
    rows = [(0.1, 1e9 + i % 5, float(i), None) for i in range(40)]
    rows += [(7.0, -1e15, None, 1.0), (math.pi, 3e14, math.nan, None)]
    df = create_small_dataframe(
        spark, rows, "level double, huge double, x double, once double"
    )
    actual = correlation.pairwise_correlations(df.repartition(partitions), df.columns)
    corr = {(row.column_a, row.column_b): row.r for row in actual.collect()}
    assert (
        corr["level", "x"]
        is corr["x", "level"]
        is corr["once", "huge"]
        is corr["once", "x"]
        is None
    )
    expected = np.corrcoef(np.arange(40) % 5, np.arange(40))[0, 1]
    assert corr["huge", "x"] == corr["x", "huge"] == pytest.approx(expected, rel=1e-6)


def test_cast_to_double_accepts_only_numeric_strings(spark):
    df = create_small_dataframe(
        spark, [("\t-2.5 ", "1"), (None, " n.v.t.")], "good string, bad string"
    )
    assert_same_rows(
        casting.cast_text_to_double(df, ["good"]), [(-2.5, "1"), (None, " n.v.t.")]
    )
    with pytest.raises(
        SparkRuntimeException, match="Column bad is not numeric: 'n.v.t.'"
    ):
        casting.cast_text_to_double(df, ["bad"]).collect()


def test_downcast_audit_at_type_boundaries(spark):
    rows = [(-128, 0, 0, 0.5), (127, 128, 2**31, 0.1)]
    audit = casting.audit_downcasts(
        create_small_dataframe(spark, rows, "a bigint, b int, c bigint, d double")
    )
    assert_same_rows(
        audit.select("column_name", "narrow_type", "n_changed"),
        [
            ("a", "tinyint", 0),
            ("b", "smallint", 0),
            ("c", "bigint", 0),
            ("d", "float", 1),
        ],
    )


def test_panel_summary_handles_empty_input(spark, tmp_path):
    [summary] = panel_summary(spark, write_sources(tmp_path, key_figures=[])).collect()
    assert (summary.n_rows, summary.n_regions, summary.periods) == (0, 0, "")
    assert (summary.n_sparse_columns, summary.max_label) == (0, None)


def test_approx_distinct_counts_are_within_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    groups = pd.read_parquet(table_path(data_dir, "care_use")).groupby(
        ["jaar", "typemaatwerkarrangement"]
    )
    actual = approx_region_counts(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for year, care_type, n_rows, *estimates in actual:
        group = groups.get_group((year, care_type))
        exact_counts = [
            group[name].str.strip().nunique() for name in ("codering", "gemeentenaam")
        ]
        assert n_rows == len(group)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_approx_distinct_counts(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    rows = read_source_rows(data_dir, "care_use")
    with_duplicates = approx_region_counts(
        spark, write_sources(tmp_path, care_use=rows[::-1] + rows)
    )
    baseline = approx_region_counts(spark, data_dir)
    assert_same_rows(with_duplicates.drop("n_rows"), baseline.drop("n_rows").toArrow())


def test_saved_panel_is_imputed_with_approx_medians(spark, store):
    data_dir = sample_dir("odd")
    panel = pd.read_parquet(table_path(data_dir, "key_figures")).set_index("id")
    report = impute_median_approx(spark, data_dir, store).collect()
    imputed = (
        store.load_latest("df_median_filled_")
        .table.toArrow()
        .to_pandas()
        .set_index("id")
    )
    assert {row.column_name for row in report} == set(KEY_FIGURES)
    for name, n_known, n_filled, median in report:
        observed = panel[name].dropna()
        if observed.empty:
            assert (n_known, n_filled, median) == (0, 0, None)
        else:
            assert (n_known, n_filled) == (len(observed), len(panel) - len(observed))
            assert max((observed < median).mean(), (observed > median).mean()) <= 0.51
            assert imputed[name].reindex(panel.index).equals(panel[name].fillna(median))
