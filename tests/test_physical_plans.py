"""Tests that physical plans scale: minimal shuffles, pruned scans and no Python UDFs."""

import re

import pytest

from regiocast.plans import (
    care,
    districts,
    exploration,
    history,
    households,
    ingest,
    series,
)
from regiocast.runtime import session_settings
from tests.support import assert_same_rows, get_executed_plan, sample_dir, write_sources


@pytest.fixture
def plan_of(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with session_settings(spark, settings):
        yield lambda job, *args: get_executed_plan(
            job(spark, sample_dir("sf0.001"), *args)
        )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (exploration.mean_age, 0),
        (exploration.preview_rows, 0),
        (exploration.target_correlation, 1),
        (care.municipal_care_use, 1),
        (households.postcode_household_pivot, 1),
        (history.municipal_levies, 1),
        (districts.neighbourhood_rollup, 1),
        (ingest.source_page_audit, 1),
        (series.interpolate_linear, 1),
        (series.extend_by_spine, 1),
        (series.project_by_ratio, 1),
        (series.backtest_projection, 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, job, shuffles):
    plan = plan_of(job)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of(care.municipal_care_use)
    assert "StringStartsWith(codering,GM)" in plan
    assert "EqualTo(typemaatwerkarrangement,Hulp bij het huishouden)" in plan


def test_history_prunes_unused_sources_and_columns(plan_of):
    plan = plan_of(history.assemble_history, ["ongehuwd", "popwerkloosheid"])
    assert not re.search("levies|households|gescheiden|popgemeenten|Broadcast", plan)


@pytest.mark.parametrize("job", [series.extend_by_spine, series.interpolate_linear])
def test_forward_and_backward_windows_share_one_sort(plan_of, job):
    assert plan_of(job).count("Sort [") == 1


def test_interpolation_parallelism_scales_with_panel_size(spark, tmp_path, monkeypatch):
    rows = [
        {
            "codering": f"GM{region}",
            "jaar": year,
            "mannen": None if year == 1 else float(year),
        }
        for region in range(1000)
        for year in range(3)
    ]
    data_dir = write_sources(tmp_path, key_figures=rows)
    monkeypatch.setattr("regiocast.operators.fill.CELLS_PER_TASK", 48 * 100)
    filled_df = series.interpolate_linear(spark, data_dir)
    by_partition = filled_df.selectExpr(
        "spark_partition_id() AS task", "mannen"
    ).groupBy("task")
    assert (
        max(count for _, count in by_partition.agg({"mannen": "count"}).collect()) < 200
    )
    expected = [(row["codering"], row["jaar"], float(row["jaar"])) for row in rows]
    assert_same_rows(filled_df.select("codering", "jaar", "mannen"), expected)
    assert get_executed_plan(filled_df.select("mannen")).count("Exchange") == 1
