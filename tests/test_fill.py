"""Tests for gap filling and projection, checked against hand-computed values and pandas."""

import math
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from regiocast.operators import projection
from regiocast.operators.fill import AREAS, DIRECTIONS, FillRule, fill_gaps
from regiocast.panel import Panel
from regiocast.runtime import create_small_dataframe
from tests.support import assert_same_rows, column_values, get_executed_plan

PANEL = Panel(["region"], "year")
SCHEMA = "region string, year int, x double"


@pytest.mark.parametrize(
    ("fill", "descending", "expected"),
    [
        (FillRule(), False, [None, 10, 20, 30, 40, 40]),
        (FillRule(), True, [10, 10, 20, 30, 40, None]),
        (FillRule(limit=1), False, [None, 10, 20, None, 40, 40]),
        (FillRule("nearest"), False, [None, 10, 10, 40, 40, None]),
        (FillRule("carry"), False, [None, 10, 10, 10, 40, 40]),
        (FillRule("carry", "backward", limit=1), False, [10, 10, None, 40, 40, None]),
        (FillRule("carry", "both", limit=1), False, [10, 10, 10, 40, 40, 40]),
    ],
)
def test_fill_gaps_matches_hand_computed_values(spark, fill, descending, expected):
    series = [None, 10.0, math.nan, None, 40.0, None]
    df = create_small_dataframe(
        spark, [("a", year, x) for year, x in enumerate(series)], SCHEMA
    )
    filled_df = fill_gaps(df, PANEL, {"x": fill}, descending=descending)
    assert column_values(filled_df, "x", "year") == expected


def test_interpolation_matches_pandas_for_all_gap_patterns_and_rules(spark):
    years = [2010, 2011, 2014, 2015, 2017, 2020]
    values = [3.0, -1.0, 8.0, 8.5, 0.0, 2.0]
    patterns = product([True, False], repeat=len(years))
    wide = pd.DataFrame(
        {str(p): np.where(p, values, np.nan) for p in patterns}, index=years
    )
    rule_args = product(("linear", "axis"), DIRECTIONS, (None, 1, 2), AREAS)
    rules = {f"rule{i}": FillRule(*args) for i, args in enumerate(rule_args)}
    rows = [(region, year, wide.at[year, region]) for region in wide for year in years]
    df = create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", *[f"x AS {name}" for name in rules]
    )

    filled_pdf = fill_gaps(df, PANEL, rules).toArrow().to_pandas()

    for name, rule in rules.items():
        expected = wide.interpolate(
            "linear" if rule.method == "linear" else "index",
            limit=rule.limit,
            limit_direction=rule.direction,
            limit_area=rule.area,
        )
        actual = filled_pdf.pivot(index="year", columns="region", values=name)[
            wide.columns
        ]
        np.testing.assert_allclose(actual, expected, atol=1e-12, err_msg=str(rule))


def test_nearest_fill_breaks_ties_with_earlier_value(spark):
    df = create_small_dataframe(
        spark, [("a", 1, 1.0), ("a", 8, None), ("a", 9, 2.0)], SCHEMA
    )
    assert column_values(
        fill_gaps(df, PANEL, {"x": FillRule("nearest")}), "x", "year"
    ) == [1, 1, 2]


@pytest.mark.parametrize(
    ("kind", "moment"),
    [("date", date), ("timestamp", datetime), ("timestamp_ntz", datetime)],
)
def test_axis_interpolation_supports_dates_and_timestamps(spark, kind, moment):
    rows = [
        ("a", moment(2020, 1, day), x) for day, x in ((1, 0.0), (2, None), (5, 8.0))
    ]
    df = create_small_dataframe(spark, rows, f"region string, year {kind}, x double")
    assert column_values(
        fill_gaps(df, PANEL, {"x": FillRule("axis")}), "x", "year"
    ) == [0, 2, 8]


def test_strings_are_forward_filled_within_each_region(spark):
    rows = [
        ("a", 1, " x"),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 2, ""),
        ("b", 3, None),
    ]
    df = create_small_dataframe(spark, rows, "region string, year int, x string")
    filled_df = fill_gaps(df, PANEL, {"x": FillRule("carry")})
    assert column_values(filled_df, "x", "region", "year") == [" x", " x", None, "", ""]


def test_wide_panel_is_filled_in_one_shuffle(spark):
    columns = [f"m{i}" for i in range(470)]
    df = spark.range(936).selectExpr(
        "id div 3 AS region",
        "id % 3 AS year",
        *[
            f"IF(id % 3 = 1, NULL, double(id + {i})) AS {name}"
            for i, name in enumerate(columns)
        ],
    )
    filled_df = fill_gaps(df, PANEL, dict.fromkeys(columns, FillRule()))
    assert get_executed_plan(filled_df).count("Exchange") == 1
    assert all(
        row.m469 == 3 * row.region + row.year + 469 for row in filled_df.collect()
    )


def test_fill_rule_rejects_invalid_settings():
    for settings in (
        {"method": "spline"},
        {"direction": "up"},
        {"area": "all"},
        {"limit": 0},
    ):
        with pytest.raises(ValueError):
            FillRule(**settings)


def test_projection_preserves_base_year_share(spark):
    rows = [("a", 1, 100.0, 15.0), ("a", 2, 115.0, 99.0), ("a", 3, 130.0, None)]
    rows += [("no base", 3, 5.0, 1.0), ("empty", 1, 0.0, 0.0), ("ends", 1, 10.0, 4.0)]
    df = create_small_dataframe(
        spark, rows, "region string, year int, size double, x double"
    )
    order = ("region", "year")
    projected = projection.project_shares(df, PANEL, ["x"], "size", 1)
    assert column_values(projected, "x", *order) == pytest.approx(
        [15, 17.25, 19.5, None, 4, None]
    )
    full_horizon = projection.project_shares(df, PANEL, ["x"], "size", 1, must_reach=3)
    shares = create_small_dataframe(spark, [("a", 0.15)], "region string, x double")
    for result in (full_horizon, projection.apply_shares(df, PANEL, shares, "size")):
        assert column_values(result, "x", *order) == pytest.approx(
            [15, 17.25, 19.5, *[None] * 3]
        )


def test_partial_forecast_is_projected_unless_whole_horizon_is_required(spark):
    schema = "region string, year int, size double"
    history = create_small_dataframe(
        spark, [(name, 1, 10.0, 5.0) for name in "ab"], f"{schema}, part double"
    )
    forecasts = create_small_dataframe(spark, [("a", 2, 20.0), ("b", 3, 30.0)], schema)
    for whole_horizon_only, expected in ((False, [10, 15]), (True, [None, 15])):
        future = projection.extend_with_forecasts(
            history,
            forecasts,
            PANEL,
            ["part"],
            "size",
            whole_horizon_only=whole_horizon_only,
        )
        assert column_values(future, "part", "region") == expected


def test_forecast_rows_are_filled_from_history(spark):
    history = create_small_dataframe(
        spark,
        [("a", 1, 90.0, 45.0, 7.0, "old"), ("a", 2, 100.0, 40.0, None, None)]
        + [("merged away", 1, 5.0, 1.0, 1.0, "x")],
        "region string, year int, size double, part double, area double, province string",
    )
    forecasts = create_small_dataframe(
        spark,
        [
            ("a", 2, 999),
            ("a", 3, None),
            ("a", 4, 120),
            ("a", None, None),
            ("merged away", 3, 6),
        ],
        "region string, year int, size bigint",
    )
    assert_same_rows(
        projection.extend_with_forecasts(history, forecasts, PANEL, ["part"], "size"),
        [("a", 3, 110.0, 44.0, 7.0, "old"), ("a", 4, 120.0, 48.0, 7.0, "old")],
    )
    with pytest.raises(ValueError, match="no history"):
        projection.extend_with_forecasts(
            history.limit(0), forecasts, PANEL, ["part"], "size"
        )
