"""Tests for column expressions on typical and edge-case values."""

import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from regiocast.functions import numbers, periods, regions, text
from regiocast.functions.draws import key_random_int
from regiocast.functions.sql import double_literal, quote, text_literal
from regiocast.runtime import create_small_dataframe


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        assert dict(df.select("x", column_fn(col("x"))).collect()) == cases

    return assert_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    full_width = chr(0x3000)
    nbsp = chr(0xA0)
    zero_width = chr(0x200B)
    cases = {
        f" \t{full_width}a b{nbsp} \n": "a b",
        "  ": "",
        None: None,
        zero_width: zero_width,
    }
    check(text.strip, cases)


def test_slugs_preserve_punctuation_and_nulls(check):
    check(text.slug, {"Paar, met Kind(eren) ": "paar,_met_kind(eren)_", None: None})
    check(
        lambda x: text.slugify_pair(x, lit("MANNEN")), {"A b": "a_b_mannen", None: None}
    )


def test_name_normalization_matches_for_strings_and_columns(check):
    renames = {"Flat_48": "Stroom_Flat", "Oud_3": "over_14"}
    cases = {
        "BouwjaarVoor2000_45": "bouwjaarvoor2000",
        "Code_1gemeente": "code1gemeente",
        "Flat_48": "stroomflat",
        "Oud_3": "over",
        "12": "",
    }
    assert {raw: text.normalize_name(raw, renames) for raw in cases} == cases
    check(lambda x: text.normalize_name_column(x, renames), cases)


def test_year_parsing_requires_exactly_four_digits(check):
    check(
        periods.year_of,
        {"2019": 2019, "2019*": None, "2019\n": None, " 2019": None, "": None},
    )
    check(
        periods.closing_year,
        {"2020 tot 2025": 2025, "2021": 2021, "Gehele looptijd": None},
    )


def test_parses_half_year_periods(check):
    check(
        periods.half_year_number, {"2e halfjaar 2019": 201902, "2019": None, None: None}
    )
    check(
        periods.period_grain,
        {"1e halfjaar 2019": "halfjaar", "2019": "jaar", None: "jaar"},
    )


def test_horizon_rounding_and_timestamp_formatting():
    years = (2020, 2023, 2025, 2026)
    assert [periods.ceil_to_multiple(year, 5) for year in years] == [
        2020,
        2025,
        2025,
        2030,
    ]
    assert (
        periods.format_minute_timestamp(datetime(2020, 3, 1, 9, 5, 30))
        == "202003010905"
    )


def test_whole_number_rounds_half_to_even(check):
    check(
        numbers.whole_number, {0.5: 0, 1.5: 2, 2.5: 2, -3.5: -4, None: None}, "double"
    )


def test_parses_numeric_strings(check):
    check(
        numbers.parse_comma_decimal,
        {"12,5": 12.5, "7": 7.0, "1.5": None, ",5": None, ".": None},
    )
    integer_cases = {"12": 12, "-1": None, "9" * 30: None}
    check(lambda x: numbers.parse_as(x, numbers.DIGITS, "bigint"), integer_cases)


def test_weighted_sum_handles_many_columns_with_special_characters(spark):
    columns = [f"a.b (c, {i})" for i in range(600)]
    df = spark.range(1).selectExpr(*[f"2 AS {quote(name)}" for name in columns])
    assert (
        df.select(numbers.weighted_sum(dict.fromkeys(columns, -0.5), 1.0)).first()[0]
        == -599
    )


def test_region_classification(check):
    level_cases = {"GM1": "gemeente", "WK1": "wijk", "BU1": "buurt"}
    level_cases |= dict.fromkeys(["NL0", "gm1", None])
    check(regions.region_level, level_cases)
    single_region_cases = {
        "X (CR)": False,
        "ACRE": True,
        "Nederland": False,
        None: None,
    }
    check(lambda x: regions.is_single_region(x, ["(CR)"]), single_region_cases)
    with pytest.raises(ValueError, match="provincie"):
        regions.is_level(col("x"), "provincie")


def test_key_random_int_ignores_trailing_whitespace(check):
    expected = int(hashlib.md5(b"42|GM17").hexdigest()[:8], 16)
    check(lambda _: key_random_int(42, ["x"]), {"GM17": expected, "GM17  \t": expected})


def test_sql_literals_round_trip(spark):
    strings = ["it's", "back\\slash\\", "${spark.app.name}", "line\nbreak", "%_"]
    doubles = [0.1, -1e-300, 1e22, math.inf, -math.inf, None]
    literals = [*map(text_literal, strings), *map(double_literal, doubles)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [*strings, *doubles]
