"""Job tests on a synthetic two-municipality dataset with hand-calculated expected values."""

from datetime import datetime

import pytest

from regiocast.plans import care, districts, exploration, future, history, series
from regiocast.plans.households import ALL_PERSONS
from regiocast.sources.tables import SCHEMAS
from regiocast.vocabulary import HOUSEHOLD_HELP
from tests.support import assert_same_rows, write_sources

KEYS = ["codering_regio", "jaar"]


def rows_to_dicts(table_or_columns, *rows):
    columns = SCHEMAS.get(table_or_columns) or table_or_columns.split()
    return [dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    observations = [
        (2018, "GM1", "2018", 10.0, 1),
        (2019, "GM1 ", "2019", 30.0, 9),
        (2019, "GM1", "2019", 99.0, 2),
        (2019, "GM2", "2019", 50.0, 1),
        (2019, "GM3", "2019", None, 1),
        (2019, "WK1", "2019", 4.0, 1),
        (2019, "WK1", "1e halfjaar 2019", 2.0, 1),
        (2019, "WK1", "2e halfjaar 2019", 6.0, 1),
        (2019, "WK2", "2e halfjaar 2019", 1.0, 1),
    ]
    care_use = [
        (
            row_id,
            year,
            code,
            "",
            period,
            HOUSEHOLD_HELP,
            value,
            value,
            datetime(2020, 1, day),
        )
        for row_id, (year, code, period, value, day) in enumerate(observations)
    ]
    single_person_labels = "Prognose", "Eenpersoonshuishouden"
    return write_sources(
        tmp_path_factory.mktemp("country"),
        care_use=rows_to_dicts("care_use", *care_use),
        key_figures=rows_to_dicts(
            "codering jaar gemeentenaam aantalinwoners mannen clientenrelatief "
            "meestvoorkomendepostcode",
            ("GM1", 2018, "A ", 100.0, 40.0, 1.0),
            ("GM1", 2019, "A", 200.0, 100.0, 3.0),
            ("GM2", 2019, "B", 300.0, 30.0, 7.0),
            ("WK1", 2019, "A", 40.0, None, None),
            ("BU1", 2019, "A", None, None, None, "12"),
        ),
        households=rows_to_dicts(
            "households",
            ("12", "2019", "Totaal mannen en vrouwen", "Totaal personen", 70.0),
        ),
        population=rows_to_dicts(
            "popregios popperioden poptotalebevolking",
            *[("A", "2019", 210.0)] * 2,
            ("B (gemeente)", "2019", 1.0),
            ("Nederland", "2019", 1.0),
            ("A", "2018*", 1.0),
        ),
        levies=rows_to_dicts("levies", *[("B", "2019", "Rioolheffing", 4.0, 1.0)] * 2),
        municipalities=rows_to_dicts(
            "municipalities", ("GM1", "A"), ("GM2", "B"), ("GM9", "A")
        ),
        household_forecast=rows_to_dicts(
            "household_forecast",
            *[
                ("A", year, *single_person_labels, 0.05)
                for year in ("2019", "2020", "2025")
            ],
            ("B", "2020", *single_person_labels, 0.06),
        ),
        population_forecast=rows_to_dicts("population_forecast", ("A", "2025", 0.5)),
        boundaries=rows_to_dicts(
            "boundaries", ("WK1", 2019, b"\x01"), ("WK1", 2018, b"\x02")
        ),
        run_logs=rows_to_dicts(
            "log_id file_name", *enumerate(["x_2", "x_10", "x_2", "y", None], 1)
        ),
    )


def test_history_joins_on_region_code_and_name(spark, country):
    columns = ["clienten", "aantalinwoners", ALL_PERSONS, "poptotalebevolking"]
    assert_same_rows(
        history.build_history(spark, country).select(
            *KEYS, *columns, "rioolheffing_euroinwoner"
        ),
        [
            ("GM1", 2018, 10.0, 100.0, None, None, None),
            ("GM1", 2019, 30.0, 200.0, 70.0, 210.0, None),
            ("GM2", 2019, 50.0, 300.0, None, None, 8.0),
            ("GM3", 2019, None, None, None, None, None),
        ],
    )
    district_df = history.build_district_history(spark, country).select(*KEYS, *columns)
    assert_same_rows(district_df, [("WK1", 2019, 4.0, 40.0, 70.0, 210.0)])
    population_df = history.municipal_population(spark, country)
    assert_same_rows(
        population_df.select(population_df.columns[:3]), [("A", 2019, 210.0)]
    )


def test_source_match_and_panel_profile_reports(spark, country):
    assert_same_rows(
        history.source_match_report(spark, country).where("jaar = 2019").drop("jaar"),
        [
            ("key_figures", 3, 2, 2 / 3, "GM3"),
            ("households", 3, 1, 1 / 3, "GM2"),
            ("population", 3, 1, 1 / 3, "GM2"),
            ("levies", 3, 1, 1 / 3, "GM1"),
        ],
    )
    profile_df = history.panel_profile_report(spark, country).where(
        "column_name = 'aantalinwoners'"
    )
    assert_same_rows(
        profile_df, [("aantalinwoners", 4, 3, 1, 0.25, False, 100.0, 300.0, 1.0, True)]
    )


def test_panel_extension_strategies(spark, country):
    columns = [*KEYS, "aantalinwoners", "mannen"]
    assert_same_rows(
        future.extend_panel(spark, country).select(columns),
        [
            ("GM1", 2020, 350.0, 175.0),
            ("GM1", 2025, 500.0, 250.0),
            ("GM2", 2020, 300.0, 30.0),
        ],
    )
    assert_same_rows(
        future.extend_panel(
            spark, country, extension=future.ExtensionConfig(2018)
        ).select(columns),
        [
            ("GM1", 2020, 350.0, 140.0),
            ("GM1", 2025, 500.0, 200.0),
            ("GM2", 2020, 300.0, None),
        ],
    )
    assert_same_rows(
        future.extend_panel_to_horizon(spark, country).select(columns),
        [
            ("GM1", 2019, 300.0, 150.0),
            ("GM1", 2020, 400.0, 200.0),
            ("GM1", 2025, 500.0, 250.0),
            ("GM2", 2020, 300.0, None),
        ],
    )


def test_districts_by_half_year(spark, country):
    half_years_df = districts.build_district_half_years(spark, country)
    assert_same_rows(
        half_years_df.select(*KEYS, "periodennum", "clienten", "aantalinwoners"),
        [("WK1", 2019, 201901, 2.0, 40.0), ("WK1", 2019, 201902, 6.0, 40.0)],
    )
    assert_same_rows(
        districts.district_map_table(spark, country),
        [("WK1", 2019, 201901, 0.05, "01"), ("WK1", 2019, 201902, 0.15, "01")],
    )


def test_subtables_count_deduplicated_cells(spark, country):
    result_df = care.care_use_subtables(spark, country).where("jaar = 2019")
    assert_same_rows(
        result_df.select("grain", "n_cells", "n_regions", "n_missing", "clienten"),
        [("jaar", 3, 3, 1, 80.0), ("jaar", 1, 1, 0, 4.0), ("halfjaar", 3, 2, 0, 9.0)],
    )


def test_scatter_bins_span_labelled_rows(spark, country):
    result_df = exploration.label_scatter_bins(spark, country, bins=2)
    assert_same_rows(
        result_df.where("column_name = 'aantalinwoners'").drop("column_name"),
        [(2018, 0, 1, 100.0, 1.0, 0.0), (2019, 1, 2, 250.0, 5.0, 2.0)],
    )


def test_ratio_stability_backtest_and_spine_extension(spark, country):
    men_filter = "measure_name = 'mannen'"
    assert_same_rows(
        series.ratio_stability(spark, country).where(men_filter),
        [("GM1", "mannen", 2, 0.45, 0.0025), ("GM2", "mannen", 1, 0.1, 0.0)],
    )
    errors_df = series.backtest_projection(spark, country).where(men_filter)
    assert_same_rows(errors_df, [("mannen", 1, 1, 20.0, 60.0)])
    future_df = series.extend_by_spine(spark, country, years_ahead=1).where("is_future")
    assert_same_rows(
        future_df.select("codering", "jaar", "mannen"),
        [
            ("GM1", 2020, 100.0),
            ("GM2", 2020, 30.0),
            ("WK1", 2020, None),
            ("BU1", 2020, None),
        ],
    )
