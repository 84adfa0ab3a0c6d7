"""Edge-case tests for the assembly jobs, using small hand-written inputs."""

import math
from datetime import datetime

from regiocast.plans.care import merge_revised_figures
from regiocast.plans.future import build_forecast_inputs
from regiocast.plans.households import (
    ALL_PERSONS,
    crosswalk_fanout,
    municipal_households,
)
from regiocast.sources.tables import SCHEMAS
from tests.support import assert_same_rows, write_sources


def test_postcode_is_counted_once_per_municipality(spark, tmp_path):
    regions = [("BU1", "A"), (" BU2", "A\t"), ("BU3", "B"), ("WK4", "C")]
    key_figures = [
        {
            "codering": code,
            "jaar": 2019,
            "gemeentenaam": name,
            "meestvoorkomendepostcode": "12 ",
        }
        for code, name in regions
    ]
    persons_row = ("12", "2019", "TOTAAL mannen en vrouwen", "Totaal personen", 100.0)
    households = [dict(zip(SCHEMAS["households"], persons_row))]
    data_dir = write_sources(tmp_path, key_figures=key_figures, households=households)

    for fan_out, total_a in ((False, 100.0), (True, 200.0)):
        totals = municipal_households(spark, data_dir, per_neighbourhood=fan_out)
        assert_same_rows(
            totals.select("gemeentenaam", ALL_PERSONS), [("A", total_a), ("B", 100.0)]
        )
    assert_same_rows(
        crosswalk_fanout(spark, data_dir),
        [("A", 2019, 2, 1, 1, 100.0, 200.0), ("B", 2019, 1, 1, 1, 100.0, 100.0)],
    )


def test_build_forecast_inputs_edge_cases(spark, tmp_path):
    single_person = "Eenpersoonshuishouden"
    sources = {
        "municipalities": [("GM1 ", "ACRE "), ("GM2", None), ("GM3", "X (CR)")],
        "household_forecast": [
            *[("ACRE", "2020", "Prognose", single_person, 0.0025)] * 2,
            ("ACRE", "2021", "Prognose", single_person, math.nan),
            ("ACRE", "2022", "Ondergrens", single_person, 1.0),
            ("ACRE", "2023*", "Prognose", single_person, 1.0),
            ("ACRE", "2025", "Prognose", "Paar", 1.0),
            ("ACRE", "2026", "Prognose", single_person, 1.0),
            ("X (CR)", "2020", "Prognose", single_person, 1.0),
            (None, "2020", "Prognose", single_person, 1.0),
        ],
        "population_forecast": [
            ("ACRE", "2020 tot 2025", value) for value in (1.5, math.nan, 2.5)
        ],
    }
    tables = {
        name: [dict(zip(SCHEMAS[name], row)) for row in sources[name]]
        for name in sources
    }
    assert_same_rows(
        build_forecast_inputs(spark, write_sources(tmp_path, **tables)),
        [
            ("GM1", 2020, "ACRE", 4, None, None),
            ("GM1", 2021, "ACRE", 0, None, None),
            ("GM1", 2025, "ACRE", None, None, 2500),
            ("GM2", None, None, None, None, None),
            ("GM3", None, "X (CR)", None, None, None),
        ],
    )


def test_merge_outcome_depends_on_measure_values(spark, tmp_path):
    figures = [
        ("withdrawn", 2017, 2018, 5.0),
        ("withdrawn", 2017, 2019, None),
        ("still unknown", 2017, 2018, None),
        ("still unknown", 2017, 2019, math.nan),
        ("new", 2017, 2019, 1.0),
        ("other year", 2016, 2017, 1.0),
    ]
    shared_keys = {"perioden": "p", "typemaatwerkarrangement": "t"}
    care_use = [
        {
            **shared_keys,
            "id": row_id,
            "codering": code,
            "jaar": year,
            "clienten": clients,
        }
        | {"gepubliceerd_op": datetime(published_year, 1, 1)}
        for row_id, (code, year, published_year, clients) in enumerate(figures)
    ]
    merged_df = merge_revised_figures(spark, write_sources(tmp_path, care_use=care_use))
    expected = [(1, "updated"), (3, "unchanged"), (4, "inserted"), (5, "unchanged")]
    assert_same_rows(merged_df.select("id", "outcome"), expected)
