"""Tests for ingesting JSON pages, delimited files and yearly extracts."""

import math
from collections import Counter, defaultdict

import pytest

from regiocast.plans import ingest
from regiocast.runtime import create_small_dataframe
from regiocast.sources.delimited import read_csv, write_csv
from regiocast.sources.pages import BadPageError, PageLayout
from tests import brute_force
from tests.support import assert_same_rows, sample_dir, write_sources

SAMPLES = ["sf0.01", "odd"]


def write_source_pages(data_dir, bodies):
    pages = [
        {"page_id": i, "jaar": 2019, "body": body} for i, body in enumerate(bodies)
    ]
    return write_sources(data_dir, source_pages=pages * 2)


@pytest.mark.parametrize("sample", SAMPLES)
def test_page_ingestion_matches_reference_json_parser(spark, store, sample):
    data_dir = sample_dir(sample)
    audit_rows = []
    rows = []
    counts = Counter()
    null_counts = Counter()
    years = defaultdict(set)
    for page, status, num_records, collision, records in brute_force.read_pages(
        data_dir
    ):
        audit_rows.append(
            (page["page_id"], page["jaar"], status, num_records, collision)
        )
        for record_no, record in enumerate(records, start=1):
            dimensions = (
                record["Codering_3"].strip(),
                record["Gemeentenaam_1"].strip(),
            )
            measure_names = ingest.HOUSING_LAYOUT.measures
            measures = [brute_force.measure(record, name) for name in measure_names]
            rows.append(
                (page["page_id"], record_no, page["jaar"], *dimensions, *measures)
            )
            for raw_name, value in record.items():
                key = (page["jaar"], raw_name, brute_force.field_name(raw_name))
                counts[key] += 1
                null_counts[key] += value is None
                years[key[2]].add(page["jaar"])
    all_years = set.union(*years.values())
    drift = [
        (*key, counts[key], null_counts[key], years[key[2]] == all_years)
        for key in counts
    ]

    assert_same_rows(ingest.source_page_audit(spark, data_dir), audit_rows)
    assert_same_rows(ingest.ingest_source_pages(spark, data_dir, store), rows)
    assert_same_rows(ingest.source_schema_drift(spark, data_dir), drift)
    saved_df = store.load_latest("df_source_records_").table
    assert set(years) < set(saved_df.columns).union(
        *(row.other_fields for row in saved_df.collect())
    )
    skipped_pages = [
        audit_row for audit_row in audit_rows if audit_row[2] not in ("ok", "empty")
    ]
    assert store.load_latest("df_skipped_pages_").n_rows == len(skipped_pages)


def test_page_audit_classifies_edge_cases(spark, tmp_path):
    # Synthetic page bodies, most of them intentionally malformed.
    malformed = [
        "",
        "null",
        "[]",
        '[{"value":[]}]',
        '{"value":[]} x',
        '{"value":[]}{"value":[]}',
    ]
    malformed += ['{"value":[1]}', '{"value":[null]}', '{"value":{}}', '{"Value":[]}']
    malformed += [
        '{"value":[{"a":NaN}]}',
        '{"value":[{"a":1}]',
        '{"value":[]},"length":1}',
    ]
    malformed += ['{"value":[]},"more":1', "{'value':[]}"]
    cases = dict.fromkeys(malformed, ("malformed", None, None)) | {
        None: ("missing", None, None),
        ' {"value": [] }\n': ("empty", 0, None),
        '{"value":[{},{"A_1":1},{"A_2":1}]}': ("ok", 3, None),
        '{"value":[{"z":1,"z":2},{"B_1":1,"b":2}]}': ("collision", 2, "b"),
    }
    expected = [
        (page_id, 2019, *result) for page_id, result in enumerate(cases.values())
    ]
    assert_same_rows(
        ingest.source_page_audit(spark, write_source_pages(tmp_path, cases)), expected
    )


def test_schema_drift_counts_years_with_only_empty_records(spark, tmp_path):
    bodies = {2018: '{"value":[{}]}', 2019: '{"value":[{"Size_1":null}]}'}
    pages = [
        {"page_id": year, "jaar": year, "body": body} for year, body in bodies.items()
    ]
    drift_df = ingest.source_schema_drift(
        spark, write_sources(tmp_path, source_pages=pages)
    )
    assert_same_rows(drift_df, [(2019, "Size_1", "size", 1, 1, False)])


def test_measure_parsing_unknown_fields_and_strict_mode(spark, store, tmp_path):
    # Synthetic records covering each value type, plus an intentionally truncated page.
    values = [
        "12000000.5",
        '"\\t -7.25 "',
        '" ."',
        "true",
        "null",
        '"1,5"',
        '"NaN"',
        '"5d"',
    ]
    records = ",".join(
        f'{{"Old_7":{value},"Remark_2":"ok","Jaar_9":3}}' for value in values
    )
    data_dir = write_source_pages(tmp_path, [f'{{"value":[{records}]}}', '{"value":['])
    layout = PageLayout(measures=["size"], renames={"Old_7": "Size"})

    with pytest.raises(BadPageError, match="Page 1 .* malformed"):
        ingest.ingest_source_pages(spark, data_dir, store, layout, strict=True)
    assert store.snapshot_names() == []

    sizes = [12000000.5, -7.25, *[None] * 6]
    expected = [
        (0, record_no, 2019, size) for record_no, size in enumerate(sizes, start=1)
    ]
    assert_same_rows(
        ingest.ingest_source_pages(spark, data_dir, store, layout), expected
    )
    saved_df = store.load_latest("df_source_records_").table
    assert all(
        row.other_fields == {"remark": "ok", "jaar": "3"} for row in saved_df.collect()
    )


def test_page_ingestion_has_no_field_count_limit(spark, store, tmp_path):
    fields = ",".join(f'"F{i}x":{i}' for i in range(10_001))
    ingest.ingest_source_pages(
        spark, write_source_pages(tmp_path, [f'{{"value":[{{{fields}}}]}}']), store
    )
    assert (
        len(store.load_latest("df_source_records_").table.first().other_fields)
        == 10_001
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_export_ingestion_matches_reference_csv_parser(spark, store, sample):
    data_dir = sample_dir(sample)
    valid_rows = []
    rejected_rows = []
    for file in brute_force.read_source_rows(data_dir, "csv_exports"):
        for line_no, fields in brute_force.parse_export_lines(file["content"]):
            if len(fields) == 6:
                integers = [brute_force.try_cast(int, field) for field in fields[3:5]]
                rate = brute_force.try_cast(float, fields[5].replace(",", "."))
                valid_rows.append(
                    (file["file_id"], line_no, *fields[:3], *integers, rate)
                )
            else:
                rejected_rows.append((file["file_id"], line_no))
    assert_same_rows(
        ingest.ingest_semicolon_exports(spark, data_dir, store), valid_rows
    )
    rejected_df = store.load_latest("df_rejected_lines_").table
    assert_same_rows(rejected_df.select("file_id", "line_no"), rejected_rows)


def test_export_ingestion_handles_quoting_and_rejects_malformed_lines(
    spark, store, tmp_path
):
    # Synthetic file whose last lines are intentionally malformed.
    long_text = '""; ' * 20_000
    lines = [
        "header",
        '"a;""b""";; c\\;"2019";007;1,50',
        "",
        f'"{long_text}";"";x;19;-1;1.5',
    ]
    lines += ['a;b;"open;2019;1;1', "a;b;c;2019;1", "a;b;c;2019;1;1;", " "]
    files = [
        {"file_id": 1, "content": "\r\n".join(lines)},
        {"file_id": 2, "content": ""},
    ]
    data_dir = write_sources(tmp_path, csv_exports=[*files, {"file_id": 3}])
    assert_same_rows(
        ingest.ingest_semicolon_exports(spark, data_dir, store),
        [
            (1, 2, 'a;"b"', None, " c\\", 2019, 7, 1.5),
            (1, 4, '"; ' * 20_000, None, "x", None, None, None),
        ],
    )
    rejected_df = store.load_latest("df_rejected_lines_").table.select(
        "line_no", "line"
    )
    assert_same_rows(rejected_df, enumerate(lines[4:], start=5))


def test_csv_round_trips_strings_and_numbers(spark, tmp_path):
    # Synthetic strings covering the cases that CSV writers often fail to preserve.
    strings = [
        None,
        "",
        " ",
        "\t a ",
        '"',
        '""',
        "a,b",
        "x\ny",
        "x\r\ny",
        "x\r",
        "\n",
        "\\",
        '\\"',
    ]
    strings += ["\\N", "null", "#", "caf\xe9\xa0", "a\0b"]
    numbers = [0.1, -0.0, 1e-320, 1.7976931348623157e308, math.nan, None]
    rows = [
        (text, numbers[i % len(numbers)], i, text) for i, text in enumerate(strings)
    ]
    schema = "first string, x double, id int, last string"
    output_dir = tmp_path / "export"

    write_csv(create_small_dataframe(spark, rows, schema), str(output_dir))

    expected = [(first, None if x != x else x, i, last) for first, x, i, last in rows]
    assert read_csv(spark, str(output_dir), schema).orderBy("id").collect() == expected
    assert all(
        part.read_text().startswith("first,x,id,last\n")
        for part in output_dir.glob("*.csv")
    )
