"""Tests for reading raw CSV, JSON and Parquet extracts. All corruption is synthetic."""

import gzip
import json
import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from regiocast.plans import stages
from regiocast.plans.forecasting import run
from regiocast.plans.history_sql import HISTORY_PANEL
from regiocast.sources.extracts import Extract, UnreadableExtractError, read_extracts
from regiocast.sources.tables import DataFolder, read_table
from tests.support import assert_same_rows, run_sql, sample_dir


def land(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return [
        Extract(str(folder / name), year) for year, name in enumerate(files, start=2018)
    ]


def test_unions_yearly_extracts_with_schema_drift(spark, tmp_path):
    files = {
        "a.json": '{"Code_1": "a", "Koop_4": 1, "Weg_5": 2}',
        "b.json": '{"odata.metadata": "x", "value": [{"Code_2": "a", "Eigen_4": " 1.5"}]}',
    }
    extracts = [*land(tmp_path, files), Extract(str(tmp_path / "absent.json"), 2020)]
    renames, skipped = {"Koop_4": "Eigen"}, []

    with pytest.raises(UnreadableExtractError, match="absent.json"):
        read_extracts(spark, extracts, "jaar", renames)
    union_df = read_extracts(
        spark, extracts, "jaar", renames, on_unreadable=skipped.append
    )

    assert union_df.columns == ["code", "eigen", "jaar", "weg"]
    assert_same_rows(union_df, [("a", 1.0, 2018, 2), ("a", 1.5, 2019, None)])
    assert [error.extract.period for error in skipped] == [2020]


def test_text_formats_are_parsed_losslessly(spark, tmp_path):
    files = {
        "a.csv": '\ufeffCode_1;Waarde_2;Op_3\r\n" 007;""x""\t";1,5;2020-01-02 03:04:05.000006\r\n'
        '"";      .;\r\n',
        "b.CSV.gz": gzip.compress(b'Code_2,Waarde_3\n"two\nlines",NaN\n,1e-3\n'),
        "c.jsonl": '{"Code_9": 7, "Waarde_1": 0.30000000000000004}\n{"Code_9": null}\n',
    }
    types = {"code": "string", "waarde": "double", "o_p": "timestamp_ntz"}
    expected = [
        (' 007;"x"\t', 2018, datetime(2020, 1, 2, 3, 4, 5, 6), 1.5),
        ("", 2018, None, None),
        ("two\nlines", 2019, None, None),
        (None, 2019, None, 0.001),
        ("7", 2020, None, 0.1 + 0.2),
        (None, 2020, None, None),
    ]
    assert (
        read_extracts(spark, land(tmp_path, files), "jaar", types=types).collect()
        == expected
    )


def test_unreadable_extracts_are_reported_with_reasons(spark, tmp_path, caplog):
    bad_files = {
        "2001.csv": ("id;clienten\n1;2\n3", "1 of its records do not fit the header"),
        "2002.csv": (
            "id;clienten\n1;2;3\n4;5;6\n",
            "2 of its records do not fit the header",
        ),
        "2003.csv": ("id;clienten\n1;many\n", "clienten is not double"),
        "2004.csv": ("", "it has no header"),
        "2005.csv": ("Id_1;Id_2\n1;2\n", "several fields would be named id"),
        "2006.json": ('{"id": 1}\n{"id": 2, "cli', "a record is not complete JSON"),
        "2007.json": ("", "it has no records"),
        "2008.parquet": (
            "PAR1",
            "a file is damaged, or has another header than the rest",
        ),
        "2009.xlsx": ("", "its name ends in none of parquet, csv, json, jsonl"),
        "latest.csv": ("id;clienten\n1;2\n", "neither its name nor a field gives jaar"),
    }
    files = {name: content for name, (content, _) in bad_files.items()}
    land(tmp_path / "care_use", files | {"2000.csv": "id;clienten\n1;2\n"})
    with pytest.raises(UnreadableExtractError, match="care_use/2001.csv"):
        read_table(spark, str(tmp_path), "care_use", ["id"])

    folder = DataFolder(str(tmp_path), skip_unreadable=True)
    assert read_table(spark, folder, "care_use", ["jaar", "clienten"]).collect() == [
        (2000, 2)
    ]
    assert read_table(spark, folder, "care_use", ["id"]).collect() == [(1,)]
    reasons = [(Path(extract.path).name, extract.reason) for extract in folder.skipped]
    assert reasons == [(name, reason) for name, (_, reason) in bad_files.items()]
    assert all(name in caplog.text for name in bad_files)


def test_run_assembles_mixed_formats_and_records_skipped_extract(store, tmp_path):
    source_dir = Path(sample_dir("sf0.001"))
    raw_dir = tmp_path / "landed"
    valid_dir = tmp_path / "rest"
    shutil.copytree(source_dir, valid_dir, copy_function=shutil.copyfile)
    figures = pd.read_parquet(source_dir / "key_figures.parquet")
    figures[figures.jaar != 2017].to_parquet(
        valid_dir / "key_figures.parquet", index=False
    )

    (raw_dir / "key_figures").mkdir(parents=True)
    for name in ("care_use", "households", "population", "levies"):
        pdf = pd.read_parquet(source_dir / f"{name}.parquet")
        pdf.to_csv(raw_dir / f"{name}.csv", sep=";", index=False)
    for year, rows in figures.groupby("jaar"):
        rows = (
            rows.drop(columns="jaar")
            .rename(columns=str.title)
            .add_suffix(f"_{year % 7}")
        )
        extension, content = [
            ("parquet", rows.to_parquet(index=False)),
            ("csv", rows.to_csv(index=False) + ("1,GM" if year == 2017 else "")),
            ("json", rows.to_json(orient="records", lines=True)),
        ][year % 3]
        land(raw_dir / "key_figures", {f"{year}.{extension}": content})

    history = run(store, str(raw_dir), process="assemble", skip_unreadable=True).history
    assert_same_rows(history, run_sql(HISTORY_PANEL, str(valid_dir)))
    [skipped] = store.load_latest(stages.SKIPPED_EXTRACTS).table.collect()
    assert (skipped.source, skipped.jaar) == (
        "key_figures",
        2017,
    ) and "header" in skipped.reason
    logged = store.run_log().where(f"snapshot_name LIKE '{stages.HISTORY}%'").first()
    assert [extract["year"] for extract in json.loads(logged.settings)["skipped"]] == [
        2017
    ]
