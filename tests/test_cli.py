"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from regiocast.cli import main
from regiocast.jobs import JOBS
from regiocast.plans import stages
from tests.support import sample_dir, write_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_job_uses_store_and_output_options(spark, store, tmp_path):
    path_args = ["--data", sample_dir("sf0.001"), "--store", store.root]
    path_args += ["--output", str(tmp_path / "out")]
    main(["job", "build_forecast_inputs", *path_args])
    snapshot = store.load_latest(stages.FORECAST_INPUTS)
    assert spark.read.parquet(str(tmp_path / "out")).count() == snapshot.n_rows > 0


def test_follow_prints_current_table(store, tmp_path, capsys):
    write_rows(tmp_path / "inbox" / "first.parquet", "key_figures", [{"jaar": 2031}])
    main(
        [
            "follow",
            "missing_values",
            "--inbox",
            str(tmp_path / "inbox"),
            "--store",
            store.root,
        ]
    )
    assert "|2031|" in capsys.readouterr().out


def test_run_reports_missing_inputs(store):
    with pytest.raises(ValueError, match="source tables"):
        main(["run", "--store", store.root])
    for process, missing_stage in (
        ("train", stages.HISTORY),
        ("predict", stages.BEST_MODEL),
    ):
        with pytest.raises(FileNotFoundError, match=missing_stage):
            main(
                [
                    "run",
                    "--store",
                    store.root,
                    "--process",
                    process,
                    "--source",
                    "saved",
                ]
            )
