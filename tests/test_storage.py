"""Tests for snapshots, logs, incremental tables and the shared scratch directory."""

import json
import math
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from regiocast.operators.columns import MissingColumnsError
from regiocast.operators.reshape import sum_by
from regiocast.runtime import (
    new_shared_path,
    ensure_shared_folder,
    create_small_dataframe,
)
from regiocast.sources.incremental import BatchTable, KeyedTable, TotalsTable
from regiocast.sources.store import Snapshot
from regiocast.sources.tables import read_table
from tests.support import assert_same_rows, count_jobs, get_executed_plan

FIGURES_SCHEMA = "code string, year int, version int, value double"


def at(store, day):
    return replace(store, clock=lambda: datetime(2021, 4, day, 18, 38, 5))


def fail_on_read(df):
    """Return the DataFrame with a `value` column that raises an error when evaluated."""
    return df.repartition(2).withColumn("value", raise_error("lost").cast("double"))


def test_snapshot_is_gzipped_logged_and_never_overwritten(spark, store):
    first = at(store, 24).save("raw_", spark.range(3))
    second = at(store, 24).save(
        "wide_", first.table.selectExpr("*", "1 AS x"), {"k": 1}, [first]
    )
    assert second.name == "wide_202104241838_run"
    assert list(Path(store.root, "snapshots", second.name).glob("*.gz.parquet"))
    with pytest.raises(FileExistsError):
        at(store, 24).save("raw_", spark.range(9))

    [_, log_entry] = store.run_log().orderBy("snapshot_name").collect()
    assert log_entry.timestamp_run == datetime(2021, 4, 24, 18, 38, 5)
    assert (log_entry.n_rows, log_entry.column_names) == (3, ["id", "x"])
    assert log_entry.inputs == [(first.name, 3, 1)]
    assert json.loads(log_entry.settings) == {"k": 1}


def test_load_latest_returns_last_complete_snapshot_by_name(spark, store):
    at(store, 20).save("panel_", spark.range(2))
    at(store, 10).save("panel_", spark.range(1))
    with pytest.raises(Exception, match="lost"):
        at(store, 30).save("panel_", fail_on_read(spark.range(3)))
    Path(store.root, "snapshots", "panel_202104291838_stopped").mkdir()

    assert store.load_latest("panel_").n_rows == 2
    assert store.snapshot_names("panel_") == [
        "panel_202104101838_run",
        "panel_202104201838_run",
    ]
    assert store.run_log().count() == 2
    with pytest.raises(FileNotFoundError, match="other_"):
        store.load_latest("other_")


def test_empty_snapshot_preserves_columns(spark, store):
    store.save("none_", create_small_dataframe(spark, [], FIGURES_SCHEMA))
    assert store.load_latest("none_").table.columns == [
        "code",
        "year",
        "version",
        "value",
    ]
    assert store.model_log().isEmpty()


def test_with_note_rejects_path_traversal(store):
    with pytest.raises(ValueError, match="file name"):
        store.with_note("../elsewhere")


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("int(id) AS jaar").write.parquet(
        str(tmp_path / "boundaries.parquet")
    )
    with pytest.raises(
        MissingColumnsError, match="boundaries lacks columns: wk_code, geometrie"
    ):
        read_table(spark, str(tmp_path), "boundaries")


def test_small_upsert_is_atomic_and_does_not_rewrite_files(spark, store):
    keyed_table = KeyedTable(
        store.folder("figures"), FIGURES_SCHEMA, "year", ["code", "year"], ["version"]
    )
    initial_rows = [("a", 2018, 1, 1.0), ("a", 2019, 2, 2.0)]
    updates_df = create_small_dataframe(
        spark, [("a", 2019, 1, 9.0), ("b", 2019, 1, None)], FIGURES_SCHEMA
    )
    assert keyed_table.read().isEmpty()
    keyed_table.upsert(create_small_dataframe(spark, initial_rows, FIGURES_SCHEMA))
    initial_df = keyed_table.read()

    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(fail_on_read(updates_df))
    assert_same_rows(keyed_table.read(), initial_rows)

    for _ in range(2):
        keyed_table.upsert(updates_df)
        assert_same_rows(keyed_table.read(), [*initial_rows, ("b", 2019, 1, None)])
    assert set(initial_df.inputFiles()) < set(keyed_table.read().inputFiles())
    assert_same_rows(initial_df, initial_rows)


def test_revise_returns_previous_values_without_join(spark, store):
    keyed_table = KeyedTable(
        store.folder("figures"), FIGURES_SCHEMA, "year", ["code", "year"], ["version"]
    )
    bulk_rows = [(f"c{i}", 2019, 1, i / 7) for i in range(3000)]
    batches = [
        [("a", 2018, 1, 1.0), ("a", 2019, 2, 2.0)],
        [("a", 2019, 1, 9.0), ("b", 2019, 1, None), ("b", 2019, 1, None)],
        [],
        # Large enough to trigger compaction with the preceding layers.
        [("a", 2019, 3, None), *bulk_rows],
    ]
    select_exprs = [
        "* EXCEPT (earlier)",
        "earlier.version AS was",
        "earlier.value AS had",
    ]
    current = {}
    for batch in batches:
        previous = dict(current)
        for code, year, *record in batch:
            if (code, year) not in current or record[0] > current[code, year][0]:
                current[code, year] = tuple(record)
        revised_df = keyed_table.revise(
            create_small_dataframe(spark, batch, FIGURES_SCHEMA)
        )
        expected = [
            (*key, *current[key], *previous.get(key, (None, None))) for key in current
        ]
        assert_same_rows(revised_df.selectExpr(*select_exprs), expected)
        assert "Join" not in get_executed_plan(revised_df)
    assert (
        len({Path(file_path).parent for file_path in keyed_table.read().inputFiles()})
        == 2
    )


def test_small_batches_are_compacted_into_few_layers(spark, store):
    keyed_table = KeyedTable(
        store.folder("figures"), FIGURES_SCHEMA, "year", ["code", "year"], ["version"]
    )
    sum_by_year = partial(sum_by, keys=["year"], measures=["value"])
    totals_table = TotalsTable(
        store.folder("totals"), "year int, value double", "year", sum_by_year
    )
    for batch_id in range(12):
        batch_df = create_small_dataframe(
            spark, [(f"c{batch_id % 2}", 2019, batch_id, 1.0)], FIGURES_SCHEMA
        )
        assert keyed_table.upsert(batch_df) == [2019]
        totals_table.append(batch_df, batch_id)
    assert_same_rows(keyed_table.read(), [("c0", 2019, 10, 1.0), ("c1", 2019, 11, 1.0)])
    assert_same_rows(totals_table.read(), [(2019, 12.0)])
    assert len(keyed_table.read().inputFiles()) <= 5
    with pytest.raises(Exception, match="has no year"):
        keyed_table.upsert(
            create_small_dataframe(spark, [("c0", None, 99, 1.0)], FIGURES_SCHEMA)
        )


def test_batch_append_is_idempotent_on_retry(spark, store):
    schema = "year int, value double"
    batch_df = create_small_dataframe(spark, [(2019, 1.5)], schema)
    sum_by_year = partial(sum_by, keys=["year"], measures=["value"])
    batch_table = BatchTable(store.folder("rows"), schema)
    totals_table = TotalsTable(store.folder("totals"), schema, "year", sum_by_year)
    for table in (batch_table, totals_table):
        table.append(batch_df, 0)
        with pytest.raises(Exception, match="lost"):
            table.append(fail_on_read(batch_df), 1)
        table.append(batch_df, 1)
        table.append(batch_df, 1)
    assert_same_rows(batch_table.read(), [(2019, 1.5)] * 2)
    assert_same_rows(totals_table.read(), [(2019, 3.0)])


def test_shared_path_is_under_configured_checkpoint_dir(spark):
    assert new_shared_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_configured_after_startup_is_applied():
    session = Mock(conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    session.sparkContext.getCheckpointDir.return_value = None
    assert ensure_shared_folder(session) == "hdfs://cluster/shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_folder(session)


@pytest.mark.parametrize("count", [0, 1234])
def test_snapshot_row_count_is_computed_by_write_job(spark, store, count):
    df = spark.range(5000).where(f"id % 5000 < {count}")
    snapshots = []
    assert count_jobs(spark, lambda: snapshots.append(store.save("rows_", df))) == 1
    assert (
        count_jobs(spark, lambda: snapshots.append(Snapshot.unsaved("rows_", df))) == 1
    )
    snapshots.append(store.save("grouped_", df.groupBy("id").count().join(df, "id")))
    assert [snapshot.n_rows for snapshot in snapshots] == [count] * 3


def test_save_per_period_writes_without_sort(spark, store):
    df = spark.range(30).selectExpr("id", "int(2000 + id % 3) AS jaar")
    status_store = spark._jsparkSession.sharedState().statusStore()
    snapshots = store.save_per_period(
        "df_", df, "jaar", lambda year: datetime(year, 1, 1)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    executions = status_store.executionsList().takeRight(2)
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    [write_plan] = [plan for plan in plans if "WriteFiles" in plan]
    assert (
        "Sort" not in write_plan
        and [snapshot.table.count() for snapshot in snapshots] == [10] * 3
    )
