"""Tests that streaming output is unaffected by arrival order, restarts and replays."""

import math
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pandas as pd
import pytest

from regiocast.plans.ingest import ingest_source_pages
from regiocast.plans.regional_models import score_saved_model
from regiocast.sources.files import Location
from regiocast.sources.incremental import BatchTable
from regiocast.sources.tables import read_table, table_path
from regiocast.streaming import feeds
from regiocast.streaming.inbox import FileStreamSource
from tests import brute_force
from tests.support import assert_same_rows, sample_dir, write_rows, write_sources


class CrashingFileStreamSource(FileStreamSource):
    """File source that fails after writing a micro-batch but before its checkpoint commit."""

    def drain(self, stream_df, checkpoint_dir, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        super().drain(stream_df, checkpoint_dir, process_then_crash)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that adds an input file, crashes the feed, then reruns it to completion."""

    def ingest_with_restart(run_feed, table_name, rows, *args):
        input_dir = tmp_path / "inbox"
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )
        with pytest.raises(Exception, match="power cut"):
            run_feed(
                CrashingFileStreamSource(Location(spark, str(input_dir)), table_name),
                store,
                *args,
            )
        return run_feed(
            FileStreamSource(Location(spark, str(input_dir)), table_name), store, *args
        )

    return ingest_with_restart


def test_late_stale_record_does_not_overwrite_newer_record(deliver, store):
    def make_record(record_id, code, day, clients):
        key_fields = {
            "codering": code,
            "jaar": 2019,
            "perioden": "2019",
            "typemaatwerkarrangement": "x",
        }
        published_at = datetime(2020, 1, day)
        return {
            **key_fields,
            "id": record_id,
            "gepubliceerd_op": published_at,
            "clienten": clients,
        }

    first_batch = [
        make_record(1, "GM1 ", 9, 10.0),
        make_record(2, "GM2", 1, 20.0),
        make_record(3, None, 1, 30.0),
    ]
    deliver(feeds.follow_care_use, "care_use", first_batch)
    second_batch = [
        first_batch[0],
        make_record(4, "GM1", 2, 40.0),
        make_record(5, "GM2", 1, math.nan),
    ]
    current_df = deliver(feeds.follow_care_use, "care_use", second_batch)

    assert_same_rows(current_df.select("id", "clienten"), [(1, 10.0), (5, None)])
    assert_same_rows(
        BatchTable(store.folder("care_quarantine"), "id bigint").read(), [(3,)]
    )


def test_pages_are_deduplicated_within_and_across_batches(deliver, store):
    def make_page(page_id, body):
        fetched_at = datetime(2020, 1, page_id)
        return {
            "page_id": page_id,
            "jaar": 2019,
            "fetched_at": fetched_at,
            "body": body,
        }

    # Synthetic pages; the second is intentionally malformed.
    pages = [
        make_page(1, '{"value":[{"Woningvoorraad_3":5},{}]}'),
        make_page(2, "<html>"),
    ]
    deliver(feeds.follow_pages, "source_pages", pages * 50)
    deliver(feeds.follow_pages, "source_pages", pages)
    totals_df = deliver(
        feeds.follow_pages, "source_pages", [make_page(3, '{"value":[]}'), *pages]
    )

    assert_same_rows(totals_df, [(2019, 3, 1, 2, 5.0, datetime(2020, 1, 3))])
    records_df = BatchTable(
        store.folder("page_records"), "jaar int, record_no int"
    ).read()
    assert_same_rows(records_df, [(2019, 1), (2019, 2)])
    skipped_df = BatchTable(
        store.folder("skipped_pages"), "page_id bigint, status string"
    ).read()
    assert_same_rows(skipped_df, [(2, "malformed")])


def test_streamed_records_match_batch_records_with_schema_drift(
    spark, deliver, store, tmp_path
):
    bodies = [
        '{"value":[{"ID":1,"Woningvoorraad_3":5}]}',
        '{"value":[{"ID":2,"Late_9":" 7 "}]}',
    ]
    pages = [
        {"page_id": page_id, "jaar": 2019, "body": body}
        for page_id, body in enumerate(bodies)
    ]
    for page in pages:
        deliver(feeds.follow_pages, "source_pages", [page])
    ingest_source_pages(spark, write_sources(tmp_path, source_pages=pages), store)

    batch_df = store.load_latest("df_source_records_").table
    streamed_rows = sorted(
        BatchTable(store.folder("page_records"), batch_df.schema).read().collect()
    )
    assert streamed_rows == sorted(batch_df.collect())
    assert streamed_rows[1].other_fields == {"id": "2", "late": "7"}


def test_household_rows_are_aggregated_exactly_once(spark, deliver, tmp_path):
    def make_neighbourhood(code, municipality):
        common_fields = {"jaar": 2019, "meestvoorkomendepostcode": "1 "}
        return {**common_fields, "codering": code, "gemeentenaam": municipality}

    regions = [
        make_neighbourhood("BU1", "A"),
        make_neighbourhood("BU2", "A "),
        make_neighbourhood("BU3", "B"),
    ]
    key_figures_df = read_table(
        spark, write_sources(tmp_path, key_figures=regions), "key_figures"
    )
    base_row = {
        "postcode": "1",
        "perioden": "2019",
        "geslacht": "M",
        "positieinhethuishouden": "X (y)",
    }

    deliver(
        feeds.follow_households,
        "households",
        [{**base_row, "bevolking": 5.0}] * 2,
        key_figures_df,
    )
    second_batch = [
        {**base_row, "bevolking": math.nan},
        {**base_row, "perioden": "2019*", "bevolking": 9.0},
    ]
    totals_df = deliver(
        feeds.follow_households, "households", second_batch, key_figures_df
    )

    assert_same_rows(
        totals_df, [(municipality, 2019, "x_(y)_m", 3, 10.0) for municipality in "AB"]
    )


def test_sparse_flag_clears_when_non_missing_values_arrive(deliver):
    def ingest_and_profile(rows):
        profile_df = deliver(feeds.follow_missing_values, "key_figures", rows)
        return profile_df.where("column_name = 'mannen'").drop("column_name")

    unchanged_row = (2018, 1, 1, 1.0, True)
    initial_df = ingest_and_profile(
        [{"jaar": 2018}, {"jaar": 2019, "mannen": math.nan}]
    )
    assert_same_rows(initial_df, [unchanged_row, (2019, 1, 1, 1.0, True)])
    updated_df = ingest_and_profile([{"jaar": 2019, "mannen": 1.0}] * 3)
    assert_same_rows(updated_df, [unchanged_row, (2019, 4, 1, 0.25, False)])


def test_polling_feed_processes_new_files_until_stopped(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    write_rows(input_dir / "first.parquet", "key_figures", [{"jaar": 2018}])
    write_rows(tmp_path / "second.parquet", "key_figures", [{"jaar": 2019}])
    source = FileStreamSource(
        Location(spark, str(input_dir)), "key_figures", poll="100 milliseconds"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(feeds.follow_missing_values, source, store)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            (input_dir / "second.parquet").hardlink_to(tmp_path / "second.parquet")
            query.processAllAvailable()
            query.stop()
    assert_same_rows(future.result().select("jaar").distinct(), [(2018,), (2019,)])


def test_backfill_streams_multi_file_table_in_place(spark, store, tmp_path):
    table_dir = tmp_path / "key_figures.parquet"
    for i in range(6):
        write_rows(table_dir / f"{i}.parquet", "key_figures", [{"jaar": 2019}])
    source = FileStreamSource.backfill(store, str(tmp_path), "key_figures")
    assert (source.folder.path, source.files_per_batch) == (str(table_dir), 2)
    assert feeds.stream_missing_profile(spark, str(tmp_path)).first().n_rows == 6


def test_backfill_preserves_year_partition_column(spark, tmp_path):
    key_figures_df = read_table(spark, sample_dir("sf0.001"), "key_figures")
    key_figures_df.write.partitionBy("jaar").parquet(
        str(tmp_path / "key_figures.parquet")
    )
    profile_df = feeds.stream_missing_profile(spark, str(tmp_path))
    expected_counts = key_figures_df.groupBy("jaar").count().collect()
    assert_same_rows(profile_df.select("jaar", "n_rows").distinct(), expected_counts)


@pytest.mark.parametrize(
    "job",
    [
        feeds.stream_household_totals,
        feeds.stream_missing_profile,
        feeds.stream_score_regions,
    ],
)
def test_backfill_is_idempotent(spark, store, job):
    first_result = job(spark, sample_dir("sf0.001"), store).toArrow()
    assert_same_rows(job(spark, sample_dir("sf0.001"), store), first_result)


def test_streamed_page_totals_match_brute_force(spark):
    data_dir = sample_dir("odd")
    stats_by_year = defaultdict(list)
    for page, status, _, _, records in brute_force.read_pages(data_dir):
        housing_stock = sum(
            brute_force.measure(record, "woningvoorraad") or 0.0 for record in records
        )
        is_skipped = status not in ("ok", "empty")
        stats_by_year[page["jaar"]].append(
            (1, is_skipped, len(records), housing_stock, page["fetched_at"])
        )
    expected = []
    for year, page_stats in stats_by_year.items():
        *metrics, fetch_times = zip(*page_stats)
        expected.append((year, *map(sum, metrics), max(fetch_times)))
    assert_same_rows(feeds.stream_page_ingest(spark, data_dir), expected)


def test_streamed_scores_match_batch_scores(spark, store):
    data_dir = sample_dir("odd")
    batch_scores_df = score_saved_model(spark, data_dir)
    scored_pdf = pd.read_parquet(table_path(data_dir, "key_figures")).merge(
        batch_scores_df.toPandas()
    )
    scored_pdf = scored_pdf[scored_pdf.codering.str.startswith("BU")]
    scored_pdf["clients"] = scored_pdf.raw_prediction * scored_pdf.aantalinwoners / 1000
    expected = scored_pdf.groupby([scored_pdf.gemeentenaam.str.strip(), "jaar"]).agg(
        n=("id", "size"), mean=("raw_prediction", "mean"), clients=("clients", "sum")
    )

    totals_df = feeds.stream_score_regions(spark, data_dir, store)

    assert_same_rows(totals_df, expected.reset_index().itertuples(index=False))
    streamed_scores_df = BatchTable(
        store.folder("region_scores"), batch_scores_df.schema
    ).read()
    assert_same_rows(streamed_scores_df, batch_scores_df.toArrow())
    assert len(store.folder("region_scores/commits").children()) >= 3
