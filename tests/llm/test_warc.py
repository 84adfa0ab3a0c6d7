"""Tests for WARC round trips, third-party archives, and record and file skipping on read."""

import base64
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import datasource
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from regiocast.llm.archives import archive_pages, restore_pages
from regiocast.llm.warc_records import find_split_points, pack_record, read_records
from regiocast.llm.warc_source import (
    WarcReader,
    index_warc,
    read_warc,
    register,
    write_warc,
)
from tests.llm.made_up import collect_by_id, pages, generate_text

SCHEMA = (
    StructType()
    .add("record_type", StringType())
    .add("content_length", LongType())
    .add("ip_address", StringType())
    .add("payload", BinaryType())
)
PLAIN_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-IP-Address:\r\n 192.0.2.1\r\nContent-Length: 29\r\n"
    b"Content-Type: application/http\r\n\r\nHTTP/1.1 200 OK\r\n\r\none\r\n\r\ntwo\r\n\r\n",
]


def read(path, *filters):
    reader = WarcReader(str(path), SCHEMA, 1 << 20)
    assert list(reader.pushFilters(list(filters))) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    html_by_id = {
        5: warc_like_html,
        2: warc_like_html,
        -1: None,
        3: "",
        4: generate_text(0, 50_000),
    }
    html_by_id |= dict.fromkeys(range(10, 40), "<p>same</p>")
    urls = {5: None, 4: "http://a.example/\r\nWARC-Type: revisit"}
    pages_df = pages(
        spark,
        [
            (page_id, urls.get(page_id, "http://a.example/é"), html_by_id[page_id])
            for page_id in html_by_id
        ],
    )
    archive_pages(pages_df, str(tmp_path))

    rows = collect_by_id(restore_pages(spark, str(tmp_path)), "page_id")
    assert {
        page_id: row.payload.decode() for page_id, row in rows.items()
    } == html_by_id | {-1: ""}
    revisits = {
        page_id: row.refers_to
        for page_id, row in rows.items()
        if row.record_type == "revisit"
    }
    assert revisits == {5: 2, 3: -1} | dict.fromkeys(range(11, 40), 10)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    digest = base64.b32encode(hashlib.sha1(b"<p>same</p>").digest())
    assert decompressed.count(b"<p>same</p>") == 1
    assert decompressed.count(b"WARC-Payload-Digest: sha1:" + digest) == 30


def test_small_payloads_skip_deduplication_and_empty_input_writes_no_records(
    spark, tmp_path
):
    pages_df = pages(
        spark,
        [(page_id, None, "abc" if page_id < 2 else "abcd") for page_id in range(4)],
    )
    archive_pages(pages_df, str(tmp_path / "some"), min_shared_bytes=4)
    rows = read_warc(
        spark, str(tmp_path / "some"), "page_id long, record_type string"
    ).collect()
    assert [record_type for _, record_type in sorted(rows)] == ["response"] * 3 + [
        "revisit"
    ]
    archive_pages(pages(spark, []), str(tmp_path / "none"))
    assert restore_pages(spark, str(tmp_path / "none")).collect() == []


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(PLAIN_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.where("record_type = 'response' AND length(payload) = 10").count()
        == 1
    )
    assert records_df.where(col("content_length") < 5).first().payload == b"info"
    assert records_df.count() == 2

    register(spark)
    loaded_df = spark.read.format("warc").load(str(tmp_path))
    counts = (
        loaded_df.count(),
        loaded_df.where("record_type = 'response'").count(),
        loaded_df.count(),
    )
    assert counts == (2, 1, 2)


def test_failed_write_leaves_no_partial_files(spark, tmp_path):
    output_dir = tmp_path / "a crawl"
    range_df = spark.range(30_000, numPartitions=1)
    failing_df = range_df.selectExpr(
        "binary(IF(id < 29999, 'x', raise_error('made up'))) AS payload"
    )
    with pytest.raises(Exception, match="made up"):
        write_warc(failing_df, str(output_dir))
    write_warc(range_df.limit(1).selectExpr("binary('y') AS payload"), str(output_dir))
    assert len(list(output_dir.iterdir())) == 1
    assert [row.payload for row in read_warc(spark, str(output_dir)).collect()] == [
        b"y"
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("abc:é/"), st.binary(max_size=3000) | st.sampled_from(PLAIN_RECORDS)
        )
    )
)
def test_records_round_trip_compressed_and_uncompressed(records):
    compressed = b"".join(
        pack_record({"WARC-Note": note}, block, 3) for note, block in records
    )
    for archive in (compressed, gzip.decompress(compressed)):
        actual = read_records(io.BytesIO(archive))
        assert [
            (record.headers["warc-note"], record.block()) for record in actual
        ] == records


@pytest.mark.parametrize(
    "content",
    [
        b"".join(PLAIN_RECORDS),
        gzip.compress(b"".join(PLAIN_RECORDS)),
        b"".join(map(gzip.compress, PLAIN_RECORDS)),
    ],
    ids=["plain", "gzipped whole", "gzipped by record"],
)
def test_reads_third_party_archives_with_header_predicate_pushdown(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    ip_column = ("ip_address",)
    page_payload = b"one\r\n\r\ntwo"
    assert read(tmp_path) == [b"info", page_payload]
    assert read(tmp_path, datasource.StringStartsWith(ip_column, "192.")) == [
        page_payload
    ]
    assert read(tmp_path, datasource.Not(datasource.EqualTo(ip_column, "other"))) == [
        page_payload
    ]
    assert (
        read(tmp_path, datasource.Not(datasource.In(ip_column, ("other", None)))) == []
    )
    assert read(tmp_path / "a.warc", datasource.IsNull(ip_column)) == [b"info"]


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the first record's checksum, which is only detected on decompression.
    corrupt_record = pack_record(
        {"WARC-Type": "request"}, generate_text(0, 2000).encode(), 3
    )[:-8] + bytes(8)
    valid_record = pack_record(
        {"WARC-Type": "resource", "WARC-Note": generate_text(1, 900)}, b"wanted", 3
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    filtered_df = read_warc(spark, str(tmp_path), where="record_type = 'resource'")
    assert [row.payload for row in filtered_df.collect()] == [b"wanted"]
    with pytest.raises(Exception, match="incorrect data check"):
        read(tmp_path)


def test_packs_files_into_partitions_and_ignores_hidden_files(tmp_path):
    for name, size in {
        "a": 90,
        "b": 50,
        "c": 40,
        "d": 300,
        ".draft": 1,
        "_SUCCESS": 0,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), SCHEMA, 100).partitions()
    assert [[path[-1] for path in partition.paths] for partition in partitions] == [
        ["d"],
        ["a"],
        ["b", "c"],
    ]


def build_archive_variants(blocks):
    """Serialize the same records in this library's layout and in third-party layouts."""
    native_records = [
        pack_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    ]
    plain_records = list(map(gzip.decompress, native_records))
    plain_archive = b"".join(plain_records)
    chunks = (
        plain_archive[offset : offset + 100]
        for offset in range(0, len(plain_archive), 100)
    )
    return {
        "own": b"".join(native_records),
        "plain": plain_archive,
        "by record": b"".join(gzip.compress(record, 0) for record in plain_records),
        "padded": b"".join(
            gzip.compress(record, 0) + bytes(9) for record in plain_records
        ),
        "by piece": b"".join(map(gzip.compress, chunks)),
        "whole": gzip.compress(plain_archive, 0),
    }


# Payloads that are themselves archives. Stored uncompressed, they look like record boundaries.
NESTED_PAYLOADS = [
    *PLAIN_RECORDS,
    gzip.compress(PLAIN_RECORDS[0]),
    pack_record({}, b"inner", 0) * 3,
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=300) | st.sampled_from(NESTED_PAYLOADS)),
    st.integers(1, 500),
)
def test_reading_from_any_split_point_returns_remaining_records(blocks, split_bytes):
    for archive in build_archive_variants(blocks).values():
        for offset, record_index in find_split_points(io.BytesIO(archive), split_bytes):
            remaining = read_records(io.BytesIO(archive[offset:]))
            assert [record.block() for record in remaining] == blocks[record_index:]


def test_indexed_archives_are_split_across_tasks_and_records_read_exactly_once(
    spark, tmp_path
):
    blocks = [
        *NESTED_PAYLOADS,
        b"",
        bytes(40_000),
        *(generate_text(seed, 200).encode() for seed in range(30)),
        *NESTED_PAYLOADS,
    ]
    for name, content in build_archive_variants(blocks).items():
        (tmp_path / name).write_bytes(content)
    assert [index_warc(spark, str(tmp_path), cut_bytes=2000) for _ in range(2)] == [
        6,
        0,
    ]

    records_df = read_warc(
        spark, str(tmp_path), "file string, payload binary", partition_bytes=16_000
    )
    records_pdf = (
        records_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    by_filename = records_pdf.groupby(records_pdf.file.str.rpartition("/")[2])
    assert [list(group.payload) for _, group in by_filename] == [blocks] * 6
    task_counts = by_filename.task.nunique()
    assert (
        task_counts["whole"] == 1
        and task_counts[["own", "plain", "by record", "padded"]].min() >= 3
    )


def test_written_split_points_are_used_until_file_changes(spark, tmp_path):
    payloads_df = spark.range(200, numPartitions=1).selectExpr(
        "binary(string(id)) AS payload"
    )
    write_warc(payloads_df, str(tmp_path), cut_bytes=500)
    [archive] = tmp_path.glob("part-*")

    def read_payload_batches():
        reader = WarcReader(str(archive), SCHEMA, 2000)
        batches = (
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        return [batch["payload"].to_pylist() for batch in batches]

    payloads = [str(i).encode() for i in range(200)]
    assert (
        sum(read_payload_batches(), []) == payloads
        and max(map(len, read_payload_batches())) < 50
    )
    archive.write_bytes(pack_record({}, b"new", 3) + archive.read_bytes())
    assert read_payload_batches() == [[b"new", *payloads]]


@pytest.mark.parametrize(
    "content", [PLAIN_RECORDS[1][:-10], PLAIN_RECORDS[1][:30], b"<html>\r\n\r\n"]
)
def test_truncated_and_non_warc_files_raise(content):
    with pytest.raises(ValueError, match="record"):
        list(read_records(io.BytesIO(content)))
