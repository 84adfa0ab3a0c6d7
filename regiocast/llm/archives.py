"""Write crawled pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    transform,
    translate,
    unhex,
    when,
)

from regiocast.llm.tables import deduplicate_by_key, null_to_empty, stored
from regiocast.llm.warc_source import read_warc, write_warc

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_shared_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page in ``pages_df`` (page_id, url, html) to ``path``.

    Identical payloads of at least ``min_shared_bytes`` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits that refer to it. Null html becomes an
    empty payload, large payloads are never split across records, and a null url is replaced by a
    URN. Rows with a null id are dropped, and duplicate ids keep the row with the greatest html.
    Other columns are ignored, and empty input produces an empty directory.
    """
    page_id = col("page_id")
    original_id = col("original")
    payload = null_to_empty("html").cast("binary").alias("payload")
    pages_df = deduplicate_by_key(
        pages_df.select(page_id.cast("long"), payload, "url"), "page_id"
    )

    hashes_df = pages_df.where(length("payload") >= min_shared_bytes)
    hashes_df = hashes_df.select(
        "page_id", unhex(sha2("payload", 256)).alias("content")
    )
    hashes_df = stored(hashes_df, "archive-contents")
    originals_df = hashes_df.groupBy("content").agg(
        F.min(page_id).alias("original"), count("*")
    )
    originals_df = stored(
        originals_df.toDF("content", "original", "n").where("n > 1"),
        "archive-originals",
    )
    revisits_df = hashes_df.join(originals_df, "content").where(page_id > original_id)

    is_revisit = original_id.isNotNull()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    revisits_df = stored(revisits_df.select("page_id", "original"), "archive-revisits")
    records_df = pages_df.join(revisits_df, "page_id", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        lit(warc_date).alias("date"),
        coalesce("url", concat(lit("urn:page:"), page_id)).alias("target_uri"),
        concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        _record_id(original_id).alias("refers_to"),
        "page_id",
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEADERS), length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, path)


def restore_pages(spark: SparkSession, path: str, *measures: Column) -> DataFrame:
    """Read archived pages: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    Each revisit gets the payload of the response it refers to, with that page's id in
    ``refers_to``. Optional ``measures`` are expressions over ``payload`` that replace it in the
    output, which avoids shuffling the payloads.
    """

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"page_id long, target_uri string, record_type string, {extra_fields}"
        records_df = read_warc(
            spark, path, schema, where=col("record_type") == record_type
        )
        return records_df.withColumnRenamed("target_uri", "url")

    page_cols = ["page_id", "url", "record_type"]
    responses_df = read_records("response", "record_id string, payload binary")
    responses_df = stored(
        responses_df.select(*page_cols, "record_id", *measures or ["payload"]),
        "responses",
    )
    content_cols = responses_df.drop(*page_cols, "record_id").columns
    originals_df = responses_df.select(
        "record_id", col("page_id").alias("refers_to"), *content_cols
    )
    revisits_df = read_records("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    pages_df = responses_df.unionByName(
        revisits_df.join(originals_df, "record_id", "left"), True
    )
    return pages_df.select(*page_cols, "refers_to", *content_cols)


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in WARC's uppercase Base32 form, 8 characters per 40-bit chunk."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32hex = array_join(
        transform(hex_chunks, lambda x: lpad(conv(x, 16, 32), 8, "0")), ""
    )
    return translate(
        base32hex, f"0123456789{ascii_uppercase[:22]}", f"{ascii_uppercase}234567"
    )


def _record_id(page_id: Column) -> Column:
    """Return a deterministic name-based UUID, so that retried tasks write the same ids."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        md5(page_id.cast("string")), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
