"""Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Columns map to headers by name (``ip_address`` is WARC-IP-Address), so a schema can select any
header. ``http_headers`` and ``payload`` are the two parts of a record's block, and ``file`` is the
archive path. Blocks are only decoded if the schema includes one of the two block columns.

:func:`read_warc` pushes its predicate down: it is evaluated on the headers, and the blocks of
non-matching records are never decoded. Spark 4.1 reuses one reader per load, which retains the most
recently pushed predicates, so a plain ``spark.read`` leaves all filtering to Spark. On a cluster it
also needs a path with a URI scheme, which :func:`read_warc` and :func:`write_warc` add themselves.

A large archive is split across tasks if it has a split index, a hidden ``_<name>.cuts`` sidecar
file of record offsets. The writer creates these, and :func:`index_warc` adds them to other archives.
"""

from __future__ import annotations

import io
import json
import math
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from regiocast.llm.arrays import rows_to_batch, iter_rows
from regiocast.llm.warc_records import (
    BLANK_LINE,
    SplitPoint,
    WarcRecord,
    find_split_points,
    pack_record,
    read_records,
)
from regiocast.runtime import create_small_dataframe
from regiocast.sources.files import Location

DEFAULT_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, content_type string, "
    "content_length long, payload_digest string, refers_to string, http_headers string, "
    "payload binary, file string"
)

_BLOCK_COLUMNS = ("http_headers", "payload")
_BATCH_BYTES = 4 << 20
_SPLIT_BYTES = 8 << 20
_PUSHDOWN_OPTION = "fixed_predicates"
# Headers whose names cannot be derived from the column name.
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records matching ``where`` from one archive, or recursively from a directory.

    Files are combined or split into partitions of about ``partition_bytes``. Missing headers are
    null, and an empty archive or directory yields no rows.
    """
    register(spark)
    reader = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .option(_PUSHDOWN_OPTION, True)
    )
    records = reader.load(Location(spark, path).uri, **options)
    # The non-deterministic filter blocks further pushdown, so the reader's predicates never change.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append ``records`` to a directory as gzipped archives of about ``file_bytes`` each.

    Null headers are omitted, null payloads are written as empty, and line breaks in headers are
    escaped.
    """
    register(records.sparkSession)
    output_uri = Location(records.sparkSession, path).uri
    records.write.format(WarcSource.name()).mode("append").save(output_uri, **options)


def index_warc(spark: SparkSession, path: str, cut_bytes: int = _SPLIT_BYTES) -> int:
    """Write split indexes for the archives under ``path`` and return the number indexed.

    Split points are about ``cut_bytes`` apart. Each archive is scanned once, by a single task.
    Archives no larger than ``cut_bytes`` or already indexed are skipped, so an interrupted run can
    be resumed. An index is ignored once its archive's size changes.
    """
    uri = Location(spark, path).uri
    unindexed = [
        [file.path]
        for file, has_index in _list_archives(uri)
        if not has_index and file.size > cut_bytes
    ]

    def index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve(uri)
        for batch in batches:
            for archive_path in batch["file"].to_pylist():
                with _opened(filesystem, archive_path) as file:
                    _write_cached_splits(
                        filesystem, archive_path, find_split_points(file, cut_bytes)
                    )
            yield batch

    archives_df = create_small_dataframe(spark, unindexed, "file string").repartition(
        max(len(unindexed), 1)
    )
    return archives_df.mapInArrow(index_archives, archives_df.schema).count()


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    return _HEADER_NAMES.get(column, f"WARC-{column.title().replace('_', '-')}")


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 32 << 20))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            _PUSHDOWN_OPTION in self.options,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to a folder; use mode('append')"
            )
        file_bytes = int(self.options.get("file_bytes", 128 << 20))
        cut_bytes = int(self.options.get("cut_bytes", _SPLIT_BYTES))
        return WarcWriter(self.options["path"], schema.names, file_bytes, cut_bytes)


@dataclass
class Archives(datasource.InputPartition, datasource.WriterCommitMessage):
    """The files one task reads (as an input partition) or has written (as a commit message).

    Reads run from the first split point at or after ``start`` to the first at or after ``end``.
    """

    paths: list[str]
    start: int = 0
    end: float = math.inf


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        push_down: bool = True,
    ) -> None:
        self.path = path
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.push_down = push_down
        self.predicates: list[Callable[[dict], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if self.push_down and (predicate := _header_predicate(condition)):
                self.predicates.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[Archives]:
        target_bytes = self.partition_bytes
        splits, file_groups, remaining_bytes = [], [Archives([])], target_bytes
        for file, has_index in _list_archives(self.path):
            if has_index and file.size > target_bytes:
                starts = range(0, file.size, target_bytes)
                splits += [
                    Archives([file.path], start, start + target_bytes)
                    for start in starts
                ]
                continue
            if file.size > remaining_bytes and file_groups[-1].paths:
                file_groups.append(Archives([]))
                remaining_bytes = target_bytes
            file_groups[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return [
            partition for partition in file_groups + splits if partition.paths
        ] or file_groups

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for values in self._records(partition):
            rows.append([values[name] for name in schema.names])
            batch_bytes += 512 + len(values.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield rows_to_batch(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield rows_to_batch(rows, schema)

    def _records(self, partition: Archives) -> Iterator[dict]:
        filesystem, _ = _resolve(self.path)
        integer_columns = {
            field.name
            for field in self.schema
            if isinstance(field.dataType, IntegralType)
        }
        header_names = {name: header_name(name).lower() for name in self.schema.names}
        needs_block = any(name in header_names for name in _BLOCK_COLUMNS)
        for path in partition.paths:
            split_points = (
                []
                if partition.end == math.inf
                else _read_cached_splits(filesystem, path)
            )
            with _opened(filesystem, path) as file:
                for record in _read_split(
                    file, split_points, partition.start, partition.end
                ):
                    values = {
                        name: record.headers.get(header)
                        for name, header in header_names.items()
                    }
                    values |= {
                        name: _number(values[name]) for name in integer_columns
                    } | {"file": path}
                    if all(predicate(values) for predicate in self.predicates):
                        yield values | _parse_block(record) if needs_block else values


class WarcWriter(datasource.DataSourceArrowWriter):
    """Write to a hidden per-job staging directory and publish only committed task attempts."""

    def __init__(
        self, path: str, columns: list[str], file_bytes: int, cut_bytes: int
    ) -> None:
        self.path, self.columns = path, columns
        self.file_bytes = file_bytes
        self.cut_bytes = cut_bytes
        self.drafts = f".drafts-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        filesystem, output_dir = _resolve(self.path)
        filesystem.create_dir(f"{output_dir}/{self.drafts}")
        members = self._members(iterator)
        staged_paths = []
        for first_member in members:
            staged_path = f"{output_dir}/{self.drafts}/part-{uuid.uuid4().hex}.warc.gz"
            split_points = [SplitPoint(0, 0)]
            with filesystem.open_output_stream(
                staged_path, None, buffer_size=1 << 18
            ) as file:
                for n_records, member in enumerate(chain([first_member], members)):
                    if file.tell() - split_points[-1].offset >= self.cut_bytes:
                        split_points.append(SplitPoint(file.tell(), n_records))
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
            staged_paths.append(staged_path)
            if split_points[1:]:
                staged_paths.append(
                    _write_cached_splits(filesystem, staged_path, split_points[1:])
                )
        return Archives(staged_paths)

    def commit(self, messages: list[Archives]) -> None:
        filesystem, output_dir = _resolve(self.path)
        filesystem.create_dir(output_dir)
        for staged_path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(
                staged_path, f"{output_dir}/{staged_path.rpartition('/')[2]}"
            )
        self.abort(messages)

    def abort(self, messages: list[Archives | None]) -> None:
        filesystem, output_dir = _resolve(self.path)
        if (
            filesystem.get_file_info(f"{output_dir}/{self.drafts}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{output_dir}/{self.drafts}")

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        derived_columns = {*_BLOCK_COLUMNS, "content_length", "file"}
        header_names = {
            column: header_name(column)
            for column in self.columns
            if column not in derived_columns
        }
        for row in iter_rows(batches):
            values = {
                column: value
                for column, value in zip(self.columns, row)
                if value is not None
            }
            headers = {
                name: values[column]
                for column, name in header_names.items()
                if column in values
            }
            block = values.get("payload", b"")
            if "http_headers" in values:
                block = values["http_headers"].encode("latin-1") + BLANK_LINE + block
            yield pack_record(headers, block, level=3)


def _header_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a Spark filter to a row predicate that follows SQL three-valued logic.

    Returns None if the filter is unsupported or cannot be evaluated from the headers alone.
    """
    if isinstance(condition, datasource.Not):
        child_predicate = _header_predicate(condition.child)
        return child_predicate and (
            lambda values: {True: False, False: True}.get(child_predicate(values))
        )
    name = condition.attribute[0]
    if name in _BLOCK_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda values: (values[name] is None) == isinstance(
            condition, datasource.IsNull
        )
    if compare := _COMPARISONS.get(type(condition)):
        return lambda values: (
            None if values[name] is None else compare(values[name], condition.value)
        )
    return None


def _parse_block(record: WarcRecord) -> dict:
    block = record.block()
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"http_headers": None, "payload": block}
    http_headers, _, payload = block.partition(BLANK_LINE)
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _number(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _list_archives(path: str) -> list[tuple[fs.FileInfo, bool]]:
    """List archives, largest first, with whether each has a split index. No files are opened."""
    filesystem, root = _resolve(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [(root_info, filesystem.get_file_info(_split_index_path(root)).is_file)]
    file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    paths = {file.path for file in file_infos}
    return [
        (file, _split_index_path(file.path) in paths)
        for file in sorted(file_infos, key=lambda file: (-(file.size or 0), file.path))
        if file.is_file and not re.search("/[._]", file.path.removeprefix(root))
    ]


def _read_split(
    file: io.BufferedReader, split_points: list[SplitPoint], start: int, end: float
) -> Iterator[WarcRecord]:
    start_point = next(
        (point for point in [SplitPoint(0, 0), *split_points] if point.offset >= start),
        None,
    )
    end_point = next((point for point in split_points if point.offset >= end), None)
    if start_point:
        file.seek(start_point.offset)
        yield from islice(
            read_records(file),
            end_point.records - start_point.records if end_point else None,
        )


def _split_index_path(archive_path: str) -> str:
    directory, _, name = archive_path.rpartition("/")
    return f"{directory}/_{name}.cuts"


def _read_cached_splits(
    filesystem: fs.FileSystem, archive_path: str
) -> list[SplitPoint]:
    with _opened(filesystem, _split_index_path(archive_path)) as file:
        split_index = json.load(file)
    is_current = split_index["size"] == filesystem.get_file_info(archive_path).size
    return [SplitPoint(*point) for point in split_index["cuts"]] if is_current else []


def _write_cached_splits(
    filesystem: fs.FileSystem, archive_path: str, split_points: list[SplitPoint]
) -> str:
    """Write the split index via a temporary file, so a failed task leaves no partial index."""
    path = _split_index_path(archive_path)
    temp_path = f"{path}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None) as file:
        file.write(
            json.dumps(
                {
                    "size": filesystem.get_file_info(archive_path).size,
                    "cuts": split_points,
                }
            ).encode()
        )
    filesystem.move(temp_path, path)
    return path


def _opened(filesystem: fs.FileSystem, path: str) -> io.BufferedReader:
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 18)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and a path within it.

    Tasks have no session to look up the default filesystem, so a path without a scheme is local.
    """
    filesystem, fs_path = fs.FileSystem.from_uri(
        path if ":/" in path else os.path.abspath(path)
    )
    return filesystem, fs_path.rstrip("/")
