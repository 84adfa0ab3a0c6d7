"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the WARC "sl" extra field: the member's compressed and uncompressed sizes.
_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_SIZES_FORMAT = "<II"
_MEMBER_HEADER_SIZE = len(_MEMBER_PREFIX) + struct.calcsize(_MEMBER_SIZES_FORMAT)


class WarcRecord(NamedTuple):
    """A record with its headers keyed by lowercase name.

    ``block`` reads the content lazily and is only valid until the next record is read.
    """

    headers: dict[str, str]
    block: Callable[[], bytes]


class SplitPoint(NamedTuple):
    """A byte offset at which reading can start, and the number of records before it."""

    offset: int
    records: int


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member that stores its own size, so readers can skip it."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE])
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    body += struct.pack(_MEMBER_SIZES_FORMAT, zlib.crc32(record), len(record))
    return (
        _MEMBER_PREFIX
        + struct.pack(
            _MEMBER_SIZES_FORMAT, _MEMBER_HEADER_SIZE + len(body), len(record)
        )
        + body
    )


def read_records(file: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive. Raise on a corrupt or truncated record."""
    while member_header := file.read(_MEMBER_HEADER_SIZE):
        if not member_header.startswith(_MEMBER_PREFIX):
            file.seek(-len(member_header), io.SEEK_CUR)
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=file)
                if member_header[:2] == _GZIP_MAGIC
                else file
            )
            return
        compressed_size, _ = struct.unpack_from(
            _MEMBER_SIZES_FORMAT, member_header, len(_MEMBER_PREFIX)
        )
        yield _read_member(
            member_header + _read_exactly(file, compressed_size - len(member_header))
        )


def find_split_points(file: io.BufferedReader, min_spacing: int) -> list[SplitPoint]:
    """Scan a whole archive and return split points at least ``min_spacing`` bytes apart.

    Boundaries come from record lengths only, so a payload that looks like an archive is never
    split. A gzip file can only be split where member and record boundaries coincide, so a
    single-member file is not splittable.
    """
    is_gzipped = file.read(2) == _GZIP_MAGIC
    file.seek(0)
    if not is_gzipped:
        return [
            SplitPoint(*end)
            for end in _filter_by_spacing(_iter_block_ends(file), min_spacing)
        ]
    file_offsets = {
        uncompressed: offset
        for offset, uncompressed in _filter_by_spacing(
            _iter_member_starts(file), min_spacing
        )
    }
    file.seek(0)
    record_ends = (
        (end + len(BLANK_LINE), n)
        for end, n in _iter_block_ends(gzip.GzipFile(fileobj=file))
    )
    return [
        SplitPoint(file_offsets[end], n_records)
        for end, n_records in record_ends
        if end in file_offsets
    ]


def _filter_by_spacing(
    positions: Iterable[tuple[int, int]], min_spacing: int
) -> Iterator[tuple[int, int]]:
    last_offset = 0
    for offset, value in positions:
        if offset - last_offset >= min_spacing:
            last_offset = offset
            yield offset, value


def _iter_block_ends(stream: io.BufferedIOBase) -> Iterator[tuple[int, int]]:
    """Yield the end offset of each record's block and the running record count."""
    for n_records, record in enumerate(_iter_stream_records(stream), start=1):
        yield stream.tell() + int(record.headers["content-length"]), n_records


def _iter_member_starts(file: io.BufferedReader) -> Iterator[tuple[int, int]]:
    """Yield the compressed and uncompressed start offsets of each gzip member."""
    decompressor = None
    uncompressed_offset = 0
    pending = b""
    while pending := pending or file.read(1 << 14):
        # Skip any zero padding between members.
        if not decompressor and (pending := pending.lstrip(b"\0")):
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield file.tell() - len(pending), uncompressed_offset
        if decompressor:
            uncompressed_offset += len(decompressor.decompress(pending))
            decompressor, pending = (
                None if decompressor.eof else decompressor
            ), decompressor.unused_data


def _read_member(compressed: bytes) -> WarcRecord:
    """Parse a gzip member's WARC headers, deferring block decompression until it is requested."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = decompressor.decompress(compressed, 1024)
    while BLANK_LINE not in prefix and decompressor.unconsumed_tail:
        prefix += decompressor.decompress(decompressor.unconsumed_tail, len(prefix))
    header_bytes, _, block_prefix = prefix.partition(BLANK_LINE)
    headers = _parse_headers(header_bytes)
    size = int(headers["content-length"])
    return WarcRecord(
        headers,
        lambda: (block_prefix + decompressor.decompress(decompressor.unconsumed_tail))[
            :size
        ],
    )


def _iter_stream_records(stream: io.BufferedIOBase) -> Iterator[WarcRecord]:
    header_bytes = b""
    while line := stream.readline():
        if line.strip():
            header_bytes += line
        elif header_bytes:
            headers = _parse_headers(header_bytes)
            header_bytes = b""
            size = int(headers["content-length"])
            end = stream.tell() + size
            yield WarcRecord(headers, partial(_read_exactly, stream, size))
            stream.seek(end)
            _read_exactly(stream, 1)
    if header_bytes:
        raise ValueError("The archive ends inside a record")


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.strip().split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError(f"Not the start of a WARC record: {header_bytes[:60]!r}")
    return headers


def _read_exactly(stream: io.BufferedIOBase, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ValueError("The archive ends inside a record")
    return data
