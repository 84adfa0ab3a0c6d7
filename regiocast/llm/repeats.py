"""Exact substring deduplication: keep only the first occurrence of every long substring.

A *window* is a substring of the minimum length. Equal windows must end up in the same suffix array,
but no single task can index the whole corpus, so Spark first partitions the text into blocks:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings. Equal windows
   have equal anchors, so windows whose anchor occurs only once are unique and need no index.
2. All windows with a repeated anchor are routed to its *home*, the location of its first
   occurrence. Adjacent windows usually share a home and are shuffled together as one passage.
3. Each block of homes is indexed with a Burrows-Wheeler transform, which identifies exactly the
   windows that have an earlier occurrence.
4. A skewed anchor is salted across several blocks, each of which keeps its local first occurrence
   of a window. A second, much longer anchor proves most of those unique, and an aggregation picks
   the earliest of the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from regiocast.llm import arrays
from regiocast.llm.burrows_wheeler import has_earlier_occurrence
from regiocast.llm.tables import select_document_texts, stored, materialize_with_cleanup

_HOME_BYTES = 1 << 10
_BLOCK_BYTES = 1 << 17
# Long texts are anchored, salted and shuffled in chunks of this many windows.
_STRETCH = 1 << 15

_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "uses": pa.int32(),
    }
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "salted": pa.bool_(),
        "content": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "anchor": pa.int64(),
        "content": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
        "mended": pa.string(),
    }
)


class _Passage(NamedTuple):
    doc_id: int
    start: int
    salted: bool
    content: bytes


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 100, salt_threshold: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never span
    documents and are matched against the original input. ``salt_threshold`` is roughly how many
    occurrences of one anchor go to a single block; it does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (maximal removed byte ranges as ``start`` and
    exclusive ``stop``), ``kept`` (the remaining bytes) and ``text`` (``kept`` without partial
    characters left at span boundaries). Null text is treated as empty, and texts shorter than
    ``min_length`` are unchanged. Very long texts are searched in chunks, and a text that only
    repeats a short pattern is cheaper to process than prose. Rows with a null id are dropped,
    duplicate ids keep the greatest text, other columns are ignored, and empty input produces an
    empty result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    texts = select_document_texts(documents).select(
        "doc_id", col("text").cast("binary")
    )
    spans = materialize_with_cleanup(
        lambda: _search(texts, min_length, salt_threshold), "repeat-spans"
    )
    deduplicated = texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )
    text = coalesce("mended", col("kept").cast("string"))
    return deduplicated.select("doc_id", "n_bytes", "spans", "kept", text.alias("text"))


def _search(texts: DataFrame, length: int, salt_threshold: int) -> DataFrame:
    def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        return df.mapInArrow(partial(func, length=length), from_arrow_schema(schema))

    routes = stored(
        _assign_segments_to_blocks(
            map_batches(texts, _segment_texts, _SEGMENT_SCHEMA), salt_threshold
        ),
        "repeat-routes",
    )
    passages = map_batches(
        texts.join(routes, "doc_id"), _extract_passages, _PASSAGE_SCHEMA
    )
    blocks = passages.repartition("block").sortWithinPartitions("block")
    matches = stored(
        map_batches(blocks, _search_blocks, _MATCH_SCHEMA), "repeat-findings"
    )
    return _compute_removed_spans(matches, length)


def _assign_segments_to_blocks(segments: DataFrame, salt_threshold: int) -> DataFrame:
    """Return each document's candidate duplicate segments, each with its target block."""
    location = col("doc_id").bitwiseXOR(shiftleft(expr(f"start DIV {_HOME_BYTES}"), 40))
    n_salts = F.pow(lit(2), ceil(log2(ceil(col("uses") / salt_threshold)))).cast("long")
    anchor_homes = (
        segments.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), F.min(location).alias("home"))
        .where("uses > 1")
        .select("anchor", "home", n_salts.alias("salts"))
    )
    salt = pmod(xxhash64("doc_id", expr(f"start DIV {_STRETCH}")), col("salts"))
    route = struct(
        "start",
        "windows",
        xxhash64("home", salt).alias("block"),
        (col("salts") > 1).alias("salted"),
    )
    routed_segments = segments.join(stored(anchor_homes, "repeat-homes"), "anchor")
    return routed_segments.groupBy("doc_id").agg(
        sort_array(collect_list(route)).alias("routes")
    )


def _compute_removed_spans(matches: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges to remove per document, including duplicates across salted blocks."""
    runs = matches.where(col("anchor").isNotNull())
    repeated_anchors = stored(
        runs.groupBy("anchor").count().where("count > 1"), "repeat-long-anchors"
    )
    duplicates = matches.where(col("anchor").isNull()).select("doc_id", "start", "stop")
    duplicates = duplicates.union(
        _find_cross_block_duplicates(
            runs.join(repeated_anchors, "anchor", "left_semi"), length
        )
    )
    spans = sort_array(collect_list(array("start", "stop")))
    return duplicates.groupBy("doc_id").agg(spans.alias("spans"))


def _find_cross_block_duplicates(runs: DataFrame, length: int) -> DataFrame:
    """Return the byte range of each run's windows that have an earlier occurrence in another block.

    All windows in a run overlap, so the duplicates form one contiguous range.
    """
    starts = sequence("start", col("stop") - length)
    window = substring("content", col("at") - col("start") + 1, length)
    first_occurrences = (
        runs.select("*", explode(starts).alias("at"))
        .groupBy(window.alias("window"))
        .agg(F.min(struct("doc_id", "start", "at")).alias("earliest"))
        .select("earliest.*")
        .groupBy("doc_id", "start")
        .agg(collect_list("at").alias("staying"))
    )
    duplicate_starts = array_except(starts, coalesce("staying", array()))
    start = array_min(duplicate_starts)
    stop = array_max(duplicate_starts) + length
    joined = runs.join(first_occurrences, ["doc_id", "start"], "left")
    return joined.select("doc_id", start.alias("start"), stop.alias("stop")).dropna()


def _segment_texts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs that share an anchor, and count its ``uses`` per run.

    A single anchor occurrence has a different offset in each window, so those windows are all
    distinct. In periodic text the anchor occurs very often, so the count is capped based on the
    length of the run.
    """
    for batch in arrays.slice_text_batches(batches, 1 << 20):
        data, offsets = arrays.to_byte_buffer(batch["text"])
        if len(data) < length:
            continue
        chunk_offsets = range(0, len(data) - length + 1, _STRETCH)
        chunks = (
            data[offset : offset + _STRETCH + length - 1] for offset in chunk_offsets
        )
        chunk_runs = [
            _find_minimizer_runs(chunk, length, length // 3) for chunk in chunks
        ]
        run_starts = np.concatenate(
            [starts + offset for offset, (starts, _) in zip(chunk_offsets, chunk_runs)]
        )
        anchors = np.concatenate([anchors for _, anchors in chunk_runs])

        starts = np.sort(np.concatenate([run_starts, offsets[:-1]]))
        rows = np.searchsorted(offsets[:-1], starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - length + 1
        )
        non_empty = stops > starts
        starts, stops, rows = starts[non_empty], stops[non_empty], rows[non_empty]
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1].view(
            np.int64
        )
        n_windows, starts = stops - starts, starts - offsets[rows]

        keys = (rows, anchors, starts // _STRETCH)
        group_starts = np.flatnonzero(np.any([*map(arrays.changes, keys)], axis=0))
        n_windows, n_occurrences = np.add.reduceat(n_windows, group_starts), np.diff(
            group_starts, append=len(starts)
        )
        uses = np.minimum(n_occurrences, 2 + n_windows // length)
        int32_columns = (
            column.astype(np.int32)
            for column in (starts[group_starts], n_windows, uses)
        )
        columns = [
            anchors[group_starts],
            batch["doc_id"].take(rows[group_starts]),
            *int32_columns,
        ]
        yield pa.record_batch(columns, schema=_SEGMENT_SCHEMA)


def _find_minimizer_runs(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer moves, and its hash at each of them.

    A window's minimizer is the leftmost minimum hash among its ``width``-byte substrings.
    """
    n_words = max(1, width // 8)
    n_hashes = len(data) - 8 * n_words + 1
    word_hashes = arrays.mix64(arrays.sliding_uint64(data).copy())
    hashes = word_hashes[:n_hashes]
    for offset in range(8, 8 * n_words, 8):
        hashes = (
            hashes * arrays.ODD_MULTIPLIER + word_hashes[offset : offset + n_hashes]
        )

    minima = hashes
    covered = 1
    hashes_per_window = length - 8 * n_words + 1
    while covered < hashes_per_window:
        shift = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    is_run_start = arrays.changes(minima)
    is_run_start[1:] |= hashes[: len(minima) - 1] == minima[:-1]
    return np.flatnonzero(is_run_start), minima[is_run_start]


def _extract_passages(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments with the same target block into passages and extract their bytes."""
    for batch in arrays.slice_text_batches(batches, 1 << 21):
        rows = pc.list_parent_indices(batch["routes"]).to_numpy()
        starts, n_windows, blocks, salted = map(
            np.asarray, batch["routes"].flatten().flatten()
        )
        stops = starts + n_windows
        keys = (rows, blocks, salted, starts // _STRETCH)
        is_first = np.any(
            [starts != np.roll(stops, 1), *map(arrays.changes, keys)], axis=0
        )
        rows = rows[is_first]
        starts = starts[is_first]
        stops = stops[np.roll(is_first, -1)] + length - 1

        texts = batch["text"].to_pylist()
        spans = zip(rows.tolist(), starts.tolist(), stops.tolist())
        contents = [texts[row][start:stop] for row, start, stop in spans]
        columns = [
            blocks[is_first],
            batch["doc_id"].take(rows),
            starts,
            salted[is_first],
            contents,
        ]
        yield pa.record_batch(columns, schema=_PASSAGE_SCHEMA)


def _search_blocks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Search each complete block for repeats, batching small blocks into one index."""
    passages, buffered_bytes = [], 0
    for _, rows in arrays.iter_groups(batches, 1):
        passages += map(_Passage._make, rows)
        buffered_bytes += sum(len(content) for *_, content in rows)
        if buffered_bytes >= _BLOCK_BYTES:
            yield arrays.rows_to_batch(
                list(_find_repeats(passages, length)), _MATCH_SCHEMA
            )
            passages, buffered_bytes = [], 0
    if passages:
        yield arrays.rows_to_batch(list(_find_repeats(passages, length)), _MATCH_SCHEMA)


def _find_repeats(passages: list[_Passage], length: int) -> Iterator[tuple]:
    """Yield duplicate byte ranges, then the runs of salted windows that are local first occurrences.

    Only the latter include an anchor and content, which the cross-block check needs.
    """
    first_by_content: dict[bytes, _Passage] = {}
    for passage in sorted(passages):
        if first_by_content.setdefault(passage.content, passage) is not passage:
            yield passage.doc_id, passage.start, passage.start + len(
                passage.content
            ), None, None

    unique_passages = list(first_by_content.values())
    sizes = np.array([len(content) + 1 for content in first_by_content])
    offsets = arrays.sizes_to_offsets(sizes)
    text = b"\0".join([*first_by_content, b""])
    symbols = np.frombuffer(text, np.uint8) + np.uint16(1)
    symbols[offsets[1:] - 1] = 0
    repeated = has_earlier_occurrence(symbols, length)
    unresolved = (
        np.repeat([passage.salted for passage in unique_passages], sizes) & ~repeated
    )
    boundary_windows = arrays.concat_ranges(
        offsets[1:] - length, np.full_like(sizes, length)
    )
    repeated[boundary_windows] = unresolved[boundary_windows] = False

    def to_document_spans(
        starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        for i, start, stop in zip(
            passage_indices.tolist(), starts.tolist(), stops.tolist()
        ):
            shift = unique_passages[i].start - int(offsets[i])
            yield unique_passages[i].doc_id, start + shift, stop + shift + length - 1

    for span in to_document_spans(*arrays.find_true_runs(repeated)):
        yield *span, None, None
    if unresolved.any():
        run_starts, anchors = _find_minimizer_runs(
            np.frombuffer(text, np.uint8), length, length * 9 // 10
        )
        boundaries = np.union1d(run_starts, arrays.find_run_starts(unresolved))
        starts = boundaries[:-1][unresolved[boundaries[:-1]]]
        stops = boundaries[1:][unresolved[boundaries[:-1]]]
        anchors = (
            anchors[np.searchsorted(run_starts, starts, "right") - 1]
            .view(np.int64)
            .tolist()
        )
        for span, anchor, start, stop in zip(
            to_document_spans(starts, stops), anchors, starts, stops
        ):
            yield *span, anchor, text[start : stop + length - 1]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's byte ranges into maximal spans and remove them from its text."""
    for batch in arrays.slice_text_batches(batches, 1 << 21):
        results = []
        for doc_id, text, removed_ranges in arrays.iter_rows([batch]):
            boundaries = [0]
            for start, stop in removed_ranges or ():
                if len(boundaries) > 1 and start <= boundaries[-1]:
                    boundaries[-1] = max(boundaries[-1], stop)
                else:
                    boundaries += [start, stop]
            spans = list(zip(boundaries[1::2], boundaries[2::2]))
            parts = [
                text[start:stop] for start, stop in batched([*boundaries, len(text)], 2)
            ]
            decoded_text = (
                "".join(part.decode(errors="ignore") for part in parts)
                if spans
                else None
            )
            results.append((doc_id, len(text), spans, b"".join(parts), decoded_text))
        yield arrays.rows_to_batch(results, _RESULT_SCHEMA)
