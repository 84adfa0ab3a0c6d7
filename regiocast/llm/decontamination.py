"""Detect exact and edited copies of benchmark items in training text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    inline,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from regiocast.llm import arrays
from regiocast.llm.counters import count_hashes, counter_index
from regiocast.llm.tables import select_document_texts, null_to_empty, stored
from regiocast.llm.words import TokenHashes, ngrams, hash_alphanumeric_tokens

MATCH, MISMATCH, GAP = 2, -1, -1

# A bitmap filter drops most n-grams before the join. It is 2**26 bits (8 MB) for any benchmark.
_FILTER_BITS = 26
# The bitmap is split into 64-bit slots, and the longest item length is tracked per slot.
_SLOT_BITS = _FILTER_BITS - 6

_HASH_LIST_TYPE = pa.list_(pa.int64())
_NGRAM_TYPE = pa.struct(
    {"seed": pa.int64(), "bits": pa.float64(), "is_rare": pa.bool_()}
)
_ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "item_words": pa.binary(), "runs": pa.list_(_NGRAM_TYPE)}
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "words": pa.binary(),
        "seeds": _HASH_LIST_TYPE,
    }
)
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "last_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class SeedConfig:
    """Settings for selecting an item's rare ``words``-word n-grams as alignment seeds.

    An n-gram is a seed if its probability under the corpus word frequencies is below
    2**-``min_bits``, or if it is in the rarer half of its item. Rarity is estimated from word
    counts rather than n-gram counts, so an item leaked into thousands of documents is still found.

    An n-gram shared by more than ``holders`` distinct items, such as a stock phrase, is a seed only
    for the ``holders`` shortest ones. Every item also keeps its least shared n-gram, so a verbatim
    copy is always found.

    An item shorter than one n-gram is matched whole. If its words are so common that it would occur
    in the corpus several times by chance, it only matches a text that has no other words.
    """

    words: int = 3
    min_bits: float = 27.0
    holders: int = 4


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    min_score: float = 0.4,
    seed_config: SeedConfig = SeedConfig(),
) -> DataFrame:
    """Flag each document that contains a copy of one of the benchmark ``items`` (item_id, text).

    Returns ``doc_id``, ``contaminated`` (``score`` is at least ``min_score``), ``score`` (the best
    from ``align_items``, or 0) and, for contaminated documents, the best-scoring ``item_id``. Ties
    go to the smallest item id.

    Null or empty texts are clean, as are all texts if there are no items. Texts are never
    truncated: they are searched in passages a few times the length of the candidate items. Rows
    with a null id are dropped, documents are deduplicated by id keeping the maximum text, other
    columns are ignored, and empty input gives an empty result.
    """
    texts = select_document_texts(documents)
    best_match = F.min(struct((-col("score")).alias("loss"), "item_id"))
    matches = (
        _compute_alignments(texts, items, min_score, seed_config)
        .groupBy("doc_id")
        .agg(best_match.alias("best"))
    )
    score = coalesce(-col("best.loss"), lit(0.0))
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            (score >= min_score).alias("contaminated"),
            score.alias("score"),
            when(score >= min_score, col("best.item_id")).alias("item_id"),
        )
    )


def align_items(
    documents: DataFrame,
    items: DataFrame,
    min_score: float = 0.0,
    seed_config: SeedConfig = SeedConfig(),
) -> DataFrame:
    """Align each item with every passage that shares a seed and enough words to reach ``min_score``.

    Case and punctuation are ignored, and in scripts without spaces each character is a word.
    Returns ``doc_id``, ``item_id``, ``last_word`` (the index of the last aligned document word) and
    the Smith-Waterman ``score``, normalized so that a verbatim copy scores 1. Items with the same
    words are deduplicated to the smallest id; items that share an id are searched separately.
    """
    return _compute_alignments(
        select_document_texts(documents), items, min_score, seed_config
    ).distinct()


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score of two word sequences and its end index in ``passage``."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_costs = -GAP * np.arange(len(row))
    best_scores = row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, skipping passage words reduces to a cumulative maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax()) - 1


def _compute_alignments(
    texts: DataFrame, items: DataFrame, min_score: float, seed_config: SeedConfig
) -> DataFrame:
    items = stored(_score_item_ngrams(texts, items, seed_config), "benchmark-items")
    seeds = stored(_select_seeds(items, seed_config), "benchmark-seeds")
    passages = stored(
        _extract_candidate_passages(texts, seeds, seed_config), "benchmark-passages"
    )
    passages = passages.withColumn("passage", xxhash64("start", "seeds"))
    candidate_pairs = (
        passages.select("doc_id", "passage", explode("seeds").alias("seed"))
        .join(seeds, "seed")
        .select("doc_id", "passage", "version")
        .distinct()
        .join(items.drop("runs"), "version")
        .join(passages.drop("seeds"), ["doc_id", "passage"])
        .select("doc_id", "start", "words", "item_id", "item_words")
    )
    return candidate_pairs.mapInArrow(
        partial(_score_pairs, min_score), from_arrow_schema(_ALIGNMENT_SCHEMA)
    )


def _hash_words(texts: pa.Array) -> TokenHashes:
    return hash_alphanumeric_tokens(texts, split_unspaced=True)


def _score_item_ngrams(
    texts: DataFrame, items: DataFrame, seed_config: SeedConfig
) -> DataFrame:
    """Return one row per distinct word sequence (``version``) with its n-grams and their rarity."""
    counts = count_hashes(texts, lambda batch: _hash_words(batch).hashes)
    surprisal = np.log2((counts.sum() + 1) / (counts + 1)).astype(np.float16)
    surprisal_broadcast = texts.sparkSession.sparkContext.broadcast(surprisal)
    # An n-gram with this surprisal is expected to occur by chance under four times in the corpus.
    min_short_item_bits = min(
        seed_config.min_bits, float(np.log2(counts.sum() + 1)) - 2
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            words, rows = _hash_words(batch["text"]), []
            per_text = zip(
                words.per_text(), ngrams(words, seed_config.words).per_text()
            )
            for item_id, (item_words, ngram_hashes) in zip(
                batch["item_id"].to_pylist(), per_text
            ):
                if len(item_words) == 0:
                    continue
                size = min(len(item_words), seed_config.words)
                bits = np.convolve(
                    surprisal_broadcast.value[counter_index(item_words)],
                    np.ones(size),
                    "valid",
                )
                if size < seed_config.words and bits[0] >= min_short_item_bits:
                    ngram_hashes = ngrams(
                        TokenHashes(item_words, np.array([0, size])), size
                    ).hashes
                is_rare = bits >= min(seed_config.min_bits, np.median(bits))
                scored_ngrams = zip(
                    ngram_hashes.view(np.int64).tolist(),
                    bits.tolist(),
                    is_rare.tolist(),
                )
                rows.append((item_id, item_words.tobytes(), list(set(scored_ngrams))))
            yield arrays.rows_to_batch(rows, _ITEM_SCHEMA)

    item_texts = items.select(
        col("item_id").cast("long"), null_to_empty("text").alias("text")
    )
    grouped_items = (
        item_texts.dropna()
        .mapInArrow(score_batches, from_arrow_schema(_ITEM_SCHEMA))
        .groupBy("item_words")
    )
    unique_items = grouped_items.agg(
        F.min("item_id").alias("item_id"), first("runs").alias("runs")
    )
    return unique_items.withColumn("version", xxhash64("item_words"))


def _select_seeds(items: DataFrame, seed_config: SeedConfig) -> DataFrame:
    """Return each ``seed`` with the ``version`` and ``n_words`` of the few items it indexes."""
    n_words = expr("int(length(item_words) DIV 8) AS n_words")
    item_ngrams = items.select("version", n_words, inline("runs"))
    # Spark also applies this window limit before the shuffle, so common n-grams do not cause skew.
    rank = row_number().over(Window.partitionBy("seed").orderBy("n_words", "version"))
    rare_seeds = (
        item_ngrams.where("is_rare")
        .withColumn("place", rank)
        .where(col("place") <= seed_config.holders)
    )
    least_shared_seed = F.min(struct("count", -col("bits"), "seed"))["seed"].alias(
        "seed"
    )
    ngrams_with_counts = item_ngrams.join(item_ngrams.groupBy("seed").count(), "seed")
    fallback_seeds = ngrams_with_counts.groupBy("version", "n_words").agg(
        least_shared_seed
    )
    return fallback_seeds.union(rare_seeds.select(fallback_seeds.columns)).distinct()


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, seed_config: SeedConfig
) -> DataFrame:
    """Extract passages around possible seed hits, wide enough for any alignment through them."""
    bit_index = shiftrightunsigned("seed", 64 - _FILTER_BITS)
    seeds_by_slot = seeds.withColumn("bit", bit_index).groupBy(
        shiftright("bit", _FILTER_BITS - _SLOT_BITS)
    )
    slot_stats = seeds_by_slot.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))"),
        F.max("n_words"),
        expr(f"bit_or(shiftleft(1L, least(n_words, {seed_config.words})))"),
    )
    slots, bitmasks, max_lengths, size_masks = (
        column.to_numpy() for column in slot_stats.toArrow()
    )
    seed_filter = np.zeros(1 << _SLOT_BITS, "<i8")
    max_spans = np.zeros(1 << _SLOT_BITS, np.int32)
    # Beyond this many words, an alignment's gap penalties exceed its maximum match score.
    seed_filter[slots], max_spans[slots] = bitmasks, max_lengths * (1 + MATCH // -GAP)
    short_sizes = [
        size for size in range(1, seed_config.words) if (size_masks >> size & 1).any()
    ]
    filter_broadcast = texts.sparkSession.sparkContext.broadcast(
        (seed_filter.view(np.uint8), max_spans)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            passages = _scan(
                batch, [*short_sizes, seed_config.words], *filter_broadcast.value
            )
            yield arrays.rows_to_batch(list(passages), _PASSAGE_SCHEMA)

    return texts.mapInArrow(scan_batches, from_arrow_schema(_PASSAGE_SCHEMA))


def _scan(
    batch: pa.RecordBatch,
    ngram_sizes: list[int],
    seed_filter: np.ndarray,
    max_spans: np.ndarray,
) -> Iterator[tuple]:
    """Yield a batch's passages. Seeds share a passage only if their items have similar lengths."""
    words = _hash_words(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    for batch_ngrams in (ngrams(words, size) for size in ngram_sizes):
        bit_indices = (batch_ngrams.hashes >> np.uint64(64 - _FILTER_BITS)).view(
            np.int64
        )
        candidates = np.flatnonzero(
            seed_filter[bit_indices >> 3] >> (bit_indices & 7) & 1
        )
        spans = max_spans[bit_indices[candidates] >> (_FILTER_BITS - _SLOT_BITS)]
        span_buckets = np.frexp(spans)[1]
        for bucket in np.unique(span_buckets):
            hits = candidates[span_buckets == bucket]
            max_span = int(spans[span_buckets == bucket].max())
            doc_indices = np.searchsorted(batch_ngrams.offsets, hits, "right") - 1
            passage_starts = _find_passage_starts(hits, doc_indices, max_span)
            for doc_index, passage_hits in zip(
                doc_indices[passage_starts], np.split(hits, passage_starts[1:])
            ):
                doc_words = words.hashes[
                    words.offsets[doc_index] : words.offsets[doc_index + 1]
                ]
                first_hit, last_hit = (
                    passage_hits[[0, -1]] - batch_ngrams.offsets[doc_index]
                )
                start = max(first_hit - max_span, 0)
                seeds = np.unique(batch_ngrams.hashes[passage_hits]).view(np.int64)
                yield doc_ids[doc_index], start, doc_words[
                    start : last_hit + max_span
                ].tobytes(), seeds


def _find_passage_starts(
    hits: np.ndarray, doc_indices: np.ndarray, max_span: int
) -> np.ndarray:
    """Return the index of each passage's first hit; the rest follow within ``max_span`` words.

    A passage is aligned with every item it shares a seed with. Without a bound on passage length,
    a document that contains a whole benchmark would take quadratic time.
    """
    is_cluster_start = arrays.changes(doc_indices) | (
        np.diff(hits, prepend=0) > max_span
    )
    offset_in_cluster = hits - np.maximum.accumulate(
        np.where(is_cluster_start, hits, 0)
    )
    return np.flatnonzero(
        is_cluster_start | arrays.changes(offset_in_cluster // max_span)
    )


def _score_pairs(
    min_score: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in batched(arrays.iter_rows(batches), 1024):
        rows = []
        for doc_id, start, words, item_id, item_words in pairs:
            item = np.frombuffer(item_words, np.uint64)
            passage = np.frombuffer(words, np.uint64)
            # The fraction of item words present in the passage is an upper bound on the score.
            if np.isin(item, passage, kind="sort").mean() >= min_score:
                raw_score, end_index = smith_waterman(item, passage)
                rows.append(
                    (
                        doc_id,
                        item_id,
                        raw_score / (MATCH * len(item)),
                        start + end_index,
                    )
                )
        yield arrays.rows_to_batch(rows, _ALIGNMENT_SCHEMA)
