"""Exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

With A the document-by-n-gram incidence matrix, the overlaps are A times its transpose. Only the
blocks of that product that can contain a similar pair are computed:

1. Identical rows of A are deduplicated.
2. Set sizes give a lower bound on the overlap, so similar documents share several of their rarest
   n-grams (the prefix filter, in the extended form of Wang, Li and Feng, 2012). Documents that
   share such an n-gram are assigned to the block of the first document that contains it.
3. Each block is split into bands of bounded size. Each band is multiplied with itself and with the
   block's pivot, and pairs below the minimum overlap for their sizes are discarded.
4. Two rows connected to the pivot are already in the same component. Cross-band products are only
   needed for the other rows, so a large cluster of near-duplicates takes linear time.
5. Rare n-grams unique to a row add nothing to any overlap, which bounds the size of the rows it can
   match. Rows are banded by that bound and band pairs that cannot match are skipped, so many
   documents that share a template without being similar also take linear time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from regiocast.llm import arrays
from regiocast.llm.components import connected_components
from regiocast.llm.counters import COUNTER_BITS, count_hashes, counter_index
from regiocast.llm.overlaps import label_components, threshold_jaccard_matrix
from regiocast.llm.tables import select_document_texts, stored, materialize_with_cleanup
from regiocast.llm.words import TokenHashes, ngrams, hash_whitespace_tokens

# N-grams per unit of row weight. Weighting gives bands of long documents fewer rows.
_NGRAMS_PER_UNIT = 1024

_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "must_share": pa.int32(),
    }
)
_MATRIX_ROW_SCHEMA = pa.schema({"doc_id": pa.int64(), "ngrams": pa.binary()})
_BLOCK_COMPONENT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "first": pa.int64(),
        "settled": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the minimum Jaccard similarity for a match, in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 10 <= self.percent <= 100:
            raise ValueError("words must be positive and percent between 10 and 100")

    def shingles(self, texts: pa.Array) -> TokenHashes:
        return ngrams(hash_whitespace_tokens(texts), self.words)

    def prefix_rule(self, size: int) -> tuple[int, int]:
        """Return the prefix length and the required prefix overlap for a set of ``size`` shingles."""
        min_overlap = -(-self.percent * size // 100)
        return size - min_overlap + 1 + size // 20, 1 + min_overlap // 20


def jaccard_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    band_rows: int = 256,
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased; a text with too few words forms a
    single shingle. Shingles are compared by 64-bit hash. ``band_rows`` limits how many rows a task
    multiplies at once and does not affect the result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component. A
    text that is null or has no words matches nothing, and a very long one is compared in full, in a
    band with fewer rows. Rows with a null id are dropped, rows are deduplicated by id keeping the
    maximum text, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_document_texts(documents)
    return materialize_with_cleanup(
        lambda: _find_duplicate_components(texts, similarity, band_rows),
        "jaccard-components",
    )


def _find_duplicate_components(
    texts: DataFrame, similarity: SimilarityConfig, band_rows: int
) -> DataFrame:
    signatures = stored(_compute_signatures(texts, similarity), "jaccard-outlines")
    non_empty = signatures.where("n_shingles > 0")
    canonical_docs = (
        non_empty.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = non_empty.join(
        stored(canonical_docs, "jaccard-originals"), "fingerprint"
    )
    duplicates = duplicates.where("doc_id > original").select("doc_id", "original")

    members = stored(
        _assign_blocks(non_empty.join(duplicates, "doc_id", "left_anti")),
        "jaccard-blocks",
    )
    roots = connected_components(
        _find_similarity_edges(texts, members, similarity, band_rows)
    )
    return (
        signatures.join(duplicates, "doc_id", "left")
        .select("doc_id", "n_shingles", coalesce("original", "doc_id").alias("node"))
        .join(roots, "node", "left")
        .select("doc_id", "n_shingles", coalesce("root", "node").alias("component_id"))
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, fingerprint and prefix of rarest shingles."""
    counts = count_hashes(texts, lambda batch: similarity.shingles(batch).hashes)
    frequency_ranks = np.empty(len(counts), np.uint32)
    frequency_ranks[np.argsort(counts, kind="stable")] = np.arange(
        len(counts), dtype=np.uint32
    )
    ranks_broadcast = texts.sparkSession.sparkContext.broadcast(frequency_ranks)
    low_bits = np.uint64(64 - COUNTER_BITS)

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            hashes, offsets = similarity.shingles(batch["text"])
            # Replace each hash's leading bits with its counter's rank so rare shingles sort first.
            counter_indices = counter_index(hashes)
            hashes ^= (counter_indices ^ ranks_broadcast.value[counter_indices]).view(
                np.uint64
            ) << low_bits
            rows = []
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(),
                _iter_shingle_sets(TokenHashes(hashes, offsets)),
            ):
                prefix_length, min_prefix_overlap = similarity.prefix_rule(
                    len(shingles)
                )
                fingerprint = hashlib.sha256(shingles).digest()[:16]
                prefix = shingles[:prefix_length].view(np.int64)
                rows.append(
                    (doc_id, len(shingles), fingerprint, prefix, min_prefix_overlap)
                )
            yield arrays.rows_to_batch(rows, _SIGNATURE_SCHEMA)

    return texts.mapInArrow(build_signatures, from_arrow_schema(_SIGNATURE_SCHEMA))


def _assign_blocks(signatures: DataFrame) -> DataFrame:
    """Assign documents to blocks so that every similar pair shares at least one block."""
    prefix_shingles = signatures.select("doc_id", explode("prefix").alias("shingle"))
    shared_shingles = (
        prefix_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("block"))
        .where("holders > 1")
    )
    blocks_by_rarity = sort_array(collect_list(struct("holders", "block")))["block"]
    doc_blocks = prefix_shingles.join(
        stored(shared_shingles, "jaccard-shared"), "shingle"
    )
    doc_blocks = doc_blocks.groupBy("doc_id").agg(blocks_by_rarity.alias("blocks"))

    # The rarest shingle shared by two matching prefixes is followed by must_share - 1 others.
    n_required_blocks = greatest(F.size("blocks") - col("must_share") + 1, lit(0))
    sizes = signatures.select(
        "doc_id", "n_shingles", "must_share", F.size("prefix").alias("rare")
    )
    return doc_blocks.join(sizes, "doc_id").select(
        "doc_id",
        "n_shingles",
        (col("n_shingles") - col("rare") + F.size("blocks")).alias("sharable"),
        ceil(col("n_shingles") / _NGRAMS_PER_UNIT).alias("weight"),
        (F.size("blocks") / col("n_shingles")).alias("typical"),
        explode(array_distinct(F.slice("blocks", 1, n_required_blocks))).alias("block"),
    )


def _find_similarity_edges(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig, band_rows: int
) -> DataFrame:
    """Return edges with the same components as all similar pairs, at most one per row and product."""
    blocks = (
        members.groupBy("block")
        .agg(
            F.count("*").alias("members"),
            ceil(F.sum("weight") / band_rows).alias("bands"),
            F.max(struct("typical", "doc_id"))["doc_id"].alias("pivot"),
        )
        .where("members > 1")
    )
    members = members.join(stored(blocks, "jaccard-bands"), "block")
    matrix_rows = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    matrix_rows = matrix_rows.mapInArrow(
        partial(_build_matrix_rows, similarity=similarity),
        from_arrow_schema(_MATRIX_ROW_SCHEMA),
    )
    matrix_rows = stored(matrix_rows, "jaccard-rows")

    def multiply_bands(operands: DataFrame) -> DataFrame:
        products = operands.join(matrix_rows, "doc_id").repartition("block", "product")
        sorted_products = products.sortWithinPartitions("block", "product", "doc_id")
        return sorted_products.select(
            "block", "product", "doc_id", "settled", "ngrams"
        ).mapInArrow(
            partial(_find_block_components, percent=similarity.percent),
            from_arrow_schema(_BLOCK_COMPONENT_SCHEMA),
        )

    is_pivot = col("doc_id") == col("pivot")
    assigned_bands = when(is_pivot, _index_range("bands")).otherwise(
        array(_hash_band("bands"))
    )
    within_band = members.select(
        "block",
        "doc_id",
        is_pivot.alias("settled"),
        explode(assigned_bands).alias("product"),
    )
    within_band = stored(multiply_bands(within_band), "jaccard-within")
    multi_band_members = (
        members.where("bands > 1")
        .join(within_band, ["block", "doc_id"])
        .where(~is_pivot)
    )
    cross_band = multiply_bands(
        _band_pairs(multi_band_members, similarity.percent, band_rows)
    )
    return within_band.unionByName(cross_band).select("doc_id", "first")


def _band_pairs(members: DataFrame, percent: int, band_rows: int) -> DataFrame:
    """Return the rows of each band pair that may contain a match for a row unconnected to the pivot.

    Of two rows, take the one whose prefix ends first in rarity order. A shingle that appears in no
    other prefix cannot appear in the other row at all, so at most ``sharable`` shingles can
    overlap, and the other row can have at most ``room`` shingles.
    """
    max_match_size = expr(
        f"sharable * {100 + percent} DIV {percent} - n_shingles AS room"
    )
    members = members.select(
        "block", "doc_id", "weight", "settled", "n_shingles", max_match_size
    )
    members = _assign_bands(stored(members, "jaccard-banded"), band_rows)
    bands = members.groupBy("block", "band", "settled").agg(
        F.max("room").alias("room"), F.min("n_shingles").alias("smallest")
    )
    bands = bands.withColumn(
        "least", F.min("smallest").over(Window.partitionBy("block"))
    )
    candidate_bands = bands.where("room >= least").select(
        "block", "band", "settled", "room"
    )
    partner_bands = bands.selectExpr(
        "block", "band AS partner", "settled AS also", "smallest"
    )
    product_id = shiftleft(least("band", "partner"), 32) + greatest("band", "partner")
    products = (
        candidate_bands.join(partner_bands, "block")
        .where("room >= smallest AND NOT (settled AND also)")
        .select("block", explode(array("band", "partner")).alias("band"), product_id)
        .toDF("block", "band", "product")
    )
    paired_members = members.join(
        stored(products.distinct(), "jaccard-products"), ["block", "band"]
    )
    return paired_members.select("block", "doc_id", "settled", "product")


def _assign_bands(members: DataFrame, band_rows: int) -> DataFrame:
    """Add ``band``, ordered by ``room`` and odd for ``settled`` rows, without sorting any block."""
    group_keys = ["block", "settled", "room"]
    preceding_weight = F.sum("total").over(
        Window.partitionBy(group_keys[:2]).orderBy("room")
    ) - col("total")
    histogram = members.groupBy(group_keys).agg(F.sum("weight").alias("total"))
    with_offsets = members.join(
        stored(histogram.withColumn("before", preceding_weight), "jaccard-rooms"),
        group_keys,
    )
    band_index = floor((col("before") + _hash_band("total")) / band_rows)
    return with_offsets.withColumn("band", 2 * band_index + col("settled").cast("int"))


def _hash_band(count: str | Column) -> Column:
    return pmod(xxhash64("doc_id"), count)


def _index_range(count: str | Column) -> Column:
    return sequence(lit(0), try_subtract(count, lit(1)))


def _iter_shingle_sets(shingles: TokenHashes) -> Iterator[np.ndarray]:
    for hashes in shingles.per_text():
        hashes.sort()
        yield hashes[arrays.changes(hashes)]


def _build_matrix_rows(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        packed_sets = [
            shingles.tobytes()
            for shingles in _iter_shingle_sets(similarity.shingles(batch["text"]))
        ]
        yield pa.record_batch([batch["doc_id"], packed_sets], schema=_MATRIX_ROW_SCHEMA)


def _find_block_components(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Label each product's rows with their component's first id and whether it includes the pivot.

    A component includes the pivot if any of its rows is ``settled``.
    """

    def iter_labeled_rows() -> Iterator[tuple]:
        for (block, _), operands in arrays.iter_groups(batches, 2):
            doc_ids, settled_flags, packed_sets = zip(*operands)
            shingle_sets = [np.frombuffer(row, np.uint64) for row in packed_sets]
            labels = label_components(
                threshold_jaccard_matrix(shingle_sets, percent)
            ).tolist()
            settled_labels = {
                label for label, is_settled in zip(labels, settled_flags) if is_settled
            }
            for doc_id, label in zip(doc_ids, labels):
                yield block, doc_id, doc_ids[label], label in settled_labels

    for rows in batched(iter_labeled_rows(), 4096):
        yield arrays.rows_to_batch(rows, _BLOCK_COMPONENT_SCHEMA)
