"""Queries that run each corpus operator on a full table, reducing large outputs to digests.

Every query takes a Spark session and the directory containing the ``documents``, ``pages``,
``labels``, ``benchmark`` and ``embeddings`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from regiocast.llm.archives import archive_pages, base32_sha1, restore_pages
from regiocast.llm.clustering import cluster_vectors
from regiocast.llm.decontamination import find_contamination
from regiocast.llm.extraction import extract_main_text
from regiocast.llm.jaccard import SimilarityConfig, jaccard_components
from regiocast.llm.language import fit_language_model
from regiocast.llm.licenses import scan_licenses
from regiocast.llm.mixing import (
    MixtureBudget,
    cyclic_weights,
    measure_documents,
    plan_mixture,
)
from regiocast.llm.packing import pack_best_fit
from regiocast.llm.quality import apply_quality_rules
from regiocast.llm.repeats import remove_repeated_substrings
from regiocast.llm.tokens import tokenize_into_pieces, tokenizer_path
from regiocast.llm.toxicity import fit_toxicity_model
from regiocast.llm.vectors import Vectors
from regiocast.llm.whitening import fit_whitening
from regiocast.runtime import create_scratch_folder
from regiocast.sources.tables import table_path


def read_corpus(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(sf_dir, name))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what deduplicating 100-byte substrings removes from each document."""
    return remove_repeated_substrings(
        read_corpus(spark, sf_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and filter decision."""
    return apply_quality_rules(read_corpus(spark, sf_dir, "documents")).drop("text")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return the position of each piece."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, sf_dir, "documents"), tokenizer_path(), 2048
    )
    return pack_best_fit(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), 2048)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    documents = read_corpus(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        documents, read_corpus(spark, sf_dir, "labels").where(~held_out)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    documents = read_corpus(spark, sf_dir, "documents")
    return jaccard_components(documents, SimilarityConfig(words=3, percent=90))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives that deduplicate identical payloads."""
    archive_dir = create_scratch_folder(spark, "archives").path
    payload = col("payload")
    archive_pages(read_corpus(spark, sf_dir, "pages"), archive_dir, min_shared_bytes=0)
    payload_bytes = length(payload).cast("long").alias("payload_bytes")
    pages = restore_pages(
        spark, archive_dir, payload_bytes, base32_sha1(payload).alias("payload_digest")
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for a verbatim or edited copy of a benchmark item."""
    documents, benchmark_items = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark_items)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page, excluding site boilerplate."""
    texts = extract_main_text(read_corpus(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of the three base phrases."""
    all_detections = col("detections")
    base_detections = F.filter(all_detections, lambda detection: detection["base"])

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    return scan_licenses(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        coalesce(array_max(all_detections["confidence"]), lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_corpus(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/1024 and whiten them along the top eight principal components.

    ``deviation`` is exactly ``n`` squared times the vector's squared distance from the mean. It
    is null on 64-bit overflow, which happens with several million unit vectors.
    """
    vectors = Vectors.of(read_corpus(spark, sf_dir, "embeddings")).quantized(
        1024, offset=100_000
    )
    whitening = fit_whitening(vectors, components=8)
    n = lit(whitening.spread.count).cast("long")
    sums = lit(whitening.spread.sums.tolist()).cast("array<bigint>")
    scaled_diffs = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(n, x), s)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whitening.apply(vectors).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    explained_variance = lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained_variance, "pos").alias("explained"),
        lit(whitening.identity_error(vectors)).alias("identity_error"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled per document for a mixture with source weights cycling 1, 2, 3."""
    sizes = measure_documents(read_corpus(spark, sf_dir, "documents"))
    mixture = plan_mixture(
        sizes, cyclic_weights(sizes, (1, 2, 3)), MixtureBudget(share=1.0, max_rate=3.0)
    )
    return mixture.report().select(
        "doc_id", "size", "source_size", "target", "taken", "rate"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding, quantized to steps of 1/1024, to one of eight clusters."""
    vectors = Vectors.of(read_corpus(spark, sf_dir, "embeddings"), width=64).quantized(
        1024
    )
    assignments, clusters = cluster_vectors(vectors, k=8, rounds=10, seed=3)
    serialized_centroid = array_join(col("centroid").cast("array<string>"), ",")
    digests = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        sha2(serialized_centroid, 256).alias("centroid_sha256"),
    )
    joined = assignments.join(broadcast(digests), "cluster")
    return joined.select(*assignments.columns, *digests.drop("cluster").columns)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
