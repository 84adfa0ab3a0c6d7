"""Toxicity scoring with a convolutional network over hashed words and per-language thresholds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from regiocast.llm.arrays import to_byte_buffer, slice_text_batches
from regiocast.llm.convnet import ConvNet, TokenWindows
from regiocast.llm.tables import select_document_texts, stored
from regiocast.llm.words import TokenHashes, hash_alphanumeric_tokens

DEFAULT_THRESHOLD = 0.5

_BUCKET_BITS = 23
_WINDOW_WORDS = 64
_FILTER_WIDTHS = (1, 2, 3) * 8
_EMBEDDING_DEPTH = 8
_DOCUMENTS_PER_STEP = 32
_CALIBRATION_EVERY = 8
_MIN_CALIBRATION_EXAMPLES = 5
# Approximate number of words per training shard.
_SHARD_WORDS = 1 << 21
# Number of equal-width bins in the score histogram used to select thresholds.
_SCORE_LEVELS = 1 << 14
_DENSE_PARAMS = ("kernel", "bias", "readout", "intercept")
_DELTA_COLUMNS = [f"change_{dim}" for dim in range(_EMBEDDING_DEPTH)]
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "threshold": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, the hash ``buckets`` of its embedding rows and per-language thresholds."""

    buckets: np.ndarray
    network: ConvNet
    thresholds: dict[str | None, float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1], the language's ``threshold`` and ``flagged``.

        The score is pooled over all words and depends only on the text. ``lang`` only selects the
        threshold, which defaults to 0.5 for uncalibrated languages. Null and empty texts score the
        same as a text with no in-vocabulary words. Rows with a null id are dropped, and duplicate
        ids are deduplicated by keeping the maximum text. Other columns are ignored, and empty
        input returns an empty result.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            embedding_index = _build_embedding_index(self.buckets)
            for batch in slice_text_batches(batches):
                windows = _build_word_windows(
                    _hash_to_buckets(batch["text"]), embedding_index
                )
                scores = self.network.probabilities(windows)[:, 1].astype(np.float64)
                languages = batch["lang"].to_pylist()
                thresholds = [
                    self.thresholds.get(lang, DEFAULT_THRESHOLD) for lang in languages
                ]
                yield pa.record_batch(
                    [batch["doc_id"], scores, thresholds], schema=_SCORE_SCHEMA
                )

        scored_df = _select_texts_with_language(documents).mapInArrow(
            score_batches, from_arrow_schema(_SCORE_SCHEMA)
        )
        return scored_df.withColumn("flagged", col("score") >= col("threshold"))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, epochs: int = 3, seed: int = 0
) -> ToxicityModel:
    """Train a model on all ``documents`` that have a label in ``labels`` (doc_id, toxic).

    One eighth of the texts is held out to calibrate the thresholds, and the rest is partitioned
    into shards. In each epoch, every shard is trained from the same starting weights and Spark
    averages the weight deltas. Duplicate texts count once. Null labels are ignored, a document
    with conflicting labels is treated as toxic, and a model trained without labels flags nothing.
    """
    examples = stored(_build_examples(documents, labels, seed), "toxicity-examples")
    is_holdout = pmod("draw", lit(_CALIBRATION_EVERY)) == 0
    class_counts = examples.where(is_holdout).groupBy("label").count()
    can_calibrate = (
        class_counts.where(col("count") >= _MIN_CALIBRATION_EXAMPLES).count() == 2
    )
    # If the holdout set is too small to calibrate any threshold, use it for training instead.
    train_df = examples.where(~is_holdout) if can_calibrate else examples
    n_words = train_df.agg(F.sum(col("size") + _WINDOW_WORDS)).first()[0] or 0
    n_shards = math.ceil(n_words / _SHARD_WORDS)

    buckets, evidence = _compute_word_evidence(train_df)
    network = _init_network(evidence, np.random.default_rng(seed))
    for epoch, lr_range in enumerate(
        pairwise(np.linspace(0.01, 0.001, epochs + 1)) if n_shards else ()
    ):
        sharded_df = train_df.select(
            "words", "label", xxhash64("draw", lit(epoch)).alias("turn")
        )
        sharded_df = sharded_df.withColumn("shard", pmod("turn", lit(n_shards)))
        _train_epoch(
            network, buckets, sharded_df.repartition(n_shards, "shard"), lr_range
        )
    thresholds = _calibrate_thresholds(network, buckets, examples.where(is_holdout))
    return ToxicityModel(buckets, network, thresholds)


def find_best_threshold(
    scores: np.ndarray, toxic: np.ndarray, counts: np.ndarray | int = 1
) -> float:
    """Return the threshold that minimizes the sum of the false positive and false negative rates.

    Ties go to the threshold nearest the default. ``counts`` is the number of documents per score.
    """
    unique_scores, score_index = np.unique(
        scores.astype(np.float64), return_inverse=True
    )
    histograms = (
        np.bincount(score_index, class_mask * counts) for class_mask in (toxic, ~toxic)
    )
    cum_toxic, cum_clean = (
        np.append(0, histogram.cumsum()) for histogram in histograms
    )
    if min(cum_toxic[-1], cum_clean[-1]) < _MIN_CALIBRATION_EXAMPLES:
        return DEFAULT_THRESHOLD
    candidates = np.append(
        (unique_scores[1:] + unique_scores[:-1]) / 2, DEFAULT_THRESHOLD
    )
    n_below = np.searchsorted(unique_scores, candidates)
    errors = cum_toxic[n_below] * cum_clean[-1] - cum_clean[n_below] * cum_toxic[-1]
    return float(
        candidates[np.lexsort([np.abs(candidates - DEFAULT_THRESHOLD), errors])[0]]
    )


def _build_examples(documents: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Build deduplicated examples with packed ``words``, their ``size``, ``label`` and ``lang``.

    ``draw`` is a seeded hash of the text, used for the holdout split and for shuffling.
    """

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = [
                bucket_ids.tobytes()
                for bucket_ids in _hash_to_buckets(batch["text"]).per_text()
            ]
            yield batch.drop_columns("text").append_column(
                "words", pa.array(words, pa.binary())
            )

    label_agg = F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
    texts = _select_texts_with_language(documents).withColumn(
        "draw", xxhash64("text", lit(seed))
    )
    deduplicated_df = (
        texts.drop("text")
        .join(labels.groupBy("doc_id").agg(label_agg).dropna(), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    packed_df = texts.mapInArrow(
        pack_words, "doc_id long, lang string, draw long, words binary"
    )
    return packed_df.join(deduplicated_df.drop("draw"), "doc_id").selectExpr(
        "*", "length(words) DIV 4 AS size"
    )


def _compute_word_evidence(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen in two or more texts and each one's probability of marking toxicity.

    The prior assumes that one word in 2,000 is a marker, which multiplies the odds of toxicity
    by 50.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean_counts, toxic_counts = counts_by_label = np.zeros(
            (2, 1 << _BUCKET_BITS), np.int32
        )
        for batch in batches:
            for bucket_ids, label in zip(
                _unpack_words(batch["words"]).per_text(), batch["label"].to_numpy()
            ):
                # NumPy increments a repeated index only once, so this counts document frequency.
                counts_by_label[label][bucket_ids] += 1
        seen = np.flatnonzero(np.logical_or(clean_counts, toxic_counts)).astype(
            np.int32
        )
        yield pa.record_batch(
            {"bucket": seen, "clean": clean_counts[seen], "toxic": toxic_counts[seen]}
        )

    labelled_df = examples.select("words", "label")
    partial_counts = labelled_df.mapInArrow(
        count_buckets, "bucket int, clean int, toxic int"
    )
    sums = expr("sum(clean + toxic) AS in_all"), expr("sum(toxic) AS in_toxic")
    bucket_counts = stored(
        partial_counts.groupBy("bucket").agg(*sums), "toxicity-words"
    )
    n_total, n_toxic = (
        total or 0
        for total in bucket_counts.agg(F.sum("in_all"), F.sum("in_toxic")).first()
    )
    vocabulary = bucket_counts.where("in_all > 1").toArrow().sort_by("bucket")
    buckets, doc_freq, toxic_doc_freq = (column.to_numpy() for column in vocabulary)
    base_rate = (n_toxic + 1) / (n_total + 2)
    log_odds = (
        toxic_doc_freq * np.log(50) - doc_freq * np.log1p(49 * base_rate) - np.log(2000)
    )
    return buckets, 0.5 + 0.5 * np.tanh(log_odds / 2)


def _train_epoch(
    network: ConvNet,
    buckets: np.ndarray,
    sharded_df: DataFrame,
    lr_range: tuple[float, float],
) -> None:
    """Train one epoch, updating each weight row by its mean delta over the shards that changed it.

    The dense parameters are packed as extra rows after the embedding.
    """
    # Broadcast plain arrays so that executors without this package can deserialize them.
    broadcast_model = sharded_df.sparkSession.sparkContext.broadcast(
        (vars(network), buckets)
    )
    n_rows = len(network.embedding)

    def train_shard(shard: pa.Table) -> pa.Table:
        (initial_params, known_buckets), shard = (
            broadcast_model.value,
            shard.combine_chunks(),
        )
        words = _unpack_words(shard["words"].chunk(0))
        labels = shard["label"].to_numpy()
        windows = _build_word_windows(words, _build_embedding_index(known_buckets))
        is_used = np.arange(n_rows) == 0
        is_used[windows.tokens] = True
        windows = windows._replace(
            tokens=(is_used.cumsum(dtype=np.int32) - 1)[windows.tokens]
        )
        dense_params = {name: initial_params[name].copy() for name in _DENSE_PARAMS}
        local_network = ConvNet(
            initial_params["embedding"][is_used],
            reach=initial_params["reach"],
            **dense_params,
        )
        initial_weights = _dense_params_to_rows(local_network)
        order = np.lexsort([labels, shard["turn"].to_numpy()])
        batch_indices = np.array_split(order, -(-len(order) // _DOCUMENTS_PER_STEP))
        batches = (
            (windows.take(indices), labels[indices]) for indices in batch_indices
        )
        local_network.train(batches, np.linspace(*lr_range, len(batch_indices)))
        deltas = _dense_params_to_rows(local_network) - initial_weights
        row_ids = np.append(
            np.flatnonzero(is_used), n_rows + np.arange(len(deltas) - is_used.sum())
        )
        is_updated = deltas.any(axis=1)
        return pa.table(
            [row_ids[is_updated], *deltas[is_updated].T], ["row", *_DELTA_COLUMNS]
        )

    schema = ", ".join(["row long", *(f"{name} float" for name in _DELTA_COLUMNS)])
    mean_deltas = (
        sharded_df.groupBy("shard").applyInArrow(train_shard, schema).groupBy("row")
    )
    mean_deltas = stored(
        mean_deltas.agg(
            *(avg(name).cast("float").alias(name) for name in _DELTA_COLUMNS)
        ),
        "epoch",
    )
    row_ids, *delta_columns = (column.to_numpy() for column in mean_deltas.toArrow())
    broadcast_model.unpersist()
    weights = _dense_params_to_rows(network)
    weights[row_ids] += np.column_stack(delta_columns)
    network.embedding, remaining = weights[:n_rows], weights[n_rows:].ravel()
    for param in (getattr(network, name) for name in _DENSE_PARAMS):
        param[:], remaining = (
            remaining[: param.size].reshape(param.shape),
            remaining[param.size :],
        )


def _dense_params_to_rows(network: ConvNet) -> np.ndarray:
    flat = np.concatenate(
        [getattr(network, name).ravel() for name in ("embedding", *_DENSE_PARAMS)]
    )
    return np.pad(flat, (0, -len(flat) % _EMBEDDING_DEPTH)).reshape(
        -1, _EMBEDDING_DEPTH
    )


def _calibrate_thresholds(
    network: ConvNet, buckets: np.ndarray, holdout_df: DataFrame
) -> dict[str | None, float]:
    """Select the best threshold for each language from held-out examples."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embedding_index = _build_embedding_index(buckets)
        for batch in slice_text_batches(batches):
            scores = network.probabilities(
                _build_word_windows(_unpack_words(batch["text"]), embedding_index)
            )[:, 1]
            bins = np.minimum(scores * _SCORE_LEVELS, _SCORE_LEVELS - 1).astype(
                np.int32
            )
            yield batch.drop_columns("text").append_column("level", pa.array(bins))

    def select_threshold(histogram: pa.Table) -> pa.Table:
        bins, labels, counts = (
            histogram[name].to_numpy() for name in ("level", "label", "count")
        )
        threshold = find_best_threshold(
            (bins + 0.5) / _SCORE_LEVELS, labels == 1, counts
        )
        return pa.table({"lang": histogram["lang"][:1], "threshold": [threshold]})

    projected_df = holdout_df.selectExpr("lang", "label", "words AS text")
    binned_df = projected_df.mapInArrow(bin_scores, "lang string, label int, level int")
    by_language = binned_df.groupBy(binned_df.columns).count().groupBy("lang")
    return dict(
        by_language.applyInArrow(
            select_threshold, "lang string, threshold double"
        ).collect()
    )


def _init_network(evidence: np.ndarray, rng: np.random.Generator) -> ConvNet:
    """Initialize one channel and one filter from the word evidence, as in Li et al. (2017).

    Max pooling backpropagates to a single position in a text. With fully random initialization,
    that position is rarely the one offensive word among thousands.
    """
    embedding = 0.02 * rng.standard_normal((len(evidence) + 1, _EMBEDDING_DEPTH))
    embedding[1:, 0] = 4 * evidence
    network = ConvNet.around(embedding, _FILTER_WIDTHS, 2, rng)
    network.kernel[:, 0] = np.arange(len(network.kernel)) == 0
    network.readout[0], network.intercept[:] = (-1, 1), (2, -2)
    return network


def _select_texts_with_language(documents: DataFrame) -> DataFrame:
    return select_document_texts(documents, col("lang").cast("string"))


def _hash_to_buckets(texts: pa.Array) -> TokenHashes:
    hashes, offsets = hash_alphanumeric_tokens(texts)
    return TokenHashes(
        (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32), offsets
    )


def _unpack_words(words: pa.Array) -> TokenHashes:
    data, offsets = to_byte_buffer(words)
    return TokenHashes(data.view(np.int32), offsets // 4)


def _build_embedding_index(buckets: np.ndarray) -> np.ndarray:
    """Map each bucket to its embedding row; out-of-vocabulary buckets map to the padding row."""
    embedding_index = np.zeros(1 << _BUCKET_BITS, np.int32)
    embedding_index[buckets] = np.arange(1, len(buckets) + 1)
    return embedding_index


def _build_word_windows(
    words: TokenHashes, embedding_index: np.ndarray
) -> TokenWindows:
    return TokenWindows.cut(
        embedding_index[words.hashes],
        words.offsets,
        _WINDOW_WORDS,
        max(_FILTER_WIDTHS) - 1,
    )
