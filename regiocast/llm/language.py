"""Language identification with a convolutional network over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from regiocast.llm.arrays import to_byte_buffer, slice_text_batches
from regiocast.llm.convnet import PADDING, ConvNet, TokenWindows
from regiocast.llm.sampling import SampleLimits, sample_training_data
from regiocast.llm.tables import select_document_texts

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_FILTER_WIDTHS = (1,) * 8 + (2,) * 12 + (3,) * 20 + (5,) * 24
_EMBEDDING_DEPTH = 8
_WINDOWS_PER_STEP = 64
_PREDICTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ConvNet | None

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score``, predicted from all windows of the text only.

        The score is the language's probability averaged over the windows, weighted by byte count.
        Ties go to the first language in sorted order. A text that is null or has no letters is
        ``und`` with score 0, as are all texts if the model has no languages. Rows with a null id
        are dropped, rows are deduplicated by id keeping the maximum text, other columns are
        ignored, and empty input gives an empty result.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array([UNDETERMINED, *self.languages])
            for batch in slice_text_batches(batches):
                probabilities = np.zeros((len(batch), len(labels)))
                if self.network:
                    has_letters = pc.match_substring_regex(batch["text"], r"\p{L}")
                    probabilities[:, 1:] = (
                        self._shares(batch["text"]) * np.asarray(has_letters)[:, None]
                    )
                predictions = labels.take(probabilities.argmax(axis=1))
                scores = probabilities.max(axis=1).clip(0, 1)
                yield pa.record_batch(
                    [batch["doc_id"], predictions, scores], schema=_PREDICTION_SCHEMA
                )

        return select_document_texts(documents).mapInArrow(
            predict_batches, from_arrow_schema(_PREDICTION_SCHEMA)
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        tokens, offsets = _build_byte_windows(texts)
        window_sizes = np.count_nonzero(
            tokens[:, :_WINDOW_BYTES], axis=1, keepdims=True
        )
        weighted_probabilities = (
            self.network.probabilities(TokenWindows.apart(tokens)) * window_sizes
        )
        text_sizes = np.add.reduceat(window_sizes, offsets[:-1])
        return np.add.reduceat(weighted_probabilities, offsets[:-1]) / np.maximum(
            text_sizes, 1
        )


def fit_language_model(
    documents: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = 1200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for ``lang`` on a sample of ``documents`` bounded by ``sample_limits``.

    Rows with a null language or an empty text are ignored. Half of the training windows are
    randomly truncated so that the network also learns to classify texts of only a few words.
    """
    texts = select_document_texts(documents, col("lang").cast("string")).where(
        col("text") != ""
    )
    labels = texts.select("doc_id", col("lang").alias("label"))
    sample = sample_training_data(texts.drop("lang"), labels, sample_limits)
    if not len(sample):
        return LanguageModel((), None)
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    tokens, offsets = _build_byte_windows(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)

    def iter_training_batches() -> Iterator[tuple[TokenWindows, np.ndarray]]:
        while True:
            example_indices = rng.integers(len(class_ids), size=_WINDOWS_PER_STEP)
            windows = tokens[
                rng.integers(offsets[example_indices], offsets[example_indices + 1])
            ]
            lengths = rng.integers(3, _WINDOW_BYTES // 3, (_WINDOWS_PER_STEP // 2, 1))
            windows[::2][np.arange(windows.shape[1]) >= lengths] = PADDING
            yield TokenWindows.apart(windows), class_ids[example_indices]

    embedding = 0.5 * rng.standard_normal((257, _EMBEDDING_DEPTH))
    network = ConvNet.around(embedding, _FILTER_WIDTHS, len(languages), rng)
    network.train(iter_training_batches(), np.linspace(0.02, 0.001, steps))
    return LanguageModel(tuple(languages), network)


def _build_byte_windows(texts: pa.Array) -> TokenWindows:
    data, offsets = to_byte_buffer(texts)
    return TokenWindows.cut(
        data + np.uint16(1), offsets, _WINDOW_BYTES, max(_FILTER_WIDTHS) - 1
    )
