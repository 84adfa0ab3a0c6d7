"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from regiocast.llm import arrays
from regiocast.llm.tables import select_document_texts

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_TRAILING_PUNCTUATION = ".,;:!?"
# Latin-1 only: some other letters normalize to a letter plus a symbol, which would merge with
# the trailing punctuation.
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]?$"
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of up to ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_file`` must be in the
    ``tokenizers`` library format and is broadcast to the executors.

    A null or empty text yields one piece containing only ``end_id``. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are
    ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = TokenEncoder(Tokenizer.from_str(state["definition"]))
        for batch in arrays.slice_text_batches(batches, 1 << 22):
            pieces = []
            encoded = state["encoder"].encode(batch["text"]).to_pylist()
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // id_size, max_length)
                ):
                    piece_ids = ids[start * id_size : (start + max_length) * id_size]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids) // id_size,
                            piece_ids,
                        )
                    )
            yield arrays.rows_to_batch(pieces, _PIECE_SCHEMA)

    return select_document_texts(documents).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECE_SCHEMA)
    )


class TokenEncoder:
    """Encode texts as packed token ids, caching per word if the tokenizer discards whitespace.

    If the tokenizer is also case-insensitive and splits on punctuation, "Word," is encoded as
    "word" followed by ",".
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        probe = pa.array(
            ["One word,  then\nTWO\tmore. So: e.g. a; b! c? \r\x0b\x0c 42 "]
        )
        strategies = self._by_stem, self._by_word, self._whole
        self.encode = next(
            strategy
            for strategy in strategies
            if strategy(probe).equals(self._whole(probe))
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts, self._look_up)

    def _by_stem(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, lambda words: self._by_word(_normalize_plain_words(words))
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        cache_misses = words[np.asarray(cached_ids.is_null())]
        new_ids = [
            ids
            for chunk in batched(cache_misses, 256)
            for ids in self._encode_words(chunk)
        ]
        # Frequent words tend to appear first, so nothing is evicted once the cache is full.
        self._known.update(
            zip(cache_misses[: _WORD_CACHE_SIZE - len(self._known)], new_ids)
        )
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(new_ids, pa.binary())
        )

    def _encode_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode a batch of words in one tokenizer call, at half the cost of one call per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = arrays.sizes_to_offsets([len(word) + 1 for word in words])
        boundaries = np.searchsorted(
            [stop for _, stop in encoding.offsets], word_starts, "right"
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        return [
            ids[start:stop]
            for start, stop in pairwise((boundaries * ID_TYPE.itemsize).tolist())
        ]


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once with ``encode``, then concatenate the ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b""))


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation in plain words; leave others unchanged."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    punctuation = pc.if_else(
        pc.equal(stems, words), "", pc.utf8_slice_codeunits(words, -1)
    )
    normalized = pc.binary_join_element_wise(pc.ascii_lower(stems), punctuation, " ")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )
