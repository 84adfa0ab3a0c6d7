"""Tokenize batches of texts into 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regiocast.llm.arrays import (
    ODD_MULTIPLIER,
    to_byte_buffer,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

# Code point ranges as flattened (start, exclusive end) pairs. The scripts are Thai and Lao,
# Burmese, Khmer, kana and common CJK ideographs, and rare CJK ideographs.
_UNSPACED_SCRIPT_BOUNDS = (
    0xE00,
    0xF00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
    0x20000,
    0x40000,
)
_FULLWIDTH_PUNCTUATION_BOUNDS = (
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)


class TokenHashes(NamedTuple):
    """Token hashes in text order; text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def hash_whitespace_tokens(texts: pa.Array) -> TokenHashes:
    """Hash tokens split on ASCII whitespace, lowercasing A-Z and keeping punctuation."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    return _hash_token_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def hash_alphanumeric_tokens(
    texts: pa.Array, *, split_unspaced: bool = False
) -> TokenHashes:
    """Hash runs of letters and digits, ignoring case and punctuation.

    With ``split_unspaced``, each character of a script written without spaces is its own token.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_token = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, E3 80 for CJK
    # punctuation.
    symbol_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    in_token[
        np.concatenate(
            [symbol_pos, symbol_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2]
        )
    ] = False
    if not split_unspaced:
        return _hash_token_spans(data, offsets, in_token)
    starts = np.flatnonzero(data >= 0xE0)
    byte1, byte2, byte3 = (data[starts + i].astype(np.int32) for i in range(3))
    high_bits = (byte1 & 0xF) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
    is_four_byte = byte1 >= 0xF0
    code_points = np.where(is_four_byte, high_bits << 6, high_bits)
    fullwidth_pos = starts[
        np.searchsorted(_FULLWIDTH_PUNCTUATION_BOUNDS, code_points, "right") % 2 == 1
    ]
    in_token[np.concatenate([fullwidth_pos, fullwidth_pos + 1, fullwidth_pos + 2])] = (
        False
    )
    is_unspaced = (
        np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, code_points, "right") % 2 == 1
    )
    breaks = np.concatenate(
        [starts[is_unspaced], starts[is_unspaced] + 3 + is_four_byte[is_unspaced]]
    )
    return _hash_token_spans(data, offsets, in_token, breaks)


def ngrams(tokens: TokenHashes, n: int) -> TokenHashes:
    """Hash each text's n-grams. A non-empty text with fewer than ``n`` tokens yields one n-gram."""
    n_tokens = np.diff(tokens.offsets)
    counts = np.where(n_tokens >= n, n_tokens - n + 1, n_tokens > 0)
    starts = concat_ranges(tokens.offsets[:-1], counts)
    offsets = sizes_to_offsets(counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(n):
        next_hashes = tokens.hashes.take(starts + step, mode="clip")
        next_hashes[offsets[:-1][(n_tokens > 0) & (n_tokens <= step)]] = 0
        hashes *= ODD_MULTIPLIER
        hashes += next_hashes
    return TokenHashes(mix64(hashes), offsets)


def _hash_token_spans(
    data: np.ndarray, offsets: np.ndarray, in_token: np.ndarray, *breaks: np.ndarray
) -> TokenHashes:
    """Hash runs of ``in_token`` bytes in 8-byte chunks, splitting at text ends and ``breaks``."""
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[np.concatenate([offsets, *breaks])] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    sizes = np.flatnonzero(in_token & ~continues_token[1:]) + 1 - starts
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        chunks = windows[positions] << excess_bits
        return mix64(chunks + remaining.view(np.uint64) * ODD_MULTIPLIER)

    hashes = hash_chunks(starts, sizes)
    long_idx = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_idx] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[long_idx].repeat(n_tail_chunks) + tail_offsets,
        sizes[long_idx].repeat(n_tail_chunks) - tail_offsets,
    )
    hashes[long_idx] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
    )
    return TokenHashes(hashes, np.searchsorted(starts, offsets))
