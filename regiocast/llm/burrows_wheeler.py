"""Find repeated substrings in a block of text using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing
the longest common prefix array based on the Burrows-Wheeler transform" (2013), stopping early at
a maximum prefix length.
"""

from __future__ import annotations

import numpy as np

from regiocast.llm.arrays import changes, concat_ranges

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of every rotation, sorted by at least the first ``depth`` symbols."""
    keys = np.zeros(len(symbols), np.int64)
    symbols_int64 = symbols.astype(np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | np.roll(symbols_int64, -shift)
    order = np.argsort(keys)
    sorted_depth = _SYMBOLS_PER_KEY
    ranks = np.empty_like(keys)
    while sorted_depth < depth:
        ranks[order] = np.cumsum(changes(keys[order]))
        keys = ranks << 32 | np.roll(ranks, -sorted_depth)
        order = order[np.argsort(keys[order], kind="stable")]
        sorted_depth *= 2
    return order


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds intervals of rotations that share a prefix of ``n`` symbols. Each interval is
    extended backward by every symbol that precedes it. An extension whose end boundary was not
    reached at an earlier level has an LCP of exactly ``n``, and only those are extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    is_first_occurrence = changes(bwt[symbol_order])
    prev_occurrence[symbol_order] = np.where(
        is_first_occurrence, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_first_occurrence, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        targets = lf_mapping.take(rows)
        # The extended intervals are disjoint, so starts and ends stay aligned when sorted separately.
        starts = np.sort(
            targets.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        )
        stops = (
            np.sort(
                targets.compress(next_occurrence.take(rows) >= stops.repeat(widths))
            )
            + 1
        )
        unvisited = lcp.take(stops) == max_lcp
        starts = starts.compress(unvisited)
        stops = stops.compress(unvisited)
        lcp[stops] = length
    return lcp[:-1]


def has_earlier_occurrence(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose substring of ``length`` symbols also starts earlier.

    Symbols must be less than 512. The text is treated as circular.
    """
    order = suffix_array(symbols, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(symbols[order - 1], length) < length
    )
    is_repeat = np.ones(len(symbols), bool)
    is_repeat[np.minimum.reduceat(order, group_starts)] = False
    return is_repeat
