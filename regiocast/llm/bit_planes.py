"""Exact dot products and distances of integer vectors, computed on bit planes.

Plane p of a vector holds bit p of each component, packed 64 components per word. The dot product
of two vectors is the sum, over all plane pairs (p, q), of 2 ** (p + q) times the popcount of their
bitwise AND. Plane arrays have shape (vector, plane, word).
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


def words_per_plane(width: int) -> int:
    """Return the number of words per plane for a vector with ``width`` components."""
    return -(-width // WORD_BITS)


def pack(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """Pack rows of integers in the range ``[0, 2 ** n_planes)`` into bit planes."""
    n_vectors, width = vectors.shape
    bits = np.zeros((n_vectors, n_planes, words_per_plane(width) * WORD_BITS), np.uint8)
    for plane in range(n_planes):
        bits[:, plane, :width] = vectors >> plane & 1
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")


def component_sums(planes: np.ndarray, width: int) -> np.ndarray:
    """Compute the element-wise sum of packed vectors by counting set bits at each position."""
    bits = np.unpackbits(planes.view(np.uint8), axis=2, count=width, bitorder="little")
    return (1 << np.arange(planes.shape[1])) @ bits.sum(axis=0, dtype=np.uint32)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of packed vectors, broadcasting over the leading axes."""
    left, right = (
        np.moveaxis(operand, (-2, -1), (0, 1)).copy() for operand in (left, right)
    )
    shape = np.broadcast_shapes(left.shape[2:], right.shape[2:])
    popcounts = np.zeros((len(left) + len(right) - 1, *shape), np.uint32)
    for power, plane in enumerate(left):
        for word_idx, word in enumerate(plane):
            popcounts[power : power + len(right)] += np.bitwise_count(
                word & right[:, word_idx]
            )
    return sum(count.astype(np.int64) << power for power, count in enumerate(popcounts))


def squared_distances(
    planes: np.ndarray,
    norms: np.ndarray,
    centroid_planes: np.ndarray,
    centroid_norms: np.ndarray,
) -> np.ndarray:
    """Return squared distances with shape (centroid, vector). The norms must be squared norms."""
    products = dot_products(planes[None], centroid_planes[:, None])
    return (norms - products) + (centroid_norms[:, None] - products)
