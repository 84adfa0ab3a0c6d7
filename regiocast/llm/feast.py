"""Compute a covariance matrix's leading eigenpairs by contour integration (FEAST; Polizzi, 2009).

Inertia counts partition the top of the spectrum into intervals with a known number of eigenvalues.
Integrating the resolvent on a circle around an interval projects onto its eigenvectors, which
Rayleigh-Ritz then extracts. An interval converges only once all counted eigenvalues are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Eigenvalues and eigenvalue gaps below this fraction of the matrix norm are rounding noise.
RESOLUTION = 1e-10

_QUADRATURE_NODES = 8
_INTERVAL_EIGENVALUES = 8
# Beyond this many radii from an interval's centre, the filter response is below 1e-3.
_FILTER_REACH = 1.5
_MAX_PROJECTIONS = 50
_EPSILON = np.finfo(float).eps


class Interval(NamedTuple):
    """An interval of the spectrum containing ``count`` eigenvalues, none close to an endpoint."""

    low: float
    high: float
    count: int


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above any shift, without computing them.

    By Sylvester's law of inertia, the count equals the number of positive pivots of the shifted
    matrix. A one-time Householder tridiagonalization makes the pivots stable and cheap to compute.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self.size = len(matrix)
        self._diagonal, self._squared_links = np.zeros((2, self.size))
        submatrix = np.array(matrix, float)
        for i in range(self.size):
            self._diagonal[i], reflector, submatrix = (
                submatrix[0, 0],
                submatrix[1:, 0].copy(),
                submatrix[1:, 1:],
            )
            if column_norm := np.linalg.norm(reflector):
                self._squared_links[i + 1] = column_norm**2
                reflector[0] += np.copysign(column_norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix -= update + update.T
        self._least_pivot = np.finfo(float).tiny * max(
            self._squared_links.max(initial=0), 1
        )

    def above(self, *shifts: float) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        shift_values = np.array(shifts)
        pivots = np.ones(len(shift_values))
        counts = np.zeros(len(shift_values), int)
        for diagonal, off_diagonal_squared in zip(self._diagonal, self._squared_links):
            pivots = diagonal - shift_values - off_diagonal_squared / pivots
            pivots[np.abs(pivots) < self._least_pivot] = -self._least_pivot
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Return the number of eigenvalues in the interval (``low``, ``high``]."""
        return int(-np.diff(self.above(low, high))[0])

    def gap_within(self, low: float, high: float) -> float:
        """Return the midpoint of the widest eigenvalue-free gap between ``low`` and ``high``."""
        # With more bins than eigenvalues, at least one bin is empty.
        edges = np.linspace(low, high, self.size + 2)
        counts = self.above(*edges)
        return float(edges[counts == np.bincount(counts).argmax()].mean())


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Fewer are returned if the rest are numerically zero. Each eigenvector's largest-magnitude entry
    is positive, and repeated eigenvalues get a deterministic orthonormal basis of their eigenspace.
    """
    values = np.empty(0)
    vectors = np.empty((len(covariance), 0))
    norm = np.abs(covariance).sum(axis=1).max(initial=0.0)
    if norm == 0:
        return values, vectors
    matrix = covariance / norm
    inertia = InertiaCounter(matrix)
    noise_floor = inertia.gap_within(RESOLUTION / 2, RESOLUTION)
    for interval in partition_spectrum(inertia, noise_floor, 1.25, k):
        interval_values, interval_vectors = eigenpairs_within(matrix, inertia, interval)
        values = np.append(values, interval_values)
        vectors = np.hstack([vectors, interval_vectors])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return norm * values[:k], (vectors * signs)[:, :k]


def partition_spectrum(
    inertia: InertiaCounter, low: float, high: float, k: int
) -> Iterator[Interval]:
    """Yield the subintervals that contain any of the ``k`` largest eigenvalues, highest first.

    Each contains only a few eigenvalues, unless they are equal, and spans at most a factor of two,
    so that its contour avoids the many small eigenvalues.
    """
    above_low, above_high = inertia.above(low, high).tolist()
    count = above_low - above_high
    if count == 0 or above_high >= k:
        return
    if high > 2 * low or (count > _INTERVAL_EIGENVALUES and high - low > RESOLUTION):
        margin = (high - low) / 4
        split_point = inertia.gap_within(low + margin, high - margin)
        yield from partition_spectrum(inertia, split_point, high, k)
        yield from partition_spectrum(inertia, low, split_point, k)
    else:
        yield Interval(low, high, count)


def eigenpairs_within(
    matrix: np.ndarray, inertia: InertiaCounter, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return a unit-norm matrix's eigenpairs in ``interval``, descending; raise if any is missed."""
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    filter_radius = _FILTER_REACH * radius
    shape = len(matrix), inertia.between(centre - filter_radius, centre + filter_radius)
    vectors = np.random.default_rng(0).standard_normal(shape)
    tolerance = 8 * _EPSILON * np.sqrt(len(matrix))
    for _ in range(_MAX_PROJECTIONS):
        basis = np.linalg.qr(project(matrix, centre, radius, vectors)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        converged = np.flatnonzero(
            (np.abs(values - centre) < radius) & (residuals <= tolerance)
        )[::-1]
        if len(converged) == interval.count:
            return values[converged], vectors[:, converged]
    raise ArithmeticError(f"Found {len(converged)} eigenvalues in {interval}")


def project(
    matrix: np.ndarray, centre: float, radius: float, vectors: np.ndarray
) -> np.ndarray:
    """Project ``vectors`` onto the eigenvectors whose eigenvalues lie inside a circular contour.

    Gauss-Legendre quadrature covers the upper half; the lower half is its complex conjugate.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    contour_offsets = radius * np.exp(0.5j * np.pi * (nodes + 1))
    identity = np.eye(len(matrix))
    return sum(
        (
            weight
            / 2
            * offset
            * np.linalg.solve((centre + offset) * identity - matrix, vectors)
        ).real
        for offset, weight in zip(contour_offsets, weights)
    )
