"""Sufficient statistics for Pearson correlation over pairwise-complete observations.

The "sums" of a column pair are its row count, both means, both sums of squared deviations and the
sum of cross-products of the deviations. They are stacked along the first axis of an array.
"""

from __future__ import annotations

import numpy as np

N_SUMS = 6

# A sum of squared deviations below this fraction of the sum it was derived from has lost
# precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def compute_pair_sums(rows: np.ndarray) -> np.ndarray:
    """Compute the sums of all column pairs from four masked Gram matrices. NaN means missing."""
    observed = ~np.isnan(rows)
    mask = observed.astype(float)
    col_means, centred = _centre_columns(rows, observed)
    count = mask.T @ mask
    total = centred.T @ mask
    sum_sq = np.square(centred).T @ mask
    offset = total / np.maximum(count, 1)
    mean = col_means[:, None] + offset
    sum_sq_dev = sum_sq - total * offset
    cross_products = centred.T @ centred - total * offset.T
    sums = np.stack([count, mean, mean.T, sum_sq_dev, sum_sq_dev.T, cross_products])

    # Recompute pairs affected by cancellation. A pair's rows may lie far from the column mean, or
    # be constant in a column that varies elsewhere.
    unstable = sum_sq_dev < _CANCELLATION_THRESHOLD * sum_sq
    for col in np.flatnonzero(unstable.any(axis=1)):
        other_cols = np.flatnonzero(unstable[col])
        observed_rows = rows[observed[:, col]]
        exact = _compute_centred_pair_sums(
            observed_rows[:, [col]], observed_rows[:, other_cols]
        )
        sums[:, col, other_cols], sums[:, other_cols, col] = (
            exact,
            exact[[0, 2, 1, 4, 3, 5]],
        )
    return sums


def pooled(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the sums of two sets of rows using the Chan, Golub and LeVeque parallel update."""
    count = one[0] + other[0]
    weight = other[0] / np.maximum(count, 1)
    delta = other[1:3] - one[1:3]
    means = np.where(one[0] > 0, one[1:3] + delta * weight, other[1:3])
    correction = delta[[0, 1, 0]] * delta[[0, 1, 1]] * (one[0] * weight)
    return np.concatenate([[count], means, one[3:] + other[3:] + correction])


def correlations_from_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's correlation (NaN if either column is constant) and row count."""
    denominator = np.sqrt(sums[3]) * np.sqrt(sums[4])
    r = np.divide(
        sums[5],
        denominator,
        out=np.full(denominator.shape, np.nan),
        where=denominator > 0,
    )
    return r.clip(-1, 1), sums[0].astype(np.int64)


def _centre_columns(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations where ``mask`` is true. Constants deviate by exactly 0."""
    values = np.where(mask, values, 0.0)
    first_values = values[mask.argmax(axis=0), np.arange(values.shape[1])]
    shifted = (values - first_values) * mask
    offset = shifted.sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
    return first_values + offset, (shifted - offset) * mask


def _compute_centred_pair_sums(
    column: np.ndarray, other_columns: np.ndarray
) -> np.ndarray:
    mask = ~np.isnan(other_columns)
    (mean_x, x), (mean_y, y) = _centre_columns(column, mask), _centre_columns(
        other_columns, mask
    )
    product_sums = [
        (left * right).sum(axis=0) for left, right in ((x, x), (y, y), (x, y))
    ]
    return np.stack([mask.sum(axis=0), mean_x, mean_y, *product_sums])
