"""Compute pairwise set overlaps as one block of ``A @ A.T`` for a sparse incidence matrix ``A``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from regiocast.llm.arrays import concat_ranges, find_run_starts

# Columns with more nonzero entries than this are cheaper to multiply in a dense panel.
_SPARSE_ENTRIES = 8
_PANEL_COLUMNS = 1024


def threshold_jaccard_matrix(rows: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Return a square boolean matrix of the set pairs with Jaccard similarity >= ``percent``.

    Sets of sizes a and b need an overlap of at least (a + b) * percent / (100 + percent). A size
    filter prunes sets that cannot reach this bound with any other set before the matrix product.
    """
    sizes = np.array([len(row) for row in rows])
    min_overlap = -(-percent * np.add.outer(sizes, sizes) // (100 + percent))
    candidates = np.flatnonzero(
        (np.minimum.outer(sizes, sizes) >= min_overlap).sum(axis=1) > 1
    )
    is_similar = np.eye(len(rows), dtype=bool)
    if len(candidates):
        pairs = np.ix_(candidates, candidates)
        is_similar[pairs] = (
            overlap_counts([rows[i] for i in candidates]) >= min_overlap[pairs]
        )
    return is_similar


def overlap_counts(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of ``rows``, each an array of distinct column IDs."""
    n_rows = len(rows)
    sizes = [len(row) for row in rows]
    columns = np.concatenate(rows)
    order = np.argsort(columns, kind="stable")
    row_ids = np.repeat(np.arange(n_rows), sizes)[order]
    starts = find_run_starts(columns[order])
    column_nnz = np.diff(starts, append=len(columns))

    is_sparse = (column_nnz > 1) & (column_nnz <= _SPARSE_ENTRIES)
    left = concat_ranges(starts[is_sparse], column_nnz[is_sparse] - 1)
    n_pairs = (
        np.repeat((starts + column_nnz)[is_sparse], column_nnz[is_sparse] - 1)
        - left
        - 1
    )
    flat_indices = (
        row_ids[left].repeat(n_pairs) * n_rows
        + row_ids[concat_ranges(left + 1, n_pairs)]
    )
    upper_triangle = np.bincount(flat_indices, minlength=n_rows * n_rows).reshape(
        n_rows, n_rows
    )
    counts = upper_triangle + upper_triangle.T

    dense_columns = np.flatnonzero(column_nnz > _SPARSE_ENTRIES)
    for offset in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[offset : offset + _PANEL_COLUMNS]
        panel = np.zeros((n_rows, len(panel_columns)), np.float32)
        nonzero_rows = row_ids[
            concat_ranges(starts[panel_columns], column_nnz[panel_columns])
        ]
        panel[
            nonzero_rows,
            np.arange(len(panel_columns)).repeat(column_nnz[panel_columns]),
        ] = 1
        counts += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = adjacency.argmax(axis=1)
    while True:
        next_labels = np.where(adjacency, labels[labels], len(adjacency)).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels
        labels = next_labels
