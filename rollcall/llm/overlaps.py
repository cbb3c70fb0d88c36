"""Exact comparisons of full n-gram sets, computed locally within a task."""

import numpy as np

from rollcall.llm.words import Ragged, distinct

_COLUMN_BATCH_SIZE = 4096


def meets_jaccard_threshold(
    n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, threshold: float
) -> np.ndarray:
    """Check for Jaccard similarity of at least `threshold`, with a floating-point tolerance so that 4/5 meets 0.8."""
    return (n_shared > 0) & (
        n_shared >= (n_left + n_right - n_shared) * (threshold - 1e-12)
    )


def pairwise_overlaps(
    left_hashes: Ragged, right_hashes: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the intersection, left and right set sizes for each pair of hash lists at the same index."""
    n_pairs = len(left_hashes.sizes)
    mask = np.uint64((1 << n_pairs.bit_length()) - 1)
    left, right = (
        distinct(side.values & ~mask | side.owners.astype(np.uint64))
        for side in (left_hashes, right_hashes)
    )
    shared = np.intersect1d(left, right, assume_unique=True)
    return tuple(
        np.bincount((keys & mask).view(np.int64), minlength=n_pairs)
        for keys in (shared, left, right)
    )


def overlap_matrix(
    lists: Ragged, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each list in `rows` with each other list in `columns`, and all set sizes."""
    n_lists = len(lists.sizes)
    _, value_ids = np.unique(lists.values, return_inverse=True)
    values, list_ids = np.divmod(distinct(value_ids * n_lists + lists.owners), n_lists)
    sizes = np.bincount(list_ids, minlength=n_lists)
    is_shared = np.bincount(values) > 1
    values, list_ids = (np.cumsum(is_shared) - 1)[values[is_shared[values]]], list_ids[
        is_shared[values]
    ]

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    n_shared_values = int(is_shared.sum())
    for start in range(0, n_shared_values, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(values, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (n_lists, min(_COLUMN_BATCH_SIZE, n_shared_values - start)), np.float32
        )
        incidence[list_ids[batch], values[batch] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps, sizes
