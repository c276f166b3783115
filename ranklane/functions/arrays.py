"""NumPy helpers for block products."""

from __future__ import annotations

import numpy as np


def best_per_row(scores: np.ndarray, allowed: np.ndarray, k: int, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column positions of the ``k`` best allowed scores of every row.

    Scores are compared on ``digits`` decimals. Of equal scores at the cut the
    leftmost columns are taken, so columns in id order give the lower ids.
    """
    key = np.where(allowed, np.round(scores, digits), -np.inf)
    if key.shape[1] > k:
        cut = np.partition(key, key.shape[1] - k, axis=1)[:, [-k]]
        above = key > cut
        level = (key == cut) & allowed
        room = k - above.sum(axis=1, keepdims=True)
        allowed = above | (level & (np.cumsum(level, axis=1) <= room))
    return np.nonzero(allowed)


def best_per_run(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int, digits: int) -> np.ndarray:
    """Positions of the ``k`` best scores of every row in a list of cells that is sorted by row; of equal scores the lower columns."""
    if not len(rows):
        return np.zeros(0, np.int64)
    key = np.round(scores, digits)
    starts = np.flatnonzero(np.diff(rows, prepend=rows[0] - 1))
    sizes = np.diff(starts, append=len(rows))
    # In a long row cut into 2k parts, at least k cells reach the k-th highest of the parts' best. Only such cells are sorted.
    many, bound = sizes > 4 * k, np.full(len(starts), -np.inf)
    cuts = starts[many, None] + sizes[many, None] * np.arange(2 * k + 1) // (2 * k)
    if len(cuts):
        tops = np.maximum.reduceat(np.append(key, -np.inf), cuts.ravel()).reshape(cuts.shape)[:, :-1]
        bound[many] = np.partition(tops, k, axis=1)[:, k]
    at = np.flatnonzero(key >= np.repeat(bound, sizes))
    at = at[np.lexsort((columns[at], -key[at], rows[at]))]
    first = np.flatnonzero(np.diff(rows[at], prepend=rows[0] - 1))
    return at[np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at))) < k]
