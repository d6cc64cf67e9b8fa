"""Vectors inside a task."""

import numpy as np
import pyarrow as pa

from walletkin.llm.arrays import flatten_lists

_CELLS_PER_BATCH = 1 << 16


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Finite, non-zero vectors of one length as rows of length 1, in double precision."""
    rows = (
        flatten_lists(column)[0].to_numpy().astype(np.float64).reshape(len(column), -1)
    )
    # Scaling first keeps the squares from overflowing or vanishing.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def filter_pairs_by_cosine(
    queries: np.ndarray, points: np.ndarray, pairs: np.ndarray, cosine: float
) -> np.ndarray:
    """Of the ``pairs`` marked in a matrix of queries by points, those that reach ``cosine``."""
    rows, columns = np.nonzero(pairs)
    passed = np.zeros_like(pairs)
    step = max(1, _CELLS_PER_BATCH // points.shape[1])
    for start in range(0, len(rows), step):
        row = rows[start : start + step]
        column = columns[start : start + step]
        passed[row, column] = (
            np.einsum("pd,pd->p", queries[row], points[column]) >= cosine
        )
    return passed
