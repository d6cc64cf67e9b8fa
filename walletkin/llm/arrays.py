"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and per-row lengths of a list column without nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten(), column.value_lengths().to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def explode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(row, i)`` for every ``i`` in ``range(counts[row])``, as two parallel arrays."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - counts_to_offsets(counts)[rows]


def equal_value_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(values)])
        if start < end
    ]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per value of the integer column ``key``. The batches must be sorted by ``key``."""
    chunks = (
        batch[run]
        for batch in batches
        for run in equal_value_slices(batch[key].to_numpy())
    )
    for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
        yield pa.Table.from_batches(list(group))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer using the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(left[i], right[i])`` to at most one per node, preserving connected components."""
    endpoints, nodes = pd.factorize(np.concatenate([left, right]))
    endpoints = endpoints.reshape(2, len(left))
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]
