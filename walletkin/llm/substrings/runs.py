"""Encode sorted runs of suffixes as shuffle rows, and decode and merge them.

Runs are front-coded: each key is stored as its longest common prefix (LCP) length with the previous
key, in words, plus the remaining words. The same rows also carry the duplicate spans found upstream.
"""

import numpy as np
import pyarrow as pa
import zstandard

from walletkin.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    flatten_lists,
    equal_value_slices,
)
from walletkin.llm.substrings.loser_tree import merge_runs
from walletkin.llm.substrings.suffixes import (
    WORD_BYTES,
    KeyLayout,
    Suffixes,
    common_prefix_lengths,
)

SPAN_SCHEMA = "doc_id long, start int, end int"
RUN_SCHEMA = (
    "bucket long, shared array<short>, tails binary, doc_ids array<long>, positions array<int>, "
    f"repeats array<struct<{SPAN_SCHEMA}>>"
)


def split_duplicates(
    suffixes: Suffixes, order: np.ndarray, is_duplicate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted row indices into each key's earliest occurrence and later ones, whose windows are all duplicates."""
    is_tied = is_duplicate | np.roll(is_duplicate, -1)
    rows = order[is_tied]
    earliest_first = order.copy()
    earliest_first[is_tied] = rows[
        np.lexsort(
            (
                suffixes.positions[rows],
                suffixes.doc_ids[rows],
                np.cumsum(~is_duplicate[is_tied]),
            )
        )
    ]
    earliest = earliest_first[~is_duplicate]
    duplicates = earliest_first[is_duplicate]
    return (
        earliest,
        duplicates[
            suffixes.differ_in_place(
                duplicates, earliest[np.cumsum(~is_duplicate)[is_duplicate] - 1]
            )
        ],
    )


def encode_runs(
    suffixes: Suffixes, order: np.ndarray, buckets: np.ndarray, repeats: pa.StructArray
) -> pa.RecordBatch:
    """Partition the sorted row indices in ``order`` by ``buckets`` and encode one run per bucket."""
    order = order[np.argsort(buckets[order], kind="stable")]
    runs = [order[rows] for rows in equal_value_slices(buckets[order])]
    compressor = zstandard.ZstdCompressor(level=1)
    lcp_arrays = []
    tails = []
    for run in runs:
        words = suffixes.keys[run].view(np.uint32)
        lcp_arrays.append(common_prefix_lengths(words).astype(np.int16))
        tails.append(
            compressor.compress(words[_tail_mask(lcp_arrays[-1], words.shape[1])])
        )
    run_sizes = [len(run) for run in runs]
    return pa.record_batch(
        {
            "bucket": buckets[[run[0] for run in runs]],
            "shared": to_list_array(np.concatenate(lcp_arrays), run_sizes),
            "tails": tails,
            "doc_ids": to_list_array(suffixes.doc_ids[order], run_sizes),
            "positions": to_list_array(suffixes.positions[order], run_sizes),
            "repeats": to_list_array(
                repeats, np.diff(np.arange(len(runs) + 1) * len(repeats) // len(runs))
            ),
        }
    )


def merge_encoded_runs(
    runs: pa.Table, layout: KeyLayout
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode and merge ``runs``, returning the suffixes, their sort order and its LCP array, in bytes."""
    run_lcp, run_sizes = flatten_lists(runs["shared"])
    words = _restore_keys(run_lcp.to_numpy(), runs["tails"], layout.width // WORD_BYTES)
    # Read words as big-endian so that integer order matches lexicographic byte order.
    values = words.view(">u4").astype(np.uint32)
    order, lcp_words = merge_runs(
        values, run_lcp.to_numpy(), counts_to_offsets(run_sizes)
    )
    column = np.minimum(lcp_words, words.shape[1] - 1)
    diff_bits = values[order, column] ^ values[np.roll(order, 1), column]
    lcp_bytes = WORD_BYTES * column + sum(
        diff_bits >> 8 * byte == 0 for byte in range(WORD_BYTES)
    )
    lcp_bytes[0] = 0
    doc_ids, positions = (
        flatten_lists(runs[name])[0].to_numpy() for name in ("doc_ids", "positions")
    )
    return Suffixes(words.view(np.uint8), doc_ids, positions), order, lcp_bytes


def _tail_mask(lcp: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.int16) >= lcp[:, None]


def _restore_keys(lcp: np.ndarray, tails: pa.ChunkedArray, width: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    words = np.empty((len(lcp), width), np.uint32)
    words[_tail_mask(lcp, width)] = np.frombuffer(
        b"".join(decompress(run.as_buffer()) for run in tails), np.uint32
    )
    rows = np.arange(len(lcp), dtype=np.int32)
    for column in range(lcp.max()):
        in_prefix = lcp > column
        source_rows = np.maximum.accumulate(np.where(in_prefix, 0, rows))
        words[in_prefix, column] = words[source_rows[in_prefix], column]
    return words
