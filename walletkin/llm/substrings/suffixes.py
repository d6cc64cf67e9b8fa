"""Sample suffixes using minimizers and detect duplicate windows from their sort order.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the k-gram with
the lowest hash (Roberts et al., 2004). Equal windows have the same anchor at the same offset, or
*lead*, from their start, and adjacent windows usually share an anchor. Sorting only the suffixes
that start at anchors, about one in forty, is therefore enough to find every duplicate window.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from walletkin.llm.arrays import splitmix64, explode_counts

# Word size, in bytes, for key comparison and front coding.
WORD_BYTES = 4
# Number of window positions processed at once, small enough to fit in the CPU cache.
CHUNK_SIZE = 60_000


class Suffixes(NamedTuple):
    """A columnar batch of suffixes, each with its key bytes, document id and start position."""

    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[rows] for column in self))

    def differ_in_place(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return True where document id or position differs, excluding self-matches from duplicate input rows."""
        return (self.doc_ids[rows] != self.doc_ids[other_rows]) | (
            self.positions[rows] != self.positions[other_rows]
        )

    @staticmethod
    def joined(chunks: Sequence["Suffixes"]) -> "Suffixes":
        return Suffixes(*(np.concatenate(columns) for columns in zip(*chunks)))


def as_fixed_width_strings(rows: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to fixed-width strings, which NumPy sorts and compares bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


class KeyLayout:
    """Encodes and decodes the sort keys for windows of ``window`` bytes.

    A key holds the suffix up to the end of its last window, then the left context covered by its
    windows, both zero-padded. A trailer stores the minimum and maximum lead of those windows, and a
    flag marking single-window keys, which start at the window instead of the anchor.
    """

    def __init__(self, window: int):
        if not 2 * WORD_BYTES <= window <= 2000:
            raise ValueError(
                f"the window must be {2 * WORD_BYTES} to 2000 bytes long, not {window}"
            )
        self.window = window
        self.anchor = WORD_BYTES * max(1, window // (4 * WORD_BYTES))
        self.max_lead = window - self.anchor
        self.context = -(-(window + self.max_lead) // WORD_BYTES) * WORD_BYTES
        self.width = self.context + 2 * WORD_BYTES

    def anchored(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield chunks of anchored suffixes for the documents delimited by ``offsets`` in ``data``."""
        for chunk_start in range(0, len(data) - self.window + 1, CHUNK_SIZE):
            chunk = data[chunk_start : chunk_start + CHUNK_SIZE + self.window - 1]
            anchors = self._anchors(chunk)
            doc_ends = offsets[
                np.searchsorted(offsets, chunk_start, "right") : np.searchsorted(
                    offsets, chunk_start + len(chunk)
                )
            ]
            for end in (doc_ends - chunk_start).tolist():
                anchors[max(end - self.window + 1, 0) : end] = -1
            first_window = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            last_window = np.append(first_window[1:], len(anchors)) - 1
            is_within_doc = anchors[first_window] >= 0
            first_window = first_window[is_within_doc]
            last_window = last_window[is_within_doc]
            anchor_pos = anchors[first_window].astype(np.int64)
            contexts = sliding_window_view(
                np.pad(chunk, self.max_lead), self.max_lead + self.window
            )[anchor_pos]
            doc_idx = np.searchsorted(offsets, chunk_start + anchor_pos, "right") - 1
            positions = (chunk_start + anchor_pos - offsets[doc_idx]).astype(np.int32)
            yield Suffixes(
                self._keys(
                    contexts, anchor_pos - last_window, anchor_pos - first_window
                ),
                doc_ids[doc_idx],
                positions,
            )

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return the minimizer position for each window of ``chunk``, choosing the leftmost on ties."""
        words = np.ndarray(
            len(chunk) - WORD_BYTES + 1, "<u4", chunk, strides=(1,)
        ).copy()
        hashes = np.zeros(len(chunk) - self.anchor + 1, np.uint32)
        for offset in range(0, self.anchor, WORD_BYTES):
            hashes += words[offset : offset + len(hashes)]
            hashes *= 0x9E3779B1
        position_mask = np.uint32((1 << (CHUNK_SIZE + self.window).bit_length()) - 1)
        hashes &= ~position_mask
        hashes |= np.arange(len(hashes), dtype=np.uint32)
        n_covered = 1
        while step := min(n_covered, self.max_lead + 1 - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered += step
        return (hashes & position_mask).astype(np.int32)

    def _keys(
        self, contexts: np.ndarray, min_lead: np.ndarray, max_lead: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(-self.max_lead, self.window, dtype=np.int16)
        start, end = (
            bound.astype(np.int16)[:, None]
            for bound in (-max_lead, self.window - min_lead)
        )
        contexts *= (offsets >= start) & (offsets < end)
        keys = np.zeros((len(contexts), self.width), np.uint8)
        keys[:, : self.window] = contexts[:, self.max_lead :]
        self._before(keys)[:] = contexts[:, : self.max_lead]
        self._trailer(keys)[:2] = min_lead, max_lead
        return keys

    def _before(self, keys: np.ndarray) -> np.ndarray:
        return keys[:, self.window : self.window + self.max_lead]

    def _trailer(self, keys: np.ndarray) -> np.ndarray:
        """Return views of the minimum leads, maximum leads and single-window flags."""
        return keys[:, self.context :].view("<i2").T[:3]

    def single_windows(self, suffixes: Suffixes) -> Suffixes:
        """Explode ``suffixes`` into one suffix per window."""
        min_lead, max_lead, _ = self._trailer(suffixes.keys)
        rows, lead_offsets = explode_counts(max_lead - min_lead + 1)
        leads = (min_lead[rows] + lead_offsets).astype(np.int32)
        contexts = np.hstack(
            [self._before(suffixes.keys), suffixes.keys[:, : self.window]]
        )
        keys = np.zeros((len(rows), self.width), np.uint8)
        keys[:, : self.window] = sliding_window_view(contexts, self.window, axis=1)[
            rows, self.max_lead - leads
        ]
        self._trailer(keys)[2] = 1
        return Suffixes(keys, suffixes.doc_ids[rows], suffixes.positions[rows] - leads)

    def routes(self, keys: np.ndarray) -> np.ndarray:
        """Hash each anchor, or whole single-window key, so that suffixes with matching windows share a partition."""
        partition_hashes = row_hashes(keys[:, : self.anchor].copy())
        is_single_window = self._trailer(keys)[2] == 1
        partition_hashes[is_single_window] = row_hashes(keys[is_single_window])
        return partition_hashes

    def spans(
        self, suffixes: Suffixes, lead_range: Sequence[np.ndarray] | None = None
    ) -> pa.StructArray:
        """Return the byte span covered by each suffix's windows in ``lead_range``, or by all its windows by default."""
        min_lead, max_lead = lead_range or self._trailer(suffixes.keys)[:2]
        start = suffixes.positions - max_lead
        end = suffixes.positions - min_lead + self.window
        return pa.StructArray.from_arrays(
            [suffixes.doc_ids, start, end], ["doc_id", "start", "end"]
        )

    def repeated_spans(
        self, suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
    ) -> pa.StructArray:
        """Return the byte spans of windows that have an earlier occurrence, given a suffix array and its LCP array.

        Two windows with the same lead are equal if both their suffixes and their left contexts match
        up to the window boundaries. All windows of a suffix overlap, so its duplicates form a single span.
        """
        is_candidate = lcp >= self.anchor
        is_candidate[:-1] |= is_candidate[1:]
        suffixes = suffixes.take(order[is_candidate])
        lcp = lcp[is_candidate]
        left_order, left_lcp = _sort_with_lcp(self._before(suffixes.keys)[:, ::-1])
        corpus_order = np.lexsort((suffixes.positions, suffixes.doc_ids))
        left_ranks = np.argsort(left_order)[corpus_order]
        min_lead, max_lead, _ = self._trailer(suffixes.keys).take(corpus_order, axis=1)
        first_lead, last_lead = np.full((2, len(corpus_order)), -1, np.int16)
        for lead in range(self.max_lead + 1):
            active_idx = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            rows = corpus_order[active_idx]
            right_group_ids = np.cumsum(lcp < self.window - lead)[rows]
            left_group_ids = np.cumsum(left_lcp < lead)[left_ranks[active_idx]]
            # Window ids are assigned in order of first occurrence.
            window_ids, _ = pd.factorize(
                right_group_ids * (len(lcp) + 1) + left_group_ids
            )
            earliest_rows = rows[
                np.diff(np.maximum.accumulate(window_ids), prepend=-1) > 0
            ]
            duplicate_rows = rows[
                suffixes.differ_in_place(rows, earliest_rows[window_ids])
            ]
            first_lead[duplicate_rows[first_lead[duplicate_rows] < 0]] = lead
            last_lead[duplicate_rows] = lead
        has_duplicates = first_lead >= 0
        return self.spans(
            suffixes.take(has_duplicates),
            (first_lead[has_duplicates], last_lead[has_duplicates]),
        )


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row. The row width must be a multiple of the word size."""
    hashes = np.zeros(len(rows), np.uint64)
    for words in rows.view("<u4").T:
        hashes = (hashes + words) * 0x9E3779B97F4A7C15
    return (splitmix64(hashes) >> 1).astype(np.int64)


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in columns."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def _sort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(as_fixed_width_strings(rows))
    return order, common_prefix_lengths(rows[order])
