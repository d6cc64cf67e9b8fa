"""Deduplicate exact substrings across a corpus using a distributed merge sort of suffixes.

Each task sorts its suffixes into bounded, front-coded runs and shuffles them to buckets. Each bucket
merges its runs with a loser tree into a suffix array and a longest common prefix (LCP) array, which
identify the duplicates. Suffixes are hash-partitioned by prefix, so any number of buckets stays
balanced without range boundaries. Duplicates are always detected by comparing bytes, never hashes.

Three techniques limit bucket size. Identical suffixes are deduplicated before each shuffle, keeping
the earliest. Hot anchors, which occur in many distinct contexts, are exploded into individual windows.
When there are too many buckets for a single shuffle, runs go through a multi-level merge.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from walletkin.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    flatten_binary,
    flatten_lists,
    iter_sorted_groups,
)
from walletkin.llm.frames import pack_row, shuffle_partitions, unpack_row
from walletkin.llm.substrings.runs import (
    RUN_SCHEMA,
    SPAN_SCHEMA,
    encode_runs,
    merge_encoded_runs,
    split_duplicates,
)
from walletkin.llm.substrings.suffixes import (
    KeyLayout,
    Suffixes,
    as_fixed_width_strings,
    row_hashes,
)
from walletkin.workspace import materialize

# Target size, in bytes, of the keys that a task sorts or merges at once.
RUN_BYTES = 24 << 20
# Maximum number of buckets a run is split across, which also roughly bounds the fan-in of a merge.
MAX_FAN_OUT = 10_000
# Expected number of sampled occurrences of an anchor that is frequent enough to fill a whole bucket.
HOT_KEY_SAMPLE_HITS = 64


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove from ``docs`` every substring of ``window`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by byte offset. Matches are computed on the original
    input and may overlap, but never cross documents. Adds ``kept_bytes``, the exact remaining bytes,
    and ``removed_spans``, the maximal removed byte ranges ``[start, end)``. ``text`` is replaced by the
    remaining bytes, with U+FFFD wherever a removal split a character.

    Null text stays null and is treated as zero bytes. Rows with a null id are excluded from matching
    and left intact. Rows with the same id are treated as one document and have the same spans removed.
    Empty input produces empty output, and long texts are never truncated.
    """
    spans = materialize(repeated_spans(docs, window))
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("cuts")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    joined = pack_row(docs, "doc_id").join(spans_by_doc, "doc_id", "left")
    deduplicated = joined.withColumn(
        "result", remove_spans_udf(_to_binary("row.text"), coalesce("cuts", array()))
    )
    text = when(
        col("row.text").isNotNull(), make_valid_utf8(col("result.kept").cast("string"))
    )
    return unpack_row(
        deduplicated,
        text=text,
        kept_bytes=col("result.kept"),
        removed_spans=col("result.spans"),
    )


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping byte ranges ``(doc_id, start, end)`` that cover exactly the duplicate windows."""
    layout = KeyLayout(window)
    texts = docs.select(col("doc_id").cast("long"), _to_binary("text").alias("data"))
    texts = texts.filter(col("doc_id").isNotNull() & (length("data") >= window))
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    n_suffixes = 2 * n_bytes / (layout.max_lead + 2)
    run_rows = RUN_BYTES // layout.width
    n_buckets = max(math.ceil(n_suffixes / run_rows), shuffle_partitions(docs))
    n_levels = max(1, math.ceil(math.log(n_buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(n_buckets ** (1 / n_levels))

    sorter = _SuffixSorter(
        layout,
        run_rows,
        _crowded_anchors(texts, layout, run_rows),
        n_buckets,
        fan_out ** (n_levels - 1),
    )
    runs = texts.mapInArrow(sorter.form_runs, RUN_SCHEMA)
    while sorter.spread > 1:
        sorter = replace(sorter, spread=sorter.spread // fan_out)
        runs = _partition_by_bucket(runs).mapInArrow(
            sorter.merge_and_pass_on, RUN_SCHEMA
        )
    return _partition_by_bucket(runs).mapInArrow(
        sorter.merge_and_find_repeats, SPAN_SCHEMA
    )


def _to_binary(text: str) -> Column:
    return coalesce(col(text).cast("binary"), lit(b""))


def _partition_by_bucket(runs: DataFrame) -> DataFrame:
    return runs.repartitionById(
        shuffle_partitions(runs), col("bucket").cast("int")
    ).sortWithinPartitions("bucket")


def _iter_anchored_suffixes(
    layout: KeyLayout, texts: Iterable[pa.RecordBatch]
) -> Iterator[Suffixes]:
    for batch in texts:
        yield from layout.anchored(
            *flatten_binary(batch["data"]), batch["doc_id"].to_numpy()
        )


def _crowded_anchors(texts: DataFrame, layout: KeyLayout, run_rows: int) -> np.ndarray:
    """Return the partition hashes of hot anchors: those with enough distinct suffixes to fill half a bucket.

    There are at most about two per bucket. They are estimated by sampling, which only affects load balancing.
    """

    def hash_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_anchored_suffixes(layout, batches):
            yield pa.record_batch(
                {
                    "route": layout.routes(suffixes.keys),
                    "key": row_hashes(suffixes.keys),
                }
            )

    sample_fraction = min(1.0, HOT_KEY_SAMPLE_HITS / run_rows)
    sampled_hashes = (
        texts.sample(sample_fraction, seed=0)
        .mapInArrow(hash_suffixes, "route long, key long")
        .distinct()
    )
    hot_anchors = (
        sampled_hashes.groupBy("route")
        .count()
        .filter(col("count") >= sample_fraction * run_rows / 2)
    )
    return np.array([row.route for row in hot_anchors.collect()], np.int64)


@dataclass(frozen=True)
class _SuffixSorter:
    """Per-partition sort stages. Each shuffle routes a suffix to within ``spread`` buckets of its final bucket."""

    layout: KeyLayout
    run_rows: int
    crowded: np.ndarray
    n_buckets: int
    spread: int

    def form_runs(self, texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in self._in_runs(_iter_anchored_suffixes(self.layout, texts)):
            distinct_rows, repeats = self._sorted_without_copies(suffixes)
            is_hot = np.isin(
                self.layout.routes(suffixes.keys)[distinct_rows], self.crowded
            )
            if not is_hot.all():
                yield self._send(suffixes, distinct_rows[~is_hot], repeats)
                repeats = repeats[:0]
            hot_rows, chunk_size = distinct_rows[is_hot], max(
                1, self.run_rows // self.layout.window
            )
            chunks = (
                suffixes.take(hot_rows[start : start + chunk_size])
                for start in range(0, len(hot_rows), chunk_size)
            )
            for windows in self._in_runs(map(self.layout.single_windows, chunks)):
                distinct_windows, repeated_windows = self._sorted_without_copies(
                    windows
                )
                yield self._send(
                    windows,
                    distinct_windows,
                    pa.concat_arrays([repeats, repeated_windows]),
                )
                repeats = repeats[:0]

    def merge_and_pass_on(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for runs in iter_sorted_groups(batches, "bucket"):
            suffixes, order, lcp = merge_encoded_runs(runs, self.layout)
            distinct_rows, duplicate_rows = split_duplicates(
                suffixes, order, lcp == self.layout.width
            )
            repeats = self._with_earlier(
                runs, self.layout.spans(suffixes.take(duplicate_rows))
            )
            yield self._send(suffixes, distinct_rows, repeats)

    def merge_and_find_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for runs in iter_sorted_groups(batches, "bucket"):
            repeats = self.layout.repeated_spans(*merge_encoded_runs(runs, self.layout))
            yield pa.RecordBatch.from_struct_array(self._with_earlier(runs, repeats))

    def _in_runs(self, chunks: Iterable[Suffixes]) -> Iterator[Suffixes]:
        buffer, n_rows = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            n_rows += len(chunk.keys)
            if n_rows >= self.run_rows:
                run = Suffixes.joined(buffer)
                buffer = []
                n_rows = 0
                yield run
        if n_rows:
            yield Suffixes.joined(buffer)

    def _sorted_without_copies(
        self, suffixes: Suffixes
    ) -> tuple[np.ndarray, pa.StructArray]:
        keys = as_fixed_width_strings(suffixes.keys)
        order = np.argsort(keys)
        keys = keys[order]
        distinct_rows, duplicate_rows = split_duplicates(
            suffixes, order, np.append(False, keys[1:] == keys[:-1])
        )
        return distinct_rows, self.layout.spans(suffixes.take(duplicate_rows))

    def _send(
        self, suffixes: Suffixes, order: np.ndarray, repeats: pa.StructArray
    ) -> pa.RecordBatch:
        partition_hashes = self.layout.routes(suffixes.keys)
        salt = hash(
            (
                int(partition_hashes[order[0]]),
                int(suffixes.doc_ids[order[0]]),
                int(suffixes.positions[order[0]]),
            )
        )
        buckets = (
            partition_hashes % self.n_buckets // self.spread * self.spread
            + salt % self.spread
        )
        return encode_runs(suffixes, order, buckets, repeats)

    @staticmethod
    def _with_earlier(runs: pa.Table, repeats: pa.StructArray) -> pa.StructArray:
        return pa.concat_arrays(
            [flatten_lists(runs["repeats"])[0].cast(repeats.type), repeats]
        )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Merge each text's sorted ``cuts`` into disjoint spans and return them with the remaining bytes."""
    data, offsets = flatten_binary(texts)
    cuts, n_cuts = flatten_lists(cuts)
    text_idx = np.repeat(np.arange(len(texts)), n_cuts)
    starts, ends = (
        np.minimum(bound.to_numpy() + offsets[text_idx], offsets[text_idx + 1])
        for bound in cuts.flatten()
    )
    text_idx, starts, ends = (
        column[starts < ends]
        for column in (text_idx, starts, np.maximum.accumulate(ends))
    )
    is_span_start = np.ones(len(text_idx), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx, starts, ends = (
        text_idx[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    n_spans = np.bincount(text_idx, minlength=len(texts))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    kept_bytes = np.concatenate(
        [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
    )
    kept_offsets = (
        offsets - counts_to_offsets(ends - starts)[counts_to_offsets(n_spans)]
    ).astype(np.int32)
    kept_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
    )
    return pa.StructArray.from_arrays(
        [to_list_array(spans, n_spans), kept_bytes], ["spans", "kept"]
    )
