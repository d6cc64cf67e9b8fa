"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the distance
threshold are within a much smaller radius in at least one segment, so enumerating those small Hamming
balls finds every match (Norouzi, Punjani and Fleet, 2012). Fingerprints are deduplicated before the
search, and tasks emit only spanning forests of their verified matches, which avoids producing every
pair of duplicates.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from walletkin.llm.arrays import (
    counts_to_offsets,
    flatten_lists,
    spanning_forest,
    equal_value_slices,
    explode_counts,
)
from walletkin.llm.frames import assign_component_ids, tiled_join
from walletkin.workspace import materialize, get_row_count

FINGERPRINT_BITS = 64
SEED = 42
# Number of fingerprints on each side of a join tile.
TILE_ROWS = 1024
# One index probe costs about as much as verifying this many candidates.
_CANDIDATES_PER_PROBE = 10
_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest ``doc_id``. Null text is treated as empty, and
    text is never truncated. Rows with a null id are excluded from matching and get a null component.
    Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be at least 1 and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (
                    fingerprint(text.as_py() or b"", shingle_words)
                    for text in batch["text"]
                ),
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)}
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return group_fingerprints(
        texts.mapInArrow(compute_fingerprints, "doc_id long, fingerprint long"),
        max_distance,
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group rows that already have a ``doc_id`` and a ``fingerprint``. See ``group_near_duplicates``."""
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    # Use sort-merge joins: these tables grow with the corpus, and broadcasting them would take
    # many times their stored size in driver memory.
    components = nodes.join(
        assign_component_ids(_links(nodes, max_distance)).hint("merge"), "node", "left"
    )
    component_id = when(
        col("doc_id").isNotNull(), coalesce("component_id", "node")
    ).alias("component_id")
    return fingerprints.join(components.hint("merge"), "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Drop near duplicates, keeping rows with the smallest id in their group or a null id unchanged."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter("doc_id <> component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def plan_segments(n_fingerprints: int, max_distance: int) -> list[tuple[range, int]]:
    """Choose each segment's bit range and search radius to minimise the estimated search cost.

    Radii start at one bit. A larger corpus uses fewer, longer segments with larger radii to limit
    collisions between unrelated fingerprints. Every plan finds the same matches, because a pair
    must differ in more than ``max_distance`` bits to exceed the radius in every segment.
    """

    def build_plan(n_segments: int) -> list[tuple[range, int]]:
        bounds = [-(-FINGERPRINT_BITS * i // n_segments) for i in range(n_segments + 1)]
        return [
            (range(*bounds[i : i + 2]), (max_distance - i) // n_segments)
            for i in range(n_segments)
        ]

    def estimate_cost(segments: list[tuple[range, int]]) -> float:
        return sum(
            math.comb(len(bits), n_flips)
            * (_CANDIDATES_PER_PROBE + n_fingerprints / 2 ** len(bits))
            for bits, radius in segments
            for n_flips in range(radius + 1)
        )

    return min(
        (build_plan(n_segments) for n_segments in range(1, max_distance // 2 + 2)),
        key=estimate_cost,
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _links(nodes: DataFrame, max_distance: int) -> DataFrame:
    probe_mask_exprs = [
        f"named_struct('segment', {segment_idx}, 'bits', {_bitmask(bits)}L, 'flips', {_bitmask(flipped_bits)}L)"
        for segment_idx, (bits, radius) in enumerate(
            plan_segments(get_row_count(nodes), max_distance)
        )
        for n_flips in range(radius + 1)
        for flipped_bits in combinations(bits, n_flips)
    ]
    lookups = nodes.selectExpr("*", f"inline(array({', '.join(probe_mask_exprs)}))")
    # Hamming distance is symmetric, so only the larger segment value needs to probe for the smaller one.
    lookups = lookups.filter(
        "((fingerprint & bits) ^ flips) <= (fingerprint & bits)"
    ).selectExpr(
        "xxhash64(segment, (fingerprint & bits) ^ flips) AS key",
        "struct(fingerprint, node) AS item",
        "flips",
    )
    tiles = tiled_join(lookups.filter("flips = 0"), lookups, lit(1), TILE_ROWS)

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pairs = (
                flatten_lists(batch["indexed"])[1] * flatten_lists(batch["probes"])[1]
            )
            for row_slice in equal_value_slices(np.cumsum(n_pairs) // TILE_ROWS**2):
                yield _verify_candidates(batch[row_slice], max_distance)

    return tiles.filter("size(indexed) > 1 OR probes <> indexed").mapInArrow(
        verify_batches, "node long, other long"
    )


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    (indexed, n_indexed), (probes, n_probes) = flatten_lists(
        batch["indexed"]
    ), flatten_lists(batch["probes"])
    tile_idx = np.repeat(np.arange(len(batch)), n_probes)
    probe_idx, entry_idx = explode_counts(n_indexed[tile_idx])
    entry_idx += counts_to_offsets(n_indexed)[tile_idx][probe_idx]
    diff_bits = (
        probes.field("fingerprint").to_numpy()[probe_idx]
        ^ indexed.field("fingerprint").to_numpy()[entry_idx]
    )
    is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
    endpoints = (
        probes.field("node").to_numpy()[probe_idx[is_match]],
        indexed.field("node").to_numpy()[entry_idx[is_match]],
    )
    return pa.record_batch(list(spanning_forest(*endpoints)), ["node", "other"])
