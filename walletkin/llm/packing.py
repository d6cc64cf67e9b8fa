"""Pack document pieces into fixed-length sequences using shortest-pack-first histogram packing.

The packing is computed from the length histogram alone (Krell et al., 2021), whose size is bounded
by the sequence length regardless of corpus size. Each piece is then assigned to a slot by its rank
among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from walletkin.llm.frames import pack_row, unpack_row, with_exclusive_prefix_sum
from walletkin.llm.tokenizing import ID_BYTES, ids_to_bytes
from walletkin.workspace import create_local_table, materialize

_SLOT_SCHEMA = "slot_length long, first_rank long, n_slots long, repeats long, first_sequence long, first_offset long"


class Pattern(NamedTuple):
    """A layout shared by ``n_packs`` packs of ``used`` tokens each, run-length encoded as ``(length, repeats)``."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, n_packs: int) -> "Pattern":
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, n_packs)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest packs, opening new packs only when a piece does not fit.

    Each distinct length adds at most two patterns. Patterns are returned in descending order of tokens used.
    """
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                n_assigned = min(n_remaining, shortest.n_packs)
                heapq.heappush(patterns, shortest.extended(length, n_assigned))
                if n_assigned < shortest.n_packs:
                    heapq.heappush(
                        patterns,
                        shortest._replace(n_packs=shortest.n_packs - n_assigned),
                    )
            else:
                # No existing pack has room, so fill each new pack with as many pieces of this length as fit.
                repeats = min(n_remaining, capacity // length)
                n_assigned = n_remaining - n_remaining % repeats
                heapq.heappush(
                    patterns,
                    Pattern(
                        length * repeats, ((length, repeats),), n_assigned // repeats
                    ),
                )
            n_remaining -= n_assigned
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both starting at 0 with no gaps.

    Input rows need ``doc_id``, ``start`` and a ``length`` of at most ``capacity``. Pieces of equal
    length are ranked by a hash of ``doc_id`` and ``start``. Every row is packed as a separate piece,
    including duplicates and rows with a null id. Rows with a null or non-positive length get a null
    ``sequence_id`` and ``offset``. Empty input returns an empty DataFrame.
    """
    sort_key = xxhash64("doc_id", "start").alias("turn")
    keyed_pieces = materialize(
        pack_row(
            pieces, "length", sort_key, monotonically_increasing_id().alias("piece")
        )
    )
    piece_lengths = keyed_pieces.select("piece", "length", "turn").filter("length > 0")
    histogram = dict(
        piece_lengths.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    # The slot table is bounded: at most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    slots = create_local_table(
        pieces.sparkSession,
        list(_iter_slots(shortest_pack_first(histogram, capacity))),
        _SLOT_SCHEMA,
    )

    ranked = with_exclusive_prefix_sum(
        piece_lengths, ["length"], ["turn", "piece"], lit(1), "rank"
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + n_slots"
    )
    assignments = ranked.join(broadcast(slots), join_condition).selectExpr(
        "piece",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )
    return unpack_row(
        keyed_pieces.join(assignments, "piece", "left"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``n_tokens``, ``offsets``, ``doc_ids`` and ``ids``.

    Token ids are concatenated and padded to ``capacity``. Padding is skipped if the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    assigned_pieces = packed.filter("sequence_id IS NOT NULL")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity) * ID_BYTES
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        rpad(ids, padded_n_bytes.cast("int"), lit(ids_to_bytes([pad_id]))).alias("ids"),
    )


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            yield length, next_rank[
                length
            ], repeats * pattern.n_packs, repeats, first_sequence, offset
            next_rank[length] += repeats * pattern.n_packs
            offset += repeats * length
        first_sequence += pattern.n_packs
