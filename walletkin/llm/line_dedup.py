"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits of it contains
some segment ``i`` unchanged and shifted by at most ``i`` characters (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Candidates are therefore generated by joining on segment hashes, and line text is
fetched and verified only for those candidates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    right,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from walletkin.llm.arrays import counts_to_offsets, flatten_lists
from walletkin.llm.edit_distance import bounded_edit_distance
from walletkin.llm.frames import pack_row, let, tiled_join, unpack_row
from walletkin.workspace import materialize

LINE_KEY = ["doc_id", "line_no"]
# Character budget for each side of a join tile. Each line counts as its length plus an overhead of 256.
TILE_CHARACTERS = 1 << 19
# Segment lengths are rounded down to this many significant bits so lines of similar length share an index.
_LENGTH_BITS = 3


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 5
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier line in the input.

    Two lines match if their edit distance is at most ``max_edits``, with at most one edit per
    ``chars_per_edit`` characters of the later line, so very short lines must match exactly. Lines are
    split on ``\\n``, numbered from 0, and ordered by ``doc_id`` and then line number.
    Adds ``removed_lines`` (the removed line numbers) and ``near_lines`` (the subset with no earlier
    exact duplicate).

    Blank lines are always kept, and null text stays null. Rows with a null id are excluded from
    matching and keep all their lines. Rows with the same id are treated as one document and keep the
    same line numbers. Empty input returns an empty DataFrame. Lines are never truncated for comparison.
    """
    if max_edits < 1 or chars_per_edit < 1:
        raise ValueError("max_edits and chars_per_edit must be at least 1")
    lines = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    lines = lines.filter(~_is_blank(col("line")))
    distinct_lines = materialize(_first_occurrences(lines, max_edits))
    near_duplicates = _find_near_duplicate_lines(
        materialize(_find_candidate_lines(distinct_lines, lines, max_edits)),
        max_edits,
        chars_per_edit,
    )

    line_flags = distinct_lines.select(*LINE_KEY, lit(False).alias("near")).union(
        near_duplicates.select(*LINE_KEY, lit(True))
    )
    line_nos_by_doc = line_flags.groupBy("doc_id").agg(
        expr("collect_list(line_no) FILTER (WHERE NOT near) AS firsts"),
        expr("collect_set(line_no) FILTER (WHERE near) AS near"),
    )
    joined = pack_row(docs, "doc_id").join(line_nos_by_doc, "doc_id", "left")
    deduplicated = joined.withColumn(
        "result", let(split("row.text", "\n"), _rebuild_text)
    )
    return unpack_row(
        deduplicated,
        text=col("result.text"),
        removed_lines=coalesce("result.removed", array()),
        near_lines=coalesce(sort_array("near"), array()),
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _rebuild_text(lines: Column) -> Column:
    eligible_line_nos = transform(
        lines, lambda line, i: when(col("doc_id").isNotNull() & ~_is_blank(line), i)
    )
    original_line_nos = coalesce(array_except("firsts", "near"), array())

    def drop_lines(removed_line_nos: Column) -> Column:
        retained_line_nos = array_except(
            transform(lines, lambda _, i: i), removed_line_nos
        )
        text = array_join(transform(retained_line_nos, lambda i: lines[i]), "\n")
        return struct(text.alias("text"), removed_line_nos.alias("removed"))

    return let(
        array_except(array_compact(eligible_line_nos), original_line_nos), drop_lines
    )


def _first_occurrences(lines: DataFrame, max_edits: int) -> DataFrame:
    """Deduplicate lines by 128-bit digest and return each first occurrence with its index lookup ``keys``.

    The first ``max_edits + 1`` keys are the hashes of the line's own segments.
    """
    with_lengths = lines.withColumn("length", length("line")).withColumns(
        {
            name: _segment_length(col("length") + length_delta, max_edits)
            for name, length_delta in {
                "own": 0,
                "shorter": -max_edits,
                "longer": max_edits,
            }.items()
        }
    )
    adjacent_index_keys = [
        when(
            col(size_col) != col("own"), _segment_keys(col(size_col), max_edits)
        ).otherwise(array())
        for size_col in ("shorter", "longer")
    ]
    keys = concat(_segment_keys(col("own"), max_edits), *adjacent_index_keys)
    occurrences = with_lengths.select(
        unhex(F.substring(sha2("line", 256), 1, 32)).alias("digest"),
        struct(*LINE_KEY, keys.alias("keys")).alias("occurrence"),
    )
    return (
        occurrences.groupBy("digest")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _segment_length(line_length: Column, max_edits: int) -> Column:
    base_length = floor(greatest(line_length, lit(0)) / (max_edits + 1))
    step = F.pow(2.0, greatest(length(F.bin(base_length)) - _LENGTH_BITS, lit(0))).cast(
        "long"
    )
    return (base_length - base_length % step).cast("int")


def _segment_keys(size: Column, max_edits: int) -> Column:
    """Return the lookup keys of ``line`` for the index with segment length ``size``, unshifted keys first.

    The last segment includes any remaining characters and is keyed on its last ``size`` characters.
    """
    line = col("line")

    def hash_segment(segment: int, shift: int) -> Column:
        substring = (
            right(line, size)
            if segment == max_edits
            else line.substr(segment * size + shift + 1, size)
        )
        return xxhash64(size, lit(segment), substring)

    shifted_keys = [
        hash_segment(segment, shift)
        for segment in range(max_edits)
        for shift in range(-segment, segment + 1)
        if shift
    ]
    return array(
        *[hash_segment(segment, 0) for segment in range(max_edits + 1)], *shifted_keys
    )


def _find_candidate_lines(
    distinct_lines: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return lines that match another on ``key``, with an ``item`` (position and text) and an ``indexed`` flag."""
    probes = distinct_lines.select(*LINE_KEY, posexplode("keys").alias("number", "key"))
    probes = probes.select(
        "key", *LINE_KEY, (col("number") <= max_edits).alias("indexed")
    )
    # When a key has only one line, max(doc_id) and max(line_no) identify that line.
    index = probes.filter("indexed").groupBy("key")
    index = index.agg(
        expr("count(*) > 1 AS shared"),
        *[F.max(name).alias(f"only_{name}") for name in LINE_KEY],
    )
    hits = probes.join(materialize(index), "key").filter(
        "shared OR doc_id <> only_doc_id OR line_no <> only_line_no"
    )
    probe_expr = (
        "named_struct('doc_id', doc_id, 'line_no', line_no, 'indexed', indexed)"
    )
    match_expr = (
        "named_struct('doc_id', only_doc_id, 'line_no', only_line_no, 'indexed', true)"
    )
    candidates = hits.selectExpr(
        "key",
        f"inline(if(shared, array({probe_expr}), array({probe_expr}, {match_expr})))",
    )
    candidates = materialize(
        candidates.groupBy("key", *LINE_KEY).agg(F.max("indexed").alias("indexed"))
    )
    return candidates.join(lines, LINE_KEY).select(
        "key", "indexed", struct(*LINE_KEY, "line").alias("item")
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return ``(doc_id, line_no)`` for each near duplicate of an earlier line. Rows may repeat.

    A single match is sufficient, so the first pass compares against only the earliest line per key.
    This resolves large groups of near duplicates in linear time. The second pass compares the
    unmatched lines against all indexed lines for the key.
    """

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_candidates(batch, max_edits, chars_per_edit) for batch in batches
        )

    def find_matches(indexed: DataFrame, probes: DataFrame) -> DataFrame:
        tiles = tiled_join(indexed, probes, length("item.line") + 256, TILE_CHARACTERS)
        return tiles.mapInArrow(verify_batches, "doc_id long, line_no int")

    indexed = candidates.filter("indexed")
    matched = materialize(
        find_matches(
            indexed.groupBy("key").agg(F.min("item").alias("item")), candidates
        )
    )
    unmatched = candidates.select("key", "item", "item.doc_id", "item.line_no").join(
        matched, LINE_KEY, "left_anti"
    )
    return matched.union(find_matches(indexed, unmatched))


class _TileSide:
    """Decoded lines and their metadata for one side (indexed or probe) of a batch of join tiles."""

    def __init__(self, column: pa.Array):
        items, counts = flatten_lists(column)
        self.tile = np.repeat(np.arange(len(counts)), counts)
        self.bounds = counts_to_offsets(counts)
        self.doc_ids, self.line_nos = (
            items.field(name).to_numpy() for name in LINE_KEY
        )
        self.lines = [
            line.decode(errors="replace")
            for line in items.field("line").cast(pa.binary()).to_pylist()
        ]
        self.lengths = np.array([len(line) for line in self.lines], np.int64)
        self.sketches = np.array(
            [_bigram_parity_sketch(line) for line in self.lines], np.uint64
        )


def _bigram_parity_sketch(line: str) -> int:
    """Hash character bigrams into 64 buckets and return their count parities. One edit flips at most four bits."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4")
    buckets = (code_points[1:] * 0x9E3779B1 + code_points[:-1] * 0x85EBCA6B) >> 26
    return np.bitwise_xor.reduce(np.uint64(1) << buckets)


def _verify_candidates(
    batch: pa.RecordBatch, max_edits: int, chars_per_edit: int
) -> pa.RecordBatch:
    indexed = _TileSide(batch["indexed"])
    probes = _TileSide(batch["probes"])
    edit_limits = np.minimum(max_edits, probes.lengths // chars_per_edit)

    def has_match(probe_idx: int) -> bool:
        tile_rows = slice(*indexed.bounds[probes.tile[probe_idx] :][:2])
        doc_ids = indexed.doc_ids[tile_rows]
        doc_id = probes.doc_ids[probe_idx]
        edit_limit = int(edit_limits[probe_idx])
        candidates = tile_rows.start + np.flatnonzero(
            (
                (doc_ids < doc_id)
                | (doc_ids == doc_id)
                & (indexed.line_nos[tile_rows] < probes.line_nos[probe_idx])
            )
            & (
                np.abs(indexed.lengths[tile_rows] - probes.lengths[probe_idx])
                <= edit_limit
            )
            & (
                np.bitwise_count(
                    indexed.sketches[tile_rows] ^ probes.sketches[probe_idx]
                )
                <= 4 * edit_limit
            )
        )
        return any(
            bounded_edit_distance(
                probes.lines[probe_idx], indexed.lines[row], edit_limit
            )
            is not None
            for row in candidates
        )

    matched = [
        probe_idx for probe_idx in np.flatnonzero(edit_limits) if has_match(probe_idx)
    ]
    return pa.record_batch(
        {"doc_id": probes.doc_ids[matched], "line_no": probes.line_nos[matched]}
    )
