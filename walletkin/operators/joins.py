"""Skew-resistant equi-joins.

Lookup joins, where one side has one row per key, are left to AQE. But AQE sizes tasks by input
bytes, so it cannot detect that a many-to-many join will expand a few thousand rows with the same key
into millions. These joins are partitioned by their estimated output row count instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from walletkin.workspace import materialize, get_row_count

# Target rows per join key from each side of a tile, which yields about a million joined rows.
TILE_ROWS = 1024
# Maximum rows per task, and the minimum that justifies the overhead of starting one.
ROWS_PER_TASK = 4_000_000
MIN_ROWS_PER_TASK = 100_000
MAX_TASKS = 200_000
# Maximum number of keys collected to the driver for predicate pushdown.
MAX_PUSHDOWN_KEYS = 200
# Maximum Bloom filter size in 64-bit words, which bounds the broadcast for any number of keys.
MAX_BLOOM_FILTER_WORDS = 1 << 19
_KEYS_PER_WORD = 4
# Cost of a row that is buffered in a hash table and then sorted, relative to a streamed row.
_BUFFERED_ROW_COST = 4

Repartitioner = Callable[[DataFrame], DataFrame]


def fits_one_task(n_rows: float | None) -> bool:
    """Return whether the row count bound is known and small enough for a single task."""
    return n_rows is not None and n_rows <= ROWS_PER_TASK


def prepare_lookup_table(
    lookup_df: DataFrame, max_probe_rows: float | None
) -> DataFrame:
    """Prepare an aggregate with one row per key for a join against up to ``max_probe_rows`` rows.

    AQE splits a hot key on the probe side only if the other side comes directly from a shuffle, not
    from an aggregation on the same key. The table is therefore materialized unless the probe side fits in one task.
    """
    return lookup_df if fits_one_task(max_probe_rows) else materialize(lookup_df)


def distinct_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Materialize the distinct keys of ``rows`` for a semi or anti join of any size.

    These joins cannot split a hot key on the right side, so that side must be deduplicated.
    """
    return materialize(rows.select(*key).distinct())


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a key table built by ``distinct_keys``."""
    return (
        prefilter_by_keys(rows, keys)
        .join(keys, keys.columns, "left_semi")
        .select(*rows.columns)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` by the materialized ``keys`` at scan time, allowing false positives.

    A small key set is pushed down as a predicate on its first column, which skips most of the data
    in files sorted by that column. A larger set uses a Bloom filter, so that a lookup shuffles
    roughly the matching rows rather than the whole table.
    """
    if get_row_count(keys) <= MAX_PUSHDOWN_KEYS:
        return rows.filter(
            col(keys.columns[0]).isin(list({key[0] for key in keys.collect()} - {None}))
        )
    return (
        _apply_bloom_filter(rows, keys)
        if rows.select(*keys.columns).dtypes == keys.dtypes
        else rows
    )


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a broadcast Bloom filter in which each key sets three bits of one word."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    n_words = min(get_row_count(keys) // _KEYS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = f"pmod(shiftright({key_hash}, 18), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = keys.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom),
        expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits"),
        "left_semi",
    )


def spread_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], joined_rows: float
) -> DataFrame:
    """Inner join inputs that have no hot keys, using enough partitions to read or write ``joined_rows`` rows."""
    n_partitions = _task_count(left, joined_rows)
    return left.repartition(n_partitions, *on).join(
        right.repartition(n_partitions, *on).hint("merge"), list(on)
    )


def make_repartitioner(
    key: str, n_rows: float, max_group_size: float | None
) -> Repartitioner:
    """Return a function that repartitions by ``key``, so later grouping and ranking need no further shuffle.

    Partitions are sized for ``n_rows`` in total. The function is a no-op unless ``max_group_size`` rules out hot keys.
    """
    if not fits_one_task(max_group_size):
        return ungathered
    return lambda rows: rows.repartition(
        _task_count(rows, n_rows * _BUFFERED_ROW_COST), key
    )


def ungathered(rows: DataFrame) -> DataFrame:
    return rows


def _task_count(rows: DataFrame, n_rows: float) -> int:
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows / MIN_ROWS_PER_TASK
    )
    # Use at least two partitions: with one, Spark would skip every later shuffle and stay in a single task.
    return min(math.ceil(max(2, parallelism, n_rows / ROWS_PER_TASK)), MAX_TASKS)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    max_rows: float | None = None,
    row_cost: float = 1,
) -> DataFrame:
    """Inner join two inputs, salting hot keys on either side to spread them across tasks.

    The rows of a hot key are hashed into blocks of about ``TILE_ROWS`` on each side, and each
    combination of a left and a right block (a tile) gets its own join key. Detecting hot keys takes
    an extra scan of both inputs, so they should be materialized tables or cheap views of them. That scan
    is skipped if ``max_rows``, an upper bound on input and output rows, is too small for skew to matter.
    When sizing tasks, each joined row counts as ``row_cost`` rows to account for array columns.
    """
    if fits_one_task(max_rows):
        return spread_join(left, right, on, max_rows * row_cost)
    keys = left.selectExpr(*on, "true AS is_left").union(right.selectExpr(*on, "false"))
    counts = keys.groupBy(*on).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    observation = Observation()
    hot_keys = materialize(
        counts.observe(
            observation,
            expr("sum(greatest(double(n_left) * n_right, n_left + n_right)) AS rows"),
        )
        .filter(f"greatest(n_left, n_right) > {TILE_ROWS}")
        .select(
            *on,
            _blocks("n_left").alias("_left_blocks"),
            _blocks("n_right").alias("_right_blocks"),
        )
    )
    joined_rows = (observation.get["rows"] or 0) * row_cost
    if not get_row_count(hot_keys):
        return spread_join(left, right, on, joined_rows)
    tile_key = ["_left_block", "_right_block"]
    left = _replicate_to_tiles(left, hot_keys, on, own="_left", other="_right")
    right = _replicate_to_tiles(right, hot_keys, on, own="_right", other="_left")
    return spread_join(left, right, [*on, *tile_key], joined_rows).drop(*tile_key)


def self_join(
    rows: DataFrame,
    on: Sequence[str],
    n_rows: int | None = None,
    max_group_size: float | None = None,
) -> DataFrame:
    """Self-join ``rows``, suffixing the non-key columns with ``_1`` and ``_2``.

    Upper bounds on the total row count and the rows per key can rule out hot keys. In that case
    ``rows`` is not materialized, because both sides reuse the same shuffle.
    """
    if (
        n_rows is not None
        and max_group_size is not None
        and max_group_size <= TILE_ROWS
    ):
        return spread_join(
            with_side_suffix(rows, 1, on),
            with_side_suffix(rows, 2, on),
            on,
            n_rows * max_group_size,
        )
    rows = materialize(rows)
    return tiled_join(
        with_side_suffix(rows, 1, on),
        with_side_suffix(rows, 2, on),
        on,
        get_row_count(rows) ** 2,
    )


def _blocks(size: str) -> Column:
    return expr(f"int(greatest(ceil({size} / {TILE_ROWS}), 1))")


def _replicate_to_tiles(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Hash each row into one block of its own side and replicate it for every block of the other side."""
    own_blocks, other_blocks = (
        coalesce(f"{side}_blocks", lit(1)) for side in (own, other)
    )
    return rows.join(hot_keys, list(on), "left").select(
        *rows.columns,
        pmod(F.hash(*rows.columns), own_blocks).alias(f"{own}_block"),
        explode(sequence(lit(0), other_blocks - 1)).alias(f"{other}_block"),
    )


def with_side_suffix(
    rows: DataFrame, side: int, shared: Sequence[str] = ()
) -> DataFrame:
    """Suffix all columns except ``shared`` with ``_1`` or ``_2`` to disambiguate a self-join."""
    return rows.toDF(
        *[name if name in shared else f"{name}_{side}" for name in rows.columns]
    )
