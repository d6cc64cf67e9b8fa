"""Sort-based exact deduplication of documents, using only built-in Spark functions.

Documents are range-partitioned on their normalised bytes using sampled bounds. Spark's external sort
makes equal contents adjacent within each partition, and duplicate groups are found by comparing each
row's full content with the previous row's. Equality is never decided by a hash.

A range bound may fall inside a duplicate group, so a very large group is spread over many partitions.
Only the first rows of these split groups, at most two per partition, are compared again.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    get,
    lag,
    lit,
    regexp_replace,
    row_number,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    trim,
    when,
    xxhash64,
)

from walletkin.llm.frames import pack_row, let, shuffle_partitions, unpack_row
from walletkin.workspace import materialize

MIN_RANGE_ROWS = 256
SAMPLE_ROWS_PER_RANGE = 64
MAX_SAMPLE_ROWS = 1_000_000
# The partition key starts with this many leading bytes, followed by a hash of the full content to break ties.
_PREFIX_BYTES = 16

Normaliser = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts are duplicates."""
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, then collapse and trim its whitespace."""
    return trim(regexp_replace(F.lower(text), r"(?U)\s+", " "))


def group_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep_largest: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Exactly one row per duplicate group is kept: the one with the smallest id, or the largest if
    ``keep_largest`` is set. This also holds when rows repeat, and null ids sort last. Null text is
    treated as empty, texts of any length are compared in full, and empty input produces empty output.
    """
    run_window = Window.partitionBy("range", "run").orderBy("position")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = _range_sort_rows(
        docs.select("doc_id", "text"), normalise, keep_largest
    ).select(
        "doc_id",
        "range",
        "position",
        "is_first",
        sha2("content", 256).alias("text_sha256"),
        when(col("is_first") & col("is_cut"), col("content")).alias("content"),
    )
    rows = rows.withColumn(
        "run",
        count_if("is_first").over(Window.partitionBy("range").orderBy("position")),
    )
    rows = materialize(
        rows.withColumns(
            {
                "keep_id": first("doc_id").over(run_window),
                "size": count("*").over(full_run_window),
            }
        )
    )

    group_window = _duplicate_group_window(keep_largest)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_groups = rows.filter("content IS NOT NULL").select(
        "range",
        "run",
        first("doc_id").over(group_window).alias("whole_keep_id"),
        F.sum("size").over(full_group_window).alias("whole_size"),
        (row_number().over(group_window) == 1).alias("is_best_part"),
    )
    return rows.join(materialize(merged_groups), ["range", "run"], "left").selectExpr(
        "doc_id",
        "coalesce(whole_keep_id, keep_id) AS keep_id",
        "coalesce(whole_size, size) AS group_size",
        "is_first AND coalesce(is_best_part, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep_largest: bool = False
) -> DataFrame:
    """Return the original rows that ``group_exact_duplicates`` keeps. Full rows are sorted to avoid a join."""
    first_rows = _range_sort_rows(docs, normalise, keep_largest).filter("is_first")
    boundary_rows = first_rows.filter("is_cut").withColumn(
        "part", row_number().over(_duplicate_group_window(keep_largest))
    )
    return unpack_row(first_rows.filter("NOT is_cut")).union(
        unpack_row(boundary_rows.filter("part = 1"))
    )


def _dedup_order(keep_largest: bool) -> Column:
    return desc_nulls_last("doc_id") if keep_largest else asc_nulls_last("doc_id")


def _duplicate_group_window(keep_largest: bool) -> WindowSpec:
    return Window.partitionBy("content").orderBy(_dedup_order(keep_largest), "range")


def _range_sort_rows(
    docs: DataFrame, normalise: Normaliser, keep_largest: bool
) -> DataFrame:
    """Range-partition and sort by content, returning each ``row`` with its ``range`` and ``position``.

    ``is_first`` flags the first row for each content within a range, and ``is_cut`` flags content that
    may also occur in another range.
    """
    content = coalesce(normalise(coalesce("row.text", lit(""))), lit("")).cast("binary")
    content_key = concat(
        F.hex(substring(content, 1, _PREFIX_BYTES)), lit("."), F.hex(xxhash64(content))
    )
    rows = pack_row(docs, "doc_id").withColumn(
        "key", concat(content_key, lit(" "), F.hex(F.hash("doc_id")))
    )
    range_bounds = _sample_range_bounds(rows)
    assigned = rows.select(
        "row",
        "doc_id",
        let(col("key"), lambda key: _assign_range(key, range_bounds)).alias("place"),
    )
    partitioned = assigned.select("row", "doc_id", "place.*").repartitionById(
        len(range_bounds) + 1, "range"
    )
    range_window = Window.partitionBy("range").orderBy(
        "content", _dedup_order(keep_largest)
    )
    return partitioned.withColumn("content", content).withColumns(
        {
            "position": row_number().over(range_window),
            "is_first": ~col("content").eqNullSafe(lag("content").over(range_window)),
        }
    )


def _sample_range_bounds(rows: DataFrame) -> list[str]:
    """Sample keys that split ``rows`` into balanced ranges, one per shuffle partition or fewer for small inputs."""
    n_rows = rows.count()
    n_ranges = max(2, min(shuffle_partitions(rows), math.ceil(n_rows / MIN_RANGE_ROWS)))
    sample_size = min(n_ranges * SAMPLE_ROWS_PER_RANGE, MAX_SAMPLE_ROWS)
    sample = sorted(
        row.key
        for row in rows.sample(sample_size / max(n_rows, sample_size), seed=0)
        .select("key")
        .collect()
    )
    return sorted(
        {
            sample[len(sample) * range_id // n_ranges]
            for range_id in range(1, n_ranges)
            if sample
        }
    )


def _assign_range(key: Column, range_bounds: list[str]) -> Column:
    """Find a key's ``range`` by binary search, and set ``is_cut`` if either bound has the same content key."""
    # A single literal is far cheaper to plan than an array of literals. Every key sorts between "!" and "~".
    bounds = split(lit(",".join(["!", *range_bounds, "~"])), ",")
    steps = lit(
        [1 << bit for bit in reversed(range(len(range_bounds).bit_length() + 1))]
    )
    lower_bound_index = aggregate(
        steps,
        lit(0),
        lambda low, step: when(get(bounds, low + step) <= key, low + step).otherwise(
            low
        ),
    )

    def build_range_struct(range_id: Column) -> Column:
        content_key, lower, upper = (
            substring_index(value, " ", 1)
            for value in (key, bounds[range_id], bounds[range_id + 1])
        )
        return struct(
            range_id.alias("range"), content_key.isin(lower, upper).alias("is_cut")
        )

    return let(lower_bound_index, build_range_struct)
