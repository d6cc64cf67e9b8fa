"""Exact distributed percentiles that never collect all values in a single task.

Spark's ``percentile`` merges every distinct value in a single task. Here the values are counted
into a bounded number of ordered buckets, and a bucket is subdivided only if it contains a target position
and more than one distinct value. Small integers each get their own bucket, so count columns take one pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit
from pyspark.sql.types import IntegralType

from walletkin.workspace import (
    ADDRESS_CODEC,
    create_local_table,
    materialize,
    materialize_measured,
)

# Buckets per power of e in the first pass (at most 90,000 across all 64-bit integers),
# and per subdivided bucket in later passes.
BUCKETS = 1024
# Integers up to this magnitude can be counted individually while a table is being written.
SMALL_VALUES = 4096


def compute_quantiles(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the linearly interpolated quantile of each group, as ``group_cols`` and ``threshold``.

    ``values`` has the columns ``group_cols``, ``value`` and ``quantile``, which ranges from 0 to 1 and is
    constant within a group. Rows with a null ``value`` or ``quantile`` are dropped. Intended for
    low-cardinality groupings (metrics, weeks, runs); ``values`` may be scanned more than once.
    """
    schema = values.select(
        *group_cols, lit(None).cast("double").alias("threshold")
    ).schema
    rows = [
        (*group, threshold)
        for group, threshold in _quantiles_by_group(values, group_cols).items()
    ]
    return create_local_table(values.sparkSession, rows, schema)


def compute_percentile(df: DataFrame, column: str, percent: float) -> float | None:
    """Return the linearly interpolated percentile (0 to 100) of a column, or ``None`` if it has no values."""
    validate_percentile(percent)
    values = df.select(col(column).alias("value"), lit(percent / 100).alias("quantile"))
    return _quantiles_by_group(values, []).get(())


def percentile_of_counts(counts: DataFrame, percent: float | None) -> float | None:
    """Return the percentile of a small frequency table (``value``, ``n``), or ``None`` if ``percent`` is ``None``."""
    validate_percentile(percent)
    if percent is None:
        return None
    position = f"(sum(n) OVER () - 1) * {percent / 100}D AS position"
    cumulative = counts.selectExpr(
        "double(value) AS value",
        "n",
        "sum(n) OVER (ORDER BY value) - n AS start",
        position,
    )
    bounds = sorted(
        cumulative.filter(
            "start <= ceil(position) AND floor(position) < start + n"
        ).collect()
    )
    return (
        _interpolate_linear(bounds[0].value, bounds[-1].value, bounds[0].position)
        if bounds
        else None
    )


def materialize_with_percentile(
    df: DataFrame, column: str, percent: float | None
) -> tuple[DataFrame, float | None]:
    """Materialize ``df`` and compute a column's percentile, usually in the same pass.

    The write observes the percentile of the values clamped to ``SMALL_VALUES``, which bounds the
    aggregation state. That result is exact unless a clamped value falls at the target position.
    The percentile is ``None`` if ``percent`` is ``None``.
    """
    validate_percentile(percent)
    if percent is None:
        return materialize(df, ADDRESS_CODEC), None
    if isinstance(df.schema[column].dataType, IntegralType):
        below = f"{column} < -{SMALL_VALUES}"
        above = f"{column} > {SMALL_VALUES}"
        clamped = f"CASE WHEN {below} THEN -{SMALL_VALUES} WHEN {above} THEN {SMALL_VALUES} ELSE {column} END"
        df, metrics = materialize_measured(
            df,
            ADDRESS_CODEC,
            n=f"count({column})",
            below=f"count_if({below})",
            above=f"count_if({above})",
            found=f"percentile({clamped}, {percent / 100}D)",
        )
        position = (metrics["n"] - 1) * (percent / 100)
        if not metrics["n"] or (
            metrics["below"] <= position
            and math.ceil(position) < metrics["n"] - metrics["above"]
        ):
            return df, metrics["found"]
    df = materialize(df, ADDRESS_CODEC)
    return df, compute_percentile(df, column, percent)


def validate_percentile(percent: float | None) -> None:
    if percent is not None and not 0 <= percent <= 100:
        raise ValueError(f"a percentile must be from 0 to 100, not {percent}")


def _quantiles_by_group(
    values: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, float]:
    """Return the same quantiles as ``compute_quantiles``, in a dict keyed by the tuple of grouping values."""
    values = values.dropna(subset=["value", "quantile"])
    keys = list(dict.fromkeys([*group_cols, "quantile"]))
    log_bucket = expr(f"signum(value) * ceil(log1p(abs(double(value))) * {BUCKETS})")
    target_buckets = (
        _compute_bucket_stats(values, keys, log_bucket)
        .withColumn(
            "position",
            (F.sum("size").over(Window.partitionBy(*keys)) - 1) * col("quantile"),
        )
        .filter("start <= ceil(position) AND floor(position) < start + size")
    )
    groups: dict[tuple, list[Row]] = {}
    for bucket in sorted(target_buckets.collect(), key=lambda row: row.start):
        groups.setdefault(tuple(bucket[name] for name in group_cols), []).append(bucket)
    return {
        group: _interpolate_quantile(values, keys, buckets[0], buckets[-1])
        for group, buckets in groups.items()
    }


def _compute_bucket_stats(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's ``size``, ``low`` and ``high`` values, and ``start`` position in sort order."""
    stats = values.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("bucket"))
    return stats.withColumn("start", cumulative_size - col("size"))


def _interpolate_quantile(
    values: DataFrame, keys: Sequence[str], lower_bucket: Row, upper_bucket: Row
) -> float:
    lower_index = int(lower_bucket.position)
    fraction = lower_bucket.position % 1
    low = float(_value_at(values, keys, lower_bucket, lower_index - lower_bucket.start))
    if fraction == 0:
        return low
    high = float(
        _value_at(values, keys, upper_bucket, lower_index + 1 - upper_bucket.start)
    )
    return _interpolate_linear(low, high, lower_bucket.position)


def _interpolate_linear(low: float, high: float, position: float) -> float:
    """Interpolate with the same operations as Spark's ``percentile``, so all code paths give bit-identical results."""
    return (
        low
        if low == high
        else (math.ceil(position) - position) * low
        + (position - math.floor(position)) * high
    )


def _value_at(values: DataFrame, keys: Sequence[str], bucket: Row, offset: int):
    """Return the value at sorted position ``offset`` within a bucket."""
    while bucket.low != bucket.high and 0 < offset < bucket.size - 1:
        bucket_df = values.filter(col("value").between(bucket.low, bucket.high))
        for key in keys:
            bucket_df = bucket_df.filter(col(key).eqNullSafe(bucket[key]))
        sub_bucket = floor(
            (col("value") - bucket.low) / (bucket.high - bucket.low) * BUCKETS
        )
        bucket = (
            _compute_bucket_stats(bucket_df, keys, sub_bucket)
            .filter(f"{offset} - start BETWEEN 0 AND size - 1")
            .first()
        )
        offset -= bucket.start
    return bucket.low if offset == 0 else bucket.high
