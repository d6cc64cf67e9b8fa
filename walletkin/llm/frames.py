"""Shared DataFrame helpers that tolerate skew by not requiring a single task to process an entire group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from walletkin.graph.components import connected_components
from walletkin.operators.similarity import PAIR_KEY
from walletkin.workspace import materialize, get_row_count


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``columns``, avoiding name collisions with temporary columns."""
    return df.select(struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. Each of ``updates`` replaces the column of that name or is appended."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), func)[0]


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edges`` with its ``component_id``, the smallest reachable node."""
    edges = materialize(edges.toDF(*PAIR_KEY))
    if not get_row_count(edges):
        return edges.toDF("node", "component_id")
    labels = materialize(connected_components(edges).toDF("node", "label"))
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    return materialize(labels.join(component_ids, "label").drop("label"))


def tiled_join(
    indexed: DataFrame, probes: DataFrame, weight: Column, capacity: int
) -> DataFrame:
    """Join two ``(key, item)`` DataFrames on ``key`` without materialising the individual pairs.

    Each output row is a tile: an array of ``indexed`` items and an array of ``probes``, each with a total
    weight of at most roughly ``capacity``. Skewed keys are hashed into blocks on both sides, with one tile
    per block combination, so each matching pair appears in exactly one tile. Both inputs are read twice.
    """
    entries = indexed.select("key", "item", lit(False).alias("probing")).union(
        probes.select("key", "item", lit(True))
    )
    is_probe = col("probing")
    block_counts = entries.groupBy("key").agg(
        ceil(F.sum(when(~is_probe, weight)) / capacity).alias("index_blocks"),
        ceil(F.sum(when(is_probe, weight)) / capacity).alias("probe_blocks"),
    )
    # Force a sort-merge join: Spark estimates the size of exploded rows from their source table,
    # and would otherwise collect them all on the driver for a broadcast.
    replicated = entries.join(
        materialize(block_counts.dropna()).hint("merge"), "key"
    ).selectExpr(
        "key",
        "item",
        "probing",
        "pmod(xxhash64(item), if(probing, probe_blocks, index_blocks)) AS own",
        "explode(sequence(0, if(probing, index_blocks, probe_blocks) - 1)) AS other",
    )
    tile_keys = [
        "key",
        expr("if(probing, other, own)"),
        expr("if(probing, own, other)"),
    ]
    side_filters = {"indexed": ~is_probe, "probes": is_probe}
    aggregations = [
        collect_list(when(condition, col("item"))).alias(name)
        for name, condition in side_filters.items()
    ]
    return replicated.groupBy(*tile_keys).agg(*aggregations).select(*side_filters)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the strictly preceding rows of the same group.

    The first ``order_by`` column must be a 64-bit hash. Its high bits split each group into order-preserving
    buckets, so a window partition holds either one bucket or one total per bucket. ``df`` is read twice.
    """
    bucketed = df.withColumn(
        "slice", shiftright(order_by[0], 64 - shuffle_partitions(df).bit_length())
    )
    totals = bucketed.groupBy(*group_by, "slice").agg(F.sum(weight).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("slice")
    ) - col("total")
    offsets = totals.select(*group_by, "slice", preceding_total.alias("base"))
    bucket_window = Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    ties_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    prefix_sum = (
        col("base")
        + F.sum(weight).over(bucket_window)
        - F.sum(weight).over(ties_window)
    )
    return bucketed.join(offsets, [*group_by, "slice"]).select(
        *df.columns, prefix_sum.alias(output_col)
    )
