"""Top-k per group and global row numbering, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from walletkin.workspace import materialize

SALTS = 256
# monotonically_increasing_id stores the row index in these low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | Column,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    For a small constant ``k``, Spark already limits each group in every task before the shuffle. For a
    large ``k``, or a column with a per-group limit, the limit is first applied to salted subgroups.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if isinstance(k, Column) or k >= group_limit_threshold:
        salt = pmod(F.hash(*df.columns), lit(SALTS))
        df = _rank_and_limit(df, [*group_cols, salt], order_by, k).drop("rank_no")
    return _rank_and_limit(df, group_cols, order_by, k)


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence, order_by: Sequence, k: int | Column
) -> DataFrame:
    ranked = df.withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(col("rank_no") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. ``order_by`` must define a total order with no ties.

    Each range partition numbers its own rows and adds the row counts of the preceding partitions. The
    offset table has one row per partition, regardless of data size.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_partition", shiftright(output_col, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets = (
        numbered.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_offset"))
    )
    row_number = (
        col("_offset") + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1) + start
    )
    return numbered.join(broadcast(offsets), "_partition").select(
        *df.columns, row_number.alias(output_col)
    )
