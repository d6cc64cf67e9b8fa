"""Temporal co-occurrence: wallets that call the same contracts at nearly the same time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, least

from walletkin.functions.times import epoch_micros, time_bucket, to_micros
from walletkin.operators.cleaning import drop_contracts, drop_self_edges, find_outliers
from walletkin.operators.edges import EDGE_KEY, drop_null_addresses
from walletkin.operators.joins import with_side_suffix, tiled_join
from walletkin.operators.percentiles import materialize_with_percentile
from walletkin.operators.similarity import PAIR_KEY
from walletkin.workspace import materialize, get_row_count


def find_cooccurring_pairs(
    feed: DataFrame, max_gap: timedelta, popularity_percentile: float
) -> DataFrame:
    """Return each pair ``wallet_1 < wallet_2`` with the ``n_contracts`` that both called at most ``max_gap`` apart.

    Self-transfers and contracts above the percentile of distinct wallets are excluded. Calls are
    grouped into time buckets of length ``max_gap``, keeping only the first and last timestamp per wallet,
    contract and bucket. Wallets in the same bucket always match; those in adjacent buckets match
    if the earlier wallet's last call is within ``max_gap`` of the later wallet's first.
    """
    block_time = col("block_time")
    bucketed_calls = materialize(
        drop_null_addresses(feed)
        .groupBy(*EDGE_KEY, time_bucket(block_time, max_gap).alias("slot"))
        .agg(
            epoch_micros(F.min(block_time)).alias("first"),
            epoch_micros(F.max(block_time)).alias("last"),
        )
    )
    popularity = bucketed_calls.groupBy("to_address").agg(
        count_distinct("from_address").alias("n_wallets")
    )
    popularity, threshold = materialize_with_percentile(
        popularity, "n_wallets", popularity_percentile
    )
    cleaned_calls = drop_contracts(
        drop_self_edges(bucketed_calls),
        find_outliers(popularity, "n_wallets", threshold),
    )
    cleaned_calls = cleaned_calls.withColumnRenamed("from_address", "wallet")

    join_key = ["to_address", "slot"]
    earlier_calls = cleaned_calls.selectExpr(
        "*", "explode(array(0, 1)) AS step"
    ).withColumn("slot", expr("slot + step"))
    max_join_rows = 2 * get_row_count(bucketed_calls) * (threshold or 0)
    return (
        tiled_join(
            with_side_suffix(earlier_calls, 1, join_key),
            with_side_suffix(cleaned_calls, 2, join_key),
            join_key,
            max_join_rows,
        )
        .filter(
            f"if(step_1 = 0, wallet_1 < wallet_2, wallet_1 <> wallet_2 AND first_2 - last_1 <= {to_micros(max_gap)})"
        )
        .groupBy(
            least(*PAIR_KEY).alias("wallet_1"), greatest(*PAIR_KEY).alias("wallet_2")
        )
        .agg(count_distinct("to_address").alias("n_contracts"))
    )
