"""Build weighted wallet-to-contract edges from transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, trim, when

from walletkin.functions.addresses import AddressPacking, canonical
from walletkin.functions.aggregates import alias_columns, total
from walletkin.functions.evaluation import prevent_inlining
from walletkin.period import Period

EDGE_KEY = ["from_address", "to_address"]


def drop_null_addresses(df: DataFrame) -> DataFrame:
    return df.filter("from_address IS NOT NULL AND to_address IS NOT NULL")


def select_null_address_rows(df: DataFrame) -> DataFrame:
    return df.filter("from_address IS NULL OR to_address IS NULL")


def filter_by_period(transactions: DataFrame, period: Period | None) -> DataFrame:
    """Return the transactions dated within ``period``, or all transactions if it is None."""
    return (
        transactions
        if period is None
        else transactions.filter(period.holds(col("date_")))
    )


def to_interactions(transactions: DataFrame) -> DataFrame:
    """Map each transaction with non-null addresses and ``tx_count`` to an interaction, without aggregating."""
    valid_transactions = drop_null_addresses(transactions).filter(
        col("tx_count").isNotNull()
    )
    return valid_transactions.select(
        *EDGE_KEY, col("tx_count").alias("interactions_num")
    )


def roll_up(
    transactions: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate transactions into one edge per non-null address pair, weighted by total ``tx_count``.

    ``group_cols`` adds grouping columns, and ``extra_aggs`` adds aggregates to each edge.
    """
    packing = AddressPacking.of(transactions, *EDGE_KEY)
    grouped = packing.pack(drop_null_addresses(transactions), *EDGE_KEY).groupBy(
        *group_cols, *EDGE_KEY
    )
    return packing.unpack(
        grouped.agg(
            total("tx_count").alias("interactions_num"), *alias_columns(extra_aggs)
        ),
        *EDGE_KEY
    )


def contract_popularity(
    edges: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute each contract's in-degree as ``n_wallets``, along with any ``extra_aggs``."""
    return edges.groupBy(*group_cols, "to_address").agg(
        count("*").alias("n_wallets"), *alias_columns(extra_aggs)
    )


def aggregate_wallet_activity(edges: DataFrame) -> DataFrame:
    """Compute each wallet's ``total_weight`` and edge count (``n_contracts``)."""
    return edges.groupBy("from_address").agg(
        total("interactions_num").alias("total_weight"), count("*").alias("n_contracts")
    )


def normalise_addresses(df: DataFrame) -> DataFrame:
    """Convert the address columns to canonical form, replacing blank addresses with null."""
    for column in EDGE_KEY:
        if column in df.columns:
            df = df.withColumn(
                column,
                prevent_inlining(when(trim(column) != "", canonical(col(column)))),
            )
    return df
