"""Backfill of weekly similarity scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, trunc

from walletkin.functions.addresses import AddressPacking
from walletkin.operators.cleaning import CleaningRules, build_vectors_by_group
from walletkin.operators.edges import roll_up
from walletkin.operators.similarity import PAIR_KEY, cosine_pairs
from walletkin.sinks.versioned import VersionedTable
from walletkin.workspace import ADDRESS_CODEC, materialize_measured, scratch_scope


def backfill_weeks(
    transactions: DataFrame, rules: CleaningRules, root: str
) -> VersionedTable:
    """Clean and score each Monday-to-Sunday week independently and write the results partitioned by ``week``.

    The week is part of every key, so all weeks run in a single query plan. Each pair of distinct
    wallets is stored once. Existing partitions for weeks absent from ``transactions`` are preserved.
    """
    weekly = transactions.filter(col("date_").isNotNull()).withColumn(
        "week", trunc("date_", "week")
    )
    history = VersionedTable(transactions.sparkSession, root, partition_by="week")
    with scratch_scope(transactions.sparkSession):
        edges, metrics = materialize_measured(
            roll_up(weekly, ["week"]), ADDRESS_CODEC, weeks=collect_set("week")
        )
        vectors = build_vectors_by_group(edges, ["week"], rules)
        history.replace_partitions(cosine_pairs(vectors), emptied=metrics["weeks"])
    return history


def find_recurring_pairs(weekly_scores: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return pairs scored in at least ``min_weeks`` weeks, with their mean similarity over those weeks."""
    packing = AddressPacking.of(weekly_scores, *PAIR_KEY)
    pair_stats = (
        packing.pack(weekly_scores, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_weeks"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            avg("similarity").alias("mean_similarity"),
        )
    )
    return packing.unpack(pair_stats.filter(col("n_weeks") >= min_weeks), *PAIR_KEY)
