"""Approximate queries that trade a known error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from walletkin.operators import sketches
from walletkin.operators.cleaning import drop_self_edges
from walletkin.operators.neighbours import neighbours_despite_hubs
from walletkin.operators.threshold_join import find_similar_pairs
from walletkin.operators.vectors import build_encoded_vectors, to_incidence
from walletkin.queries.edges import unblocked_edges
from walletkin.queries.standard import PERIOD, all_edges, profile_standard_edges
from walletkin.sinks.versioned import VersionedTable, rebalance_by
from walletkin.sources.dataset import load
from walletkin.workspace import materialize, new_scratch_path


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate cleaning thresholds at four percentiles."""
    return sketches.estimate_thresholds(
        all_edges(spark, data_dir), percents=[50, 90, 95, 99]
    )


def approx_contract_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per day and contract, then estimate distinct wallets per contract for the standard period."""
    sketch_table = VersionedTable(
        spark, new_scratch_path(spark, "sketches"), partition_by="date_"
    )
    daily_sketches = sketches.daily_wallet_sketches(load(spark, data_dir, "tx_daily"))
    sketch_table.replace_partitions(rebalance_by(daily_sketches, "date_"))
    return sketches.estimate_popularity(sketch_table.read(PERIOD.days()), PERIOD)


def approx_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of documents a run would publish, without generating wallet pairs."""
    return sketches.estimate_pair_count(
        to_incidence(profile_standard_edges(spark, data_dir).kept())
    )


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with similarity of at least 0.5. Prefix filtering prunes candidates with no false negatives."""
    return find_similar_pairs(
        profile_standard_edges(spark, data_dir).numbered_vectors(), threshold=0.5
    ).drop("n_common")


def approx_neighbours_with_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's ten approximate nearest neighbours, without the weight or popularity filters."""
    incidence = materialize(
        to_incidence(drop_self_edges(unblocked_edges(spark, data_dir)))
    )
    return neighbours_despite_hubs(build_encoded_vectors(incidence), k=10).drop(
        "rank_no"
    )
