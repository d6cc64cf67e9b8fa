"""Machine learning queries. Each trained model is saved to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from walletkin.learning.bots import classify_bots
from walletkin.learning.embeddings import embed_wallets
from walletkin.learning.segments import segment_wallets
from walletkin.learning.tastes import train_and_recommend
from walletkin.operators.vectors import to_incidence
from walletkin.queries.standard import (
    FIRST_TEST_DAY,
    standard_rules,
    profile_standard_edges,
)
from walletkin.sinks.versioned import VersionedTable
from walletkin.sources.dataset import load
from walletkin.workspace import new_scratch_path


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled wallets and return every wallet's bot probability."""
    transactions = load(spark, data_dir, "tx_daily")
    labels = load(spark, data_dir, "wallet_labels")
    scores, _ = classify_bots(
        transactions, labels, FIRST_TEST_DAY, new_scratch_path(spark, "bot-model")
    )
    return scores


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wallet a behavioural segment, numbered from 0 (least active) to at most 7."""
    return segment_wallets(
        load(spark, data_dir, "tx_daily"), new_scratch_path(spark, "segments")
    )


def learned_contract_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recommender and return the ten contracts each wallet is most likely to use next."""
    transactions = load(spark, data_dir, "tx_daily")
    rules = standard_rules(spark, data_dir)
    recommendations, _ = train_and_recommend(
        transactions, rules, FIRST_TEST_DAY, new_scratch_path(spark, "tastes")
    )
    return recommendations.drop("learnt")


def wallet_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return 32-dimensional wallet embeddings whose dot products approximate similarity."""
    table = VersionedTable(spark, new_scratch_path(spark, "embeddings"))
    table.replace(
        embed_wallets(
            to_incidence(profile_standard_edges(spark, data_dir).kept()), dimensions=32
        )
    )
    return table.read()
