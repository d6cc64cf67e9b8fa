"""Incremental updates to stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from walletkin.functions.aggregates import total
from walletkin.operators.cleaning import screen
from walletkin.operators.edges import roll_up
from walletkin.period import Period
from walletkin.plans.daily_store import DailyStore
from walletkin.plans.dictionaries import WalletDictionary
from walletkin.plans.edge_store import EdgeWindow, loaded_before
from walletkin.plans.score_store import ScoreStore
from walletkin.queries.standard import (
    FIRST_NEW_LOAD,
    IN_PERIOD,
    PERIOD,
    SCORES_SQL,
    STANDARD_RUN_CTE,
    build_run_cte,
    standard_rules,
    profile_standard_edges,
)
from walletkin.sources.dataset import load
from walletkin.workspace import new_scratch_path

IS_OLD_LOAD = f"loaded_at < DATE '{FIRST_NEW_LOAD}'"
OLD_RUN_CTE = build_run_cte(f"FROM tx_daily WHERE {IS_OLD_LOAD}")


def compact_hourly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed's individual transactions into a store of daily counts."""
    store = DailyStore(spark, new_scratch_path(spark, "daily"))
    store.compact(load(spark, data_dir, "tx_feed"))
    return store.days.read().drop("loaded_at")


COMPACT_HOURLY_BATCHES_SQL = """
SELECT block_time::DATE AS date_, from_address, to_address, count(DISTINCT tx_hash) AS tx_count
FROM tx_feed WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY ALL"""


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily store from the latest loads and return totals and added row counts per day."""
    transactions = load(spark, data_dir, "tx_daily")
    is_old_load = loaded_before(FIRST_NEW_LOAD)
    store = DailyStore(spark, new_scratch_path(spark, "daily"))
    store.add(transactions.filter(is_old_load), token=f"before-{FIRST_NEW_LOAD}")
    store.add(transactions.filter(~is_old_load), token=f"from-{FIRST_NEW_LOAD}")
    return (
        store.days.read()
        .groupBy("date_")
        .agg(
            count("*").alias("n_rows"),
            total("tx_count").alias("tx_total"),
            count_if(~is_old_load).alias("n_added"),
        )
    )


BACKFILL_LATE_DAYS_SQL = f"""
SELECT date_, count(*) AS n_rows, coalesce(sum(tx_count), 0)::BIGINT AS tx_total,
       count(*) FILTER (NOT {IS_OLD_LOAD}) AS n_added
FROM tx_daily WHERE date_ IS NOT NULL GROUP BY date_"""


def slide_edge_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance a stored 30-day sliding window of edges by one week and return the changed edges."""
    transactions = load(spark, data_dir, "tx_daily")
    window = EdgeWindow(spark, new_scratch_path(spark, "window"))
    window.build(transactions, Period.ending(PERIOD.last_day - timedelta(days=7), 30))
    return window.slide(transactions, PERIOD)


_PREVIOUS_WINDOW_CTE = build_run_cte(
    "FROM tx_daily WHERE date_ BETWEEN DATE '2022-11-06' AND DATE '2022-12-05'"
)
SLIDE_EDGE_WINDOW_SQL = f"""
SELECT from_address, to_address,
       CASE WHEN a.interactions_num IS NULL THEN 'insert' WHEN b.interactions_num IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       a.interactions_num AS old_weight, b.interactions_num AS new_weight
FROM (WITH {_PREVIOUS_WINDOW_CTE} FROM edges) a
FULL JOIN (WITH {build_run_cte(f"FROM tx_daily WHERE date_ {IN_PERIOD}")} FROM edges) b USING (from_address, to_address)
WHERE a.interactions_num IS DISTINCT FROM b.interactions_num"""


def merge_similarity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh published scores with the latest loads and return the changed pairs."""
    old_transactions = load(spark, data_dir, "tx_daily").filter(
        loaded_before(FIRST_NEW_LOAD)
    )
    store = ScoreStore(spark, new_scratch_path(spark, "scores"))
    store.publish(screen(roll_up(old_transactions), standard_rules(spark, data_dir)))
    return store.refresh(
        profile_standard_edges(spark, data_dir).kept(), token=f"from-{FIRST_NEW_LOAD}"
    )


MERGE_SIMILARITY_CHANGES_SQL = f"""
SELECT wallet_1, wallet_2,
       CASE WHEN a.similarity IS NULL THEN 'insert' WHEN b.similarity IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.similarity AS old_similarity, b.similarity AS new_similarity
FROM (WITH {OLD_RUN_CTE} {SCORES_SQL}) a FULL JOIN (WITH {STANDARD_RUN_CTE} {SCORES_SQL}) b USING (wallet_1, wallet_2)
WHERE coalesce(abs(a.similarity - b.similarity) > 1e-9, true)"""


def extend_wallet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add wallets from the latest loads to a stored dictionary, preserving existing IDs."""
    transactions = load(spark, data_dir, "tx_daily")
    is_old_load = loaded_before(FIRST_NEW_LOAD)
    dictionary = WalletDictionary(spark, new_scratch_path(spark, "wallet-ids"))
    dictionary.extend(transactions.filter(is_old_load))
    first_new_id = dictionary.size()
    dictionary.extend(transactions.filter(~is_old_load))
    return dictionary.table.read().withColumn(
        "is_new", col("wallet_id") >= first_new_id
    )


EXTEND_WALLET_IDS_SQL = f"""
SELECT wallet, row_number() OVER (ORDER BY is_new, wallet) - 1 AS wallet_id, is_new
FROM (SELECT from_address AS wallet, NOT bool_or({IS_OLD_LOAD}) AS is_new
      FROM tx_daily WHERE from_address IS NOT NULL GROUP BY 1)"""
