"""Standard settings and pipeline steps shared by the queries, with their SQL equivalents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from walletkin.operators.cleaning import CleaningRules, ProfiledEdges, screen
from walletkin.operators.edges import roll_up
from walletkin.period import Period
from walletkin.sources.dataset import load

PERCENTILE = 99
PERIOD = Period.ending("12122022", 30)
DAILY_PREFIX = "mainnet/daily_data"
# Stores are initialised from loads before this date, then updated incrementally with the rest.
FIRST_NEW_LOAD = date(2022, 12, 17)
# Models and backtests train on data before this date and are evaluated on the rest.
FIRST_TEST_DAY = date(2022, 12, 1)


def standard_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    """Return cleaning rules with 99th-percentile weight and popularity cutoffs and the dataset's blocklist."""
    return CleaningRules(
        PERCENTILE, PERCENTILE, load(spark, data_dir, "blocked_contracts")
    )


def all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions from all dates into edges, without applying cleaning rules."""
    return roll_up(load(spark, data_dir, "tx_daily"))


def profile_standard_edges(spark: SparkSession, data_dir: str) -> ProfiledEdges:
    """Profile all edges using the standard cleaning rules."""
    return screen(all_edges(spark, data_dir), standard_rules(spark, data_dir))


# Common table expressions. Each step reads from the final CTE of the previous step.

IN_PERIOD = f"BETWEEN DATE '{PERIOD.first_day}' AND DATE '{PERIOD.last_day}'"

ROLLUP_CTE = """
edges AS (
    SELECT from_address, to_address, coalesce(sum(tx_count), 0)::BIGINT AS interactions_num
    FROM transactions WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY ALL)"""

PROFILING_CTE = """
popularity AS (SELECT to_address, count(*) AS n_wallets FROM edges GROUP BY ALL),
thresholds AS (
    SELECT (SELECT quantile_cont(interactions_num, 0.99::DOUBLE) FROM edges) AS weight_threshold,
           (SELECT quantile_cont(n_wallets, 0.99::DOUBLE) FROM popularity) AS popularity_threshold),
flagged AS (
    SELECT edges.*,
           interactions_num > (SELECT weight_threshold FROM thresholds) AS too_heavy,
           n_wallets > (SELECT popularity_threshold FROM thresholds) AS too_popular,
           to_address IN (SELECT to_address FROM block_list WHERE to_address IS NOT NULL) AS blocked,
           from_address = to_address AS self_edge
    FROM edges JOIN popularity USING (to_address))"""

CLEANING_CTE = f"""{PROFILING_CTE},
kept AS (
    SELECT from_address, to_address, interactions_num
    FROM flagged WHERE NOT (too_heavy OR too_popular OR blocked OR self_edge))"""

SCORING_CTE = """
cells AS (
    SELECT wallet, contract, count(*) OVER (PARTITION BY wallet) AS degree
    FROM (SELECT DISTINCT from_address AS wallet, to_address AS contract FROM kept)),
pairs AS (
    SELECT a.wallet AS wallet_1, b.wallet AS wallet_2, a.degree AS degree_1, b.degree AS degree_2,
           count(*) AS n_common, count(*) / (sqrt(a.degree) * sqrt(b.degree)) AS similarity
    FROM cells a JOIN cells b USING (contract) GROUP BY 1, 2, 3, 4)"""

SCORES_SQL = "SELECT wallet_1, wallet_2, similarity FROM pairs"


def build_run_cte(
    transactions_sql: str = "FROM tx_daily",
    blocklist_sql: str = "FROM blocked_contracts",
) -> str:
    """Build the CTE chain for a full run from the given transaction and blocklist queries."""
    input_cte = f"transactions AS ({transactions_sql}), block_list AS ({blocklist_sql})"
    return f"{input_cte}, {ROLLUP_CTE}, {CLEANING_CTE}, {SCORING_CTE}"


STANDARD_INPUT_CTE = (
    "transactions AS (FROM tx_daily), block_list AS (FROM blocked_contracts)"
)
STANDARD_RUN_CTE = build_run_cte()
