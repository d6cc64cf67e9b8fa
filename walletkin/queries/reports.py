"""Reports on run size, cost, score distribution and input data quality."""

from pyspark.sql import DataFrame, SparkSession

from walletkin.operators import costs, quality, reports
from walletkin.operators.edges import contract_popularity
from walletkin.queries.standard import (
    PERCENTILE,
    PERIOD,
    STANDARD_RUN_CTE,
    all_edges,
    profile_standard_edges,
)
from walletkin.sources.dataset import load


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's weight and popularity thresholds and its wallet, contract and scored pair counts."""
    return reports.summarise_run(profile_standard_edges(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT *, (SELECT count(DISTINCT wallet) FROM cells) AS n_wallets,
       (SELECT count(DISTINCT contract) FROM cells) AS n_contracts, (SELECT count(*) FROM pairs) AS n_pairs
FROM thresholds"""


def result_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet in the similarity result with its neighbour count."""
    return reports.count_neighbours(profile_standard_edges(spark, data_dir).vectors())


RESULT_WALLETS_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT wallet_1 AS wallet, count(*) FILTER (wallet_1 <> wallet_2) AS n_neighbours FROM pairs GROUP BY 1"""


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bucket histogram of scores, for choosing a storage or serving cutoff."""
    return reports.score_histogram(
        profile_standard_edges(spark, data_dir).vectors(), n_buckets=20
    )


SIMILARITY_HISTOGRAM_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT n::INT AS bucket, count(*) FILTER (400 * n_common * n_common <= n * n * degree_1 * degree_2) AS n_pairs,
       count(n_common) AS n_from_here
FROM range(1, 21) t(n)
LEFT JOIN pairs ON wallet_1 < wallet_2 AND 400 * n_common * n_common > (n - 1) * (n - 1) * degree_1 * degree_2
GROUP BY n"""


def pair_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scoring cost at five popularity cutoffs."""
    return costs.estimate_cost_by_cutoff(
        contract_popularity(all_edges(spark, data_dir)),
        per_mille=[900, 950, 990, 999, 1000],
    )


PAIR_COST_FORECAST_SQL = f"""
WITH {STANDARD_RUN_CTE},
cuts AS (
    SELECT unnest([900, 950, 990, 999, 1000]) AS per_mille,
           unnest(quantile_cont(n_wallets, [0.9, 0.95, 0.99, 0.999, 1]::DOUBLE[])) AS threshold
    FROM popularity)
SELECT per_mille, threshold, count(n_wallets) AS n_contracts, coalesce(sum(n_wallets), 0)::BIGINT AS n_edges,
       coalesce(max(n_wallets), 0) AS max_popularity, coalesce(sum(n_wallets * n_wallets), 0)::BIGINT AS pair_work
FROM cuts LEFT JOIN popularity ON n_wallets <= threshold GROUP BY ALL"""


def window_length_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the popularity threshold and scoring cost for several window lengths."""
    transactions = load(spark, data_dir, "tx_daily")
    return costs.estimate_cost_by_period_length(
        transactions, PERIOD.last_day, [1, 7, 14, 30, 60], PERCENTILE
    )


WINDOW_LENGTH_COST_SQL = f"""
WITH lengths AS (SELECT unnest([1, 7, 14, 30, 60]) AS n_days),
popularity AS (
    SELECT n_days, count(DISTINCT from_address) AS n
    FROM lengths JOIN tx_daily ON DATE '{PERIOD.last_day}' - date_ BETWEEN 0 AND n_days - 1
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY n_days, to_address),
cut AS (SELECT *, quantile_cont(n, 0.99::DOUBLE) OVER (PARTITION BY n_days) AS threshold FROM popularity)
SELECT n_days, threshold, count(*) FILTER (n > threshold) AS n_cut,
       coalesce(max(n) FILTER (n <= threshold), 0) AS max_popularity,
       coalesce(sum(n * n) FILTER (n <= threshold), 0)::BIGINT AS pair_work
FROM lengths LEFT JOIN cut USING (n_days) GROUP BY 1, 2"""


def budgeted_popularity_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest popularity cap within a budget of ten joined rows per edge."""
    return costs.find_cap_within_budget(
        contract_popularity(all_edges(spark, data_dir)), work_per_edge=10
    )


BUDGETED_POPULARITY_CAP_SQL = f"""
WITH {STANDARD_RUN_CTE},
judged AS (
    SELECT n_wallets AS n, sum(n_wallets * n_wallets) OVER (ORDER BY n_wallets) <= 10 * sum(n_wallets) OVER () AS fits
    FROM popularity)
SELECT coalesce(10 * sum(n), 0)::BIGINT AS budget, coalesce(max(n) FILTER (fits), 0) AS popularity_cap,
       coalesce(sum(n * n) FILTER (fits), 0)::BIGINT AS pair_work,
       coalesce(sum(n) FILTER (fits), 0)::BIGINT AS n_edges, count(*) FILTER (NOT fits) AS n_cut
FROM judged"""


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality errors in each nightly load."""
    return quality.count_errors_per_load(load(spark, data_dir, "tx_daily"))


TRANSACTION_QUALITY_REPORT_SQL = """
SELECT loaded_at::DATE AS load_date, count(*) AS n_rows, count(*) FILTER (date_ IS NULL) AS n_null_date,
       count(*) FILTER (from_address IS NULL OR to_address IS NULL) AS n_null_address,
       count(*) FILTER (NOT regexp_full_match(from_address, '0x[0-9a-f]{40}')
                        OR NOT regexp_full_match(to_address, '0x[0-9a-f]{40}')) AS n_malformed,
       count(*) FILTER (tx_count IS NULL OR tx_count < 1) AS n_bad_count,
       count(*) FILTER (from_address = to_address) AS n_self,
       count(*) FILTER (loaded_at::DATE - date_ > 1) AS n_late,
       count(*) - count(DISTINCT (date_, from_address, to_address, tx_count, loaded_at)) AS n_repeats
FROM tx_daily GROUP BY 1"""


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and padding variants of the same address, which exact matching treats as distinct."""
    return quality.find_address_variants(load(spark, data_dir, "tx_daily"))


ADDRESS_VARIANTS_SQL = """
WITH uses AS (
    SELECT from_address AS spelling, true AS as_wallet FROM tx_daily UNION ALL SELECT to_address, false FROM tx_daily),
spellings AS (
    SELECT spelling,
           translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical,
           count(*) FILTER (as_wallet) AS n_as_wallet, count(*) FILTER (NOT as_wallet) AS n_as_contract
    FROM uses WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT *, count(*) OVER (PARTITION BY canonical) AS n_spellings FROM spellings QUALIFY n_spellings > 1"""
