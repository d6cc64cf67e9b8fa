"""Queries for edges and their cleaning rules, applied individually and in combination."""

from pyspark.sql import DataFrame, SparkSession

from walletkin.operators import cleaning, reports
from walletkin.operators.edges import (
    to_interactions,
    contract_popularity,
    filter_by_period,
    roll_up,
)
from walletkin.operators.percentiles import compute_percentile
from walletkin.queries.standard import (
    IN_PERIOD,
    PERCENTILE,
    PERIOD,
    STANDARD_RUN_CTE,
    all_edges,
    build_run_cte,
    standard_rules,
    profile_standard_edges,
)
from walletkin.sources.dataset import load
from walletkin.workspace import create_local_table, materialize


def raw_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with non-null addresses and counts, mapped to the scoring schema."""
    return to_interactions(load(spark, data_dir, "tx_daily"))


RAW_INTERACTIONS_SQL = """
SELECT from_address, to_address, tx_count AS interactions_num FROM tx_daily
WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND tx_count IS NOT NULL"""


def rollup_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted edge per wallet and contract, aggregated over all dates."""
    return all_edges(spark, data_dir)


ROLLUP_INTERACTIONS_SQL = f"WITH {STANDARD_RUN_CTE} FROM edges"


def period_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges aggregated over the standard period."""
    return roll_up(filter_by_period(load(spark, data_dir, "tx_daily"), PERIOD))


PERIOD_EDGES_SQL = (
    f"WITH {build_run_cte(f'FROM tx_daily WHERE date_ {IN_PERIOD}')} FROM edges"
)


def cleaning_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact weight and popularity thresholds above which edges are dropped."""
    profile = profile_standard_edges(spark, data_dir)
    row = (profile.weight_threshold, profile.popularity_threshold)
    return create_local_table(
        spark, [row], "weight_threshold double, popularity_threshold double"
    )


CLEANING_THRESHOLDS_SQL = f"WITH {STANDARD_RUN_CTE} FROM thresholds"


def light_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges filtered by the weight threshold only."""
    edges = materialize(all_edges(spark, data_dir))
    return cleaning.drop_heavy_edges(
        edges, compute_percentile(edges, "interactions_num", PERCENTILE)
    )


LIGHT_EDGES_SQL = f"""
WITH {STANDARD_RUN_CTE} SELECT from_address, to_address, interactions_num FROM flagged WHERE NOT too_heavy"""


def edges_between_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges except self-transfers."""
    return cleaning.drop_self_edges(all_edges(spark, data_dir))


EDGES_BETWEEN_ADDRESSES_SQL = (
    f"WITH {STANDARD_RUN_CTE} FROM edges WHERE from_address <> to_address"
)


def unblocked_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges filtered by the block-list only."""
    return cleaning.drop_contracts(
        all_edges(spark, data_dir), standard_rules(spark, data_dir).block_list(spark)
    )


UNBLOCKED_EDGES_SQL = (
    f"WITH {STANDARD_RUN_CTE} FROM edges ANTI JOIN blocked_contracts USING (to_address)"
)


def allowed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow-list: contracts at or below the popularity threshold that are not on the block-list."""
    return profile_standard_edges(spark, data_dir).allowed_contracts()


ALLOWED_CONTRACTS_SQL = f"""
WITH {STANDARD_RUN_CTE}
FROM popularity ANTI JOIN blocked_contracts USING (to_address)
WHERE n_wallets <= (SELECT popularity_threshold FROM thresholds)"""


def allowed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges whose contract is on the allow-list."""
    profile = profile_standard_edges(spark, data_dir)
    return cleaning.keep_contracts(profile.edges, profile.allowed_contracts())


ALLOWED_EDGES_SQL = f"WITH {STANDARD_RUN_CTE} FROM edges SEMI JOIN ({ALLOWED_CONTRACTS_SQL}) USING (to_address)"


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges that pass all four cleaning rules."""
    return cleaning.clean(all_edges(spark, data_dir), standard_rules(spark, data_dir))


CLEAN_INTERACTIONS_SQL = f"WITH {STANDARD_RUN_CTE} FROM kept"


def edge_removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge removed by cleaning, with all of its removal reasons."""
    return reports.find_removed_edges(profile_standard_edges(spark, data_dir))


EDGE_REMOVAL_AUDIT_SQL = f"WITH {STANDARD_RUN_CTE} FROM flagged ANTI JOIN kept USING (from_address, to_address)"


def unscored_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallets that have no edges after cleaning, with edge counts by removal reason."""
    return reports.find_unscored_wallets(profile_standard_edges(spark, data_dir))


UNSCORED_WALLETS_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT from_address AS wallet, count(*) AS n_edges, count(*) FILTER (too_heavy) AS n_too_heavy,
       count(*) FILTER (too_popular) AS n_too_popular, count(*) FILTER (blocked) AS n_blocked,
       count(*) FILTER (self_edge) AS n_self_edge
FROM flagged ANTI JOIN kept USING (from_address) GROUP BY 1"""


def block_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allowed contracts where two or more suspected bots make up at least half of the wallets."""
    return reports.find_bot_contracts(
        profile_standard_edges(spark, data_dir), PERCENTILE, min_bots=2, min_share=0.5
    )


BLOCK_LIST_CANDIDATES_SQL = f"""
WITH {STANDARD_RUN_CTE},
bots AS (
    SELECT from_address, sum(interactions_num) > quantile_cont(sum(interactions_num), 0.99::DOUBLE) OVER () AS is_bot
    FROM edges GROUP BY 1)
SELECT to_address, n_wallets, count(*) FILTER (is_bot) AS n_bots, n_bots / n_wallets AS bot_share
FROM ({ALLOWED_CONTRACTS_SQL}) JOIN edges USING (to_address) JOIN bots USING (from_address)
GROUP BY 1, 2 HAVING n_bots >= 2 AND 2 * n_bots >= n_wallets"""


def block_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges removed by each block-list entry, to identify misspelt, unused or redundant entries."""
    return reports.measure_block_list_impact(profile_standard_edges(spark, data_dir))


BLOCK_LIST_IMPACT_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT to_address, count(from_address) AS n_edges, coalesce(sum(interactions_num), 0)::BIGINT AS total_weight,
       count(*) FILTER (NOT (too_heavy OR too_popular OR self_edge)) AS n_decisive
FROM (SELECT DISTINCT to_address FROM block_list WHERE to_address IS NOT NULL) LEFT JOIN flagged USING (to_address)
GROUP BY ALL"""


def cleaning_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-cleaning counts for each combination of the three optional rules."""
    return reports.compare_rule_combinations(profile_standard_edges(spark, data_dir))


CLEANING_BRANCH_COUNTS_SQL = f"""
WITH {STANDARD_RUN_CTE},
switches AS (
    SELECT n, n & 4 > 0 AS weight_cut, n & 2 > 0 AS popularity_cut, n & 1 > 0 AS block_list FROM range(8) t(n)),
remaining AS (
    SELECT n, from_address, to_address, count(*) OVER (PARTITION BY n, to_address) AS size
    FROM switches JOIN flagged ON NOT (
        self_edge OR weight_cut AND too_heavy OR popularity_cut AND too_popular OR switches.block_list AND blocked))
SELECT weight_cut, popularity_cut, switches.block_list, count(size) AS n_edges,
       count(DISTINCT from_address) AS n_wallets, count(DISTINCT to_address) AS n_contracts,
       coalesce(sum(size), 0)::BIGINT AS pair_work
FROM switches LEFT JOIN remaining USING (n) GROUP BY ALL"""


def contracts_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contracts ranked by wallet count."""
    return reports.rank_by_popularity(contract_popularity(all_edges(spark, data_dir)))


CONTRACTS_BY_POPULARITY_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT *, row_number() OVER (ORDER BY n_wallets DESC, to_address) AS rank_no FROM popularity"""


def top_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular contracts."""
    return reports.get_most_popular(contract_popularity(all_edges(spark, data_dir)), 10)


TOP_CONTRACTS_SQL = f"FROM ({CONTRACTS_BY_POPULARITY_SQL}) WHERE rank_no <= 10"


def heavy_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallets with unusually high total interaction counts, which are mostly bots."""
    return reports.describe_overactive_wallets(all_edges(spark, data_dir), PERCENTILE)


HEAVY_WALLETS_SQL = f"""
WITH {STANDARD_RUN_CTE},
wallets AS (
    SELECT from_address AS wallet, sum(interactions_num)::BIGINT AS total_weight, count(*) AS n_contracts,
           first(to_address ORDER BY interactions_num DESC, to_address) AS top_contract,
           max(interactions_num) AS top_weight
    FROM edges GROUP BY ALL)
FROM wallets WHERE total_weight > (SELECT quantile_cont(total_weight, 0.99::DOUBLE) FROM wallets)"""
