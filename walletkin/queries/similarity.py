"""Pairwise wallet similarity queries: standard cosine similarity and its variants."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletkin.operators import similarity
from walletkin.operators.cleaning import find_overactive_wallets, screen
from walletkin.operators.edges import normalise_addresses, roll_up
from walletkin.operators.identical import find_identical_groups
from walletkin.operators.methods import build_method_vectors
from walletkin.operators.threshold_join import find_similar_pairs
from walletkin.operators.timing import find_cooccurring_pairs
from walletkin.operators.vectors import to_incidence
from walletkin.period import Period
from walletkin.queries.edges import (
    HEAVY_WALLETS_SQL,
    RAW_INTERACTIONS_SQL,
    raw_interactions,
)
from walletkin.queries.standard import (
    CLEANING_CTE,
    IN_PERIOD,
    PROFILING_CTE,
    PERCENTILE,
    PERIOD,
    ROLLUP_CTE,
    SCORES_SQL,
    SCORING_CTE,
    STANDARD_INPUT_CTE,
    STANDARD_RUN_CTE,
    all_edges,
    build_run_cte,
    standard_rules,
    profile_standard_edges,
)
from walletkin.sources.dataset import load


def wallet_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for every ordered wallet pair that shares a contract after cleaning."""
    return similarity.similarity_matrix(
        profile_standard_edges(spark, data_dir).vectors()
    )


WALLET_SIMILARITY_SQL = f"WITH {STANDARD_RUN_CTE} {SCORES_SQL}"


def wallet_similarity_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity from raw transaction rows without aggregating them first."""
    return similarity.wallet_similarity(
        raw_interactions(spark, data_dir), standard_rules(spark, data_dir)
    )


WALLET_SIMILARITY_DIRECT_SQL = f"""
WITH {STANDARD_INPUT_CTE}, edges AS ({RAW_INTERACTIONS_SQL}), {CLEANING_CTE}, {SCORING_CTE} {SCORES_SQL}"""


def whole_wallet_cut_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity after dropping overactive wallets instead of individual high-weight edges."""
    profiled_edges = screen(
        all_edges(spark, data_dir),
        replace(standard_rules(spark, data_dir), weight_percentile=None),
    )
    cleaned_edges = profiled_edges.kept().join(
        find_overactive_wallets(profiled_edges.edges, PERCENTILE),
        "from_address",
        "left_anti",
    )
    return similarity.similarity_matrix(
        profiled_edges.vectors_of(to_incidence(cleaned_edges))
    )


WHOLE_WALLET_CUT_SIMILARITY_SQL = f"""
WITH {STANDARD_INPUT_CTE}, {ROLLUP_CTE}, {PROFILING_CTE},
kept AS (
    FROM flagged WHERE NOT (too_popular OR blocked OR self_edge)
    AND from_address NOT IN (SELECT wallet FROM ({HEAVY_WALLETS_SQL}))),
{SCORING_CTE} {SCORES_SQL}"""


def normalised_address_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity after trimming and lowercasing addresses in the transactions and the blocklist."""
    rules = standard_rules(spark, data_dir)
    edges = roll_up(normalise_addresses(load(spark, data_dir, "tx_daily")))
    profiled_edges = screen(
        edges, replace(rules, blocked=normalise_addresses(rules.block_list(spark)))
    )
    return similarity.similarity_matrix(profiled_edges.vectors())


_NORMALISE_ADDRESS_TEMPLATE = "nullif(translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS {0}"
_NORMALISED_RUN_CTE = build_run_cte(
    f"SELECT {_NORMALISE_ADDRESS_TEMPLATE.format('from_address')}, {_NORMALISE_ADDRESS_TEMPLATE.format('to_address')}, tx_count FROM tx_daily",
    f"SELECT {_NORMALISE_ADDRESS_TEMPLATE.format('to_address')} FROM blocked_contracts",
)
NORMALISED_ADDRESS_SIMILARITY_SQL = f"WITH {_NORMALISED_RUN_CTE} {SCORES_SQL}"


def weighted_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF cosine similarity, giving more weight to frequent interactions and rare contracts."""
    return similarity.weighted_pairs(profile_standard_edges(spark, data_dir))


WEIGHTED_SIMILARITY_SQL = f"""
WITH {STANDARD_RUN_CTE},
valued AS (
    SELECT from_address AS wallet, to_address, interactions_num
           * ln(1 + count(DISTINCT from_address) OVER () / count(*) OVER (PARTITION BY to_address)) AS value
    FROM kept WHERE interactions_num > 0),
scaled AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY wallet)) AS length FROM valued)
SELECT a.wallet AS wallet_1, b.wallet AS wallet_2, sum(a.value * b.value / (a.length * b.length)) AS similarity
FROM scaled a JOIN scaled b USING (to_address) WHERE a.wallet < b.wallet GROUP BY ALL"""


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity and containment (overlap coefficient) for each wallet pair."""
    return similarity.jaccard_pairs(profile_standard_edges(spark, data_dir).vectors())


JACCARD_SIMILARITY_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT wallet_1, wallet_2, n_common, n_common / (degree_1 + degree_2 - n_common) AS jaccard,
       n_common / least(degree_1, degree_2) AS containment
FROM pairs WHERE wallet_1 < wallet_2"""


def contract_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between contracts based on their shared wallets."""
    return similarity.contract_pairs(profile_standard_edges(spark, data_dir))


CONTRACT_SIMILARITY_SQL = f"""
WITH {STANDARD_RUN_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY contract) AS size FROM cells)
SELECT a.contract AS contract_1, b.contract AS contract_2, count(*) AS n_common,
       count(*) / sqrt(a.size * b.size) AS similarity
FROM sized a JOIN sized b USING (wallet) WHERE a.contract < b.contract GROUP BY 1, 2, a.size, b.size"""


def method_level_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between accounts based on the contract methods they call."""
    return similarity.cosine_pairs(
        build_method_vectors(load(spark, data_dir, "receipt_actions"), PERCENTILE)
    )


METHOD_LEVEL_SIMILARITY_SQL = f"""
WITH calls AS (
    SELECT sender_account, receiver_account, CASE WHEN json_valid(args) THEN args END AS document
    FROM receipt_actions WHERE action_kind = 'FUNCTION_CALL' AND sender_account <> receiver_account),
edges AS (
    SELECT DISTINCT sender_account AS from_address, [receiver_account, document ->> '$.method_name'] AS to_address
    FROM calls WHERE json_type(document, '$.method_name') = 'VARCHAR'),
popularity AS (SELECT to_address, count(*) AS n FROM edges GROUP BY ALL),
kept AS (
    FROM edges JOIN popularity USING (to_address) WHERE n <= (SELECT quantile_cont(n, 0.99::DOUBLE) FROM popularity)),
{SCORING_CTE} {SCORES_SQL} WHERE wallet_1 < wallet_2"""


def wallet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's self-similarity between the standard period and the preceding 30 days."""
    previous_period = Period.ending(PERIOD.first_day - timedelta(days=1), 30)
    transactions = load(spark, data_dir, "tx_daily")
    return similarity.self_similarity(
        transactions, standard_rules(spark, data_dir), previous_period, PERIOD
    )


WALLET_DRIFT_SQL = f"""
WITH {STANDARD_RUN_CTE},
used AS (
    SELECT from_address AS wallet, bool_or(date_ BETWEEN DATE '2022-10-14' AND DATE '2022-11-12') AS earlier,
           bool_or(date_ {IN_PERIOD}) AS later
    FROM tx_daily JOIN kept USING (from_address, to_address) GROUP BY from_address, to_address),
sizes AS (
    SELECT wallet, count(*) FILTER (earlier) AS n_earlier, count(*) FILTER (later) AS n_later,
           count(*) FILTER (earlier AND later) AS n_common
    FROM used WHERE earlier OR later GROUP BY ALL)
SELECT *, n_common / sqrt(nullif(n_earlier * n_later, 0)) AS similarity FROM sizes"""


def explain_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallet pairs with similarity of at least 0.5, along with their shared contracts."""
    return similarity.pairs_with_shared_contracts(
        profile_standard_edges(spark, data_dir).vectors(), at_least=0.5
    )


EXPLAIN_SIMILAR_PAIRS_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT a.wallet AS wallet_1, b.wallet AS wallet_2, count(*) / sqrt(a.degree * b.degree) AS similarity,
       list(contract ORDER BY contract) AS shared_contracts
FROM cells a JOIN cells b USING (contract) WHERE a.wallet < b.wallet
GROUP BY 1, 2, a.degree, b.degree HAVING 4 * count(*) * count(*) >= a.degree * b.degree"""


def close_pairs_with_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of active wallets with similarity of at least 0.8, without filtering out popular contracts."""
    rules = replace(standard_rules(spark, data_dir), popularity_percentile=None)
    return find_similar_pairs(
        screen(all_edges(spark, data_dir), rules).numbered_vectors(),
        threshold=0.8,
        min_degree=5,
    )


CLOSE_PAIRS_WITH_HUBS_SQL = f"""
WITH {STANDARD_INPUT_CTE}, {ROLLUP_CTE}, {PROFILING_CTE},
kept AS (
    FROM flagged WHERE NOT (too_heavy OR blocked OR self_edge)
    QUALIFY count(*) OVER (PARTITION BY from_address) >= 5),
{SCORING_CTE}
SELECT wallet_1, wallet_2, n_common, similarity FROM pairs
WHERE wallet_1 < wallet_2 AND 25 * n_common * n_common >= 16 * degree_1 * degree_2"""


def identical_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets with identical contract sets after cleaning, a sign that one script controls them."""
    return find_identical_groups(
        to_incidence(profile_standard_edges(spark, data_dir).kept())
    )


IDENTICAL_WALLET_GROUPS_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT wallet, min(wallet) OVER same AS group_id, count(*) OVER same AS group_size, len(contracts) AS n_contracts
FROM (SELECT wallet, list(contract ORDER BY contract) AS contracts FROM cells GROUP BY ALL)
WINDOW same AS (PARTITION BY contracts) QUALIFY group_size > 1"""


def coordinated_wallet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs that call the same contract within 60 seconds of each other, on at least three contracts."""
    pairs = find_cooccurring_pairs(
        load(spark, data_dir, "tx_feed"), timedelta(seconds=60), PERCENTILE
    )
    return pairs.filter(col("n_contracts") >= 3)


COORDINATED_WALLET_PAIRS_SQL = """
WITH calls AS (FROM tx_feed WHERE from_address IS NOT NULL AND to_address IS NOT NULL),
popularity AS (SELECT to_address, count(DISTINCT from_address) AS n FROM calls GROUP BY ALL),
kept AS (
    FROM calls JOIN popularity USING (to_address)
    WHERE n <= (SELECT quantile_cont(n, 0.99::DOUBLE) FROM popularity) AND from_address <> to_address)
SELECT a.from_address AS wallet_1, b.from_address AS wallet_2, count(DISTINCT to_address) AS n_contracts
FROM kept a JOIN kept b USING (to_address)
WHERE a.from_address < b.from_address AND abs(epoch_us(a.block_time) - epoch_us(b.block_time)) <= 60000000
GROUP BY ALL HAVING n_contracts >= 3"""
