"""Serving queries: nearest neighbours, lookalike audiences, pair lookups and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletkin.operators import lookups, neighbours
from walletkin.operators.association import mine_association_rules
from walletkin.operators.cleaning import screen
from walletkin.operators.edges import roll_up
from walletkin.operators.recommendations import recommend_top_contracts
from walletkin.operators.sensitivity import measure_neighbour_sensitivity
from walletkin.queries.standard import (
    FIRST_TEST_DAY,
    STANDARD_RUN_CTE,
    all_edges,
    build_run_cte,
    standard_rules,
    profile_standard_edges,
)
from walletkin.sources.dataset import load

# (weight, popularity) quantile cutoffs, in per mille, to compare with the standard cutoffs.
TRIAL_CUTOFFS = [(950, 990), (1000, 990), (990, 950), (990, 999)]

TOP_TEN_NEIGHBOURS_SQL = """
SELECT wallet_1 AS wallet, wallet_2 AS neighbour,
       row_number() OVER (PARTITION BY wallet_1 ORDER BY round(similarity, 9) DESC, wallet_2)::INT AS rank_no,
       similarity
FROM pairs WHERE wallet_1 <> wallet_2 QUALIFY rank_no <= 10"""

REQUEST_MEMBERS_SQL = """
SELECT DISTINCT * FROM (SELECT request_id, top_k, unnest(wallets) AS wallet FROM lookup_requests)
WHERE wallet IS NOT NULL"""


def top_similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's ten nearest neighbours, excluding itself."""
    return neighbours.nearest_neighbours(
        profile_standard_edges(spark, data_dir).vectors(), k=10
    )


TOP_SIMILAR_WALLETS_SQL = f"WITH {STANDARD_RUN_CTE} {TOP_TEN_NEIGHBOURS_SQL}"


def cleaning_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure wallet coverage and top-ten neighbour retention under four alternative cutoff pairs."""
    return measure_neighbour_sensitivity(
        all_edges(spark, data_dir), standard_rules(spark, data_dir), TRIAL_CUTOFFS, k=10
    )


def _trial_sql(weight_per_mille: int, popularity_per_mille: int) -> str:
    run_cte = STANDARD_RUN_CTE.replace(
        "interactions_num, 0.99::", f"interactions_num, {weight_per_mille / 1000}::"
    )
    run_cte = run_cte.replace(
        "n_wallets, 0.99::", f"n_wallets, {popularity_per_mille / 1000}::"
    )
    return f"""
SELECT {weight_per_mille} AS weight_per_mille, {popularity_per_mille} AS popularity_per_mille, count(*) FILTER (n_new > 0) AS n_served,
       count(*) FILTER (n_new = 0) AS n_lost, count(*) FILTER (n_old = 0) AS n_gained,
       avg(n_both / nullif(n_old, 0)) AS mean_retained
FROM (WITH served AS ({TOP_SIMILAR_WALLETS_SQL}), tried AS (WITH {run_cte} {TOP_TEN_NEIGHBOURS_SQL})
      SELECT count(a.rank_no) AS n_old, count(b.rank_no) AS n_new, count(a.rank_no + b.rank_no) AS n_both
      FROM served a FULL JOIN tried b USING (wallet, neighbour) GROUP BY wallet)"""


CLEANING_SENSITIVITY_SQL = " UNION ALL ".join(
    _trial_sql(*cutoffs) for cutoffs in TRIAL_CUTOFFS
)


def lookalike_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top non-seed wallets for each request, ranked by total similarity to its seed wallets."""
    return lookups.find_lookalikes(
        load(spark, data_dir, "lookup_requests"),
        profile_standard_edges(spark, data_dir).vectors(),
    )


LOOKALIKE_AUDIENCES_SQL = f"""
WITH {STANDARD_RUN_CTE}, members AS ({REQUEST_MEMBERS_SQL}),
scores AS (
    SELECT request_id, top_k, wallet_2 AS wallet, sum(similarity) AS score
    FROM members JOIN pairs ON members.wallet = wallet_1 GROUP BY 1, 2, 3)
SELECT request_id, wallet AS candidate,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, wallet)::INT AS rank_no, score
FROM scores ANTI JOIN members USING (request_id, wallet) QUALIFY rank_no <= coalesce(top_k, 10)"""


def requested_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wallet pair in a request: 0 if they share no contracts, null if either is unknown."""
    requests = load(spark, data_dir, "lookup_requests")
    return lookups.score_requested_pairs(
        requests, profile_standard_edges(spark, data_dir).vectors()
    )


REQUESTED_PAIR_SCORES_SQL = f"""
WITH {STANDARD_RUN_CTE}, members AS (SELECT *, wallet IN (SELECT wallet FROM cells) AS known FROM ({REQUEST_MEMBERS_SQL}))
SELECT request_id, a.wallet AS wallet_1, b.wallet AS wallet_2,
       CASE WHEN a.known AND b.known THEN coalesce(similarity, 0) END AS similarity
FROM members a JOIN members b USING (request_id)
LEFT JOIN pairs ON pairs.wallet_1 = a.wallet AND pairs.wallet_2 = b.wallet
WHERE a.wallet < b.wallet"""


def new_wallet_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar known wallets for each wallet first seen in the feed."""
    return lookups.match_new_wallets(
        load(spark, data_dir, "tx_feed"), profile_standard_edges(spark, data_dir), k=5
    )


NEW_WALLET_MATCHES_SQL = f"""
WITH {STANDARD_RUN_CTE},
fresh AS (
    SELECT from_address AS wallet, to_address AS contract, count(*) OVER (PARTITION BY from_address) AS degree
    FROM tx_feed
    WHERE from_address NOT IN (SELECT from_address FROM edges) AND to_address IN (SELECT contract FROM cells)
    GROUP BY from_address, to_address),
scores AS (
    SELECT a.wallet AS new_wallet, b.wallet AS known_wallet, count(*) / sqrt(a.degree * b.degree) AS similarity
    FROM fresh a JOIN cells b USING (contract) GROUP BY 1, 2, a.degree, b.degree)
SELECT new_wallet, known_wallet,
       row_number() OVER (PARTITION BY new_wallet ORDER BY round(similarity, 9) DESC, known_wallet)::INT AS rank_no,
       similarity
FROM scores QUALIFY rank_no <= 5"""


def recommend_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five contracts each wallet has not used, based on similar wallets."""
    return recommend_top_contracts(profile_standard_edges(spark, data_dir), k=5)


RECOMMEND_CONTRACTS_SQL = f"""
WITH {STANDARD_RUN_CTE},
scores AS (
    SELECT wallet_1 AS wallet, contract, sum(similarity) AS score
    FROM pairs JOIN cells ON cells.wallet = wallet_2 WHERE contract <> wallet_1 GROUP BY 1, 2)
SELECT wallet, contract,
       row_number() OVER (PARTITION BY wallet ORDER BY round(score, 9) DESC, contract)::INT AS rank_no, score
FROM scores ANTI JOIN edges ON from_address = wallet AND to_address = contract QUALIFY rank_no <= 5"""


def similarity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each wallet's new test-period contracts its ten nearest neighbours had already used."""
    transactions = load(spark, data_dir, "tx_daily")
    is_train = col("date_") < FIRST_TEST_DAY
    train_edges = screen(
        roll_up(transactions.filter(is_train)), standard_rules(spark, data_dir)
    )
    return neighbours.backtest_neighbours(
        train_edges, transactions.filter(~is_train), k=10
    )


SIMILARITY_BACKTEST_SQL = f"""
WITH {build_run_cte(f"FROM tx_daily WHERE date_ < DATE '{FIRST_TEST_DAY}'")},
suggested AS (SELECT DISTINCT n.wallet, contract FROM ({TOP_TEN_NEIGHBOURS_SQL}) n JOIN cells ON cells.wallet = neighbour),
taken_up AS (
    SELECT from_address, to_address FROM tx_daily
    WHERE date_ >= DATE '{FIRST_TEST_DAY}' AND to_address IS NOT NULL AND from_address IN (SELECT wallet FROM cells)
    EXCEPT SELECT from_address, to_address FROM edges)
SELECT from_address AS wallet, count(*) AS n_new, count(contract) AS n_hits
FROM taken_up LEFT JOIN suggested ON suggested.wallet = from_address AND contract = to_address GROUP BY 1"""


def contract_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with two antecedent contracts and one consequent contract."""
    return mine_association_rules(
        profile_standard_edges(spark, data_dir).numbered_vectors(),
        min_wallets=5,
        min_confidence=0.5,
    )


CONTRACT_ASSOCIATION_RULES_SQL = f"""
WITH {STANDARD_RUN_CTE},
given AS (
    SELECT wallet, a.contract AS given_1, b.contract AS given_2,
           count(*) OVER (PARTITION BY a.contract, b.contract) AS n_given
    FROM cells a JOIN cells b USING (wallet) WHERE a.contract < b.contract QUALIFY n_given >= 5),
shares AS (
    SELECT wallet, contract AS implied, count(*) OVER (PARTITION BY contract) / count(DISTINCT wallet) OVER () AS share
    FROM cells)
SELECT given_1, given_2, implied, count(*) AS n_wallets, count(*) / n_given AS confidence, confidence / share AS lift
FROM given JOIN shares USING (wallet) WHERE implied NOT IN (given_1, given_2)
GROUP BY given_1, given_2, implied, n_given, share HAVING count(*) >= 5 AND 2 * count(*) >= n_given"""
