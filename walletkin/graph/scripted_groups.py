"""Detect groups of wallets that are likely controlled by a single operator."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat_ws, greatest, least, lit

from walletkin.functions.scores import cosine_similarity
from walletkin.graph.components import connected_components, assign_group_ids
from walletkin.operators.cleaning import (
    CleaningRules,
    ProfiledEdges,
    drop_contracts,
    screen,
)
from walletkin.operators.edges import roll_up
from walletkin.operators.joins import distinct_keys, filter_by_keys
from walletkin.operators.lookups import score_given_pairs
from walletkin.operators.similarity import PAIR_KEY, symmetrise_pairs, compute_overlaps
from walletkin.operators.timing import find_cooccurring_pairs
from walletkin.operators.vectors import Vectors, build_vectors, to_incidence
from walletkin.workspace import materialize

COOCCURRENCE_WINDOW = timedelta(seconds=60)
# Weight of each signal (valued 0 to 1) in a pair's suspicion score. The contract and count weights sum
# to less than the default threshold, so shared interests cannot flag a pair without similar timing.
EVIDENCE_WEIGHTS = {
    "same_contracts": 0.3,
    "same_counts": 0.1,
    "same_days": 0.4,
    "same_moments": 0.2,
}


def detect_scripted_groups(
    transactions: DataFrame,
    feed: DataFrame,
    rules: CleaningRules,
    min_suspicion: float = 0.5,
    min_size: int = 3,
    min_shared: int = 3,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return each flagged wallet with ``group_id``, ``group_size`` and the mean scores of its edges.

    Pairs with at least ``min_shared`` common contracts and ``min_similarity`` cosine similarity are scored on:

    * ``same_contracts``: cosine similarity of their contracts after cleaning;
    * ``same_counts``: how closely their transaction counts on the shared contracts agree;
    * ``same_days``: cosine similarity of their active (contract, day) combinations;
    * ``same_moments``: whether ``feed`` shows them calling several contracts within a minute of each other.

    Groups are the connected components of the pairs whose weighted score is at least ``min_suspicion``.
    """
    vectors = _build_count_vectors(screen(roll_up(transactions), rules))
    candidates = materialize(_find_candidate_pairs(vectors, min_shared, min_similarity))
    candidate_vectors = vectors.restricted_to(
        distinct_keys(symmetrise_pairs(candidates), "wallet_1").toDF("wallet")
    )
    day_scores = score_given_pairs(
        candidates, _build_day_vectors(transactions, candidate_vectors)
    )
    day_scores = day_scores.withColumnRenamed("similarity", "same_days")

    filtered_feed = drop_contracts(feed, rules.block_list(feed.sparkSession))
    cooccurrences = find_cooccurring_pairs(
        filtered_feed, COOCCURRENCE_WINDOW, rules.popularity_percentile or 100
    )
    timing_score = least(col("n_contracts") / min_shared, lit(1.0)).alias(
        "same_moments"
    )
    evidence = day_scores.join(
        cooccurrences.select(*PAIR_KEY, timing_score), PAIR_KEY, "left"
    ).fillna(0.0)

    suspicion = sum(weight * col(name) for name, weight in EVIDENCE_WEIGHTS.items())
    edges = materialize(
        evidence.withColumn("suspicion", suspicion).filter(
            col("suspicion") >= min_suspicion
        )
    )
    members = assign_group_ids(connected_components(edges), "group").filter(
        col("group_size") >= min_size
    )
    means = [avg(name).alias(name) for name in ["suspicion", *EVIDENCE_WEIGHTS]]
    return members.join(
        symmetrise_pairs(edges).groupBy(col("wallet_1").alias("wallet")).agg(*means),
        "wallet",
    )


def _build_count_vectors(profiled_edges: ProfiledEdges) -> Vectors:
    weighted_edges = profiled_edges.kept().withColumn(
        "uses", greatest("interactions_num", lit(1))
    )
    return profiled_edges.vectors_of(to_incidence(weighted_edges, ["uses"])).stored()


def _find_candidate_pairs(
    vectors: Vectors, min_shared: int, min_similarity: float
) -> DataFrame:
    eligible_vectors = vectors.with_rows(
        vectors.rows.filter(col("degree") >= min_shared)
    )
    count_similarity = avg(least("uses_1", "uses_2") / greatest("uses_1", "uses_2"))
    pairs = compute_overlaps(
        eligible_vectors, at_least=min_similarity, same_counts=count_similarity
    )
    pairs = pairs.filter(col("n_common") >= min_shared)
    return pairs.select(
        *PAIR_KEY, cosine_similarity().alias("same_contracts"), "same_counts"
    )


def _build_day_vectors(transactions: DataFrame, candidate_vectors: Vectors) -> Vectors:
    daily_incidence = to_incidence(
        transactions.filter(col("date_").isNotNull()), ["date_"]
    )
    candidate_rows = filter_by_keys(
        daily_incidence, distinct_keys(candidate_vectors.rows, "wallet", "contract")
    )
    contract_days = candidate_rows.select(
        "wallet", concat_ws(" ", "date_", "contract").alias("contract")
    )
    return build_vectors(contract_days.distinct())
