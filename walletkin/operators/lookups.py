"""Similarity queries for specific wallets, computed from their vectors without scoring all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    when,
)

from walletkin.functions.scores import order_by_score_desc, cosine_similarity
from walletkin.operators.cleaning import ProfiledEdges
from walletkin.operators.edges import drop_null_addresses
from walletkin.operators.joins import (
    prepare_lookup_table,
    with_side_suffix,
    distinct_keys,
    self_join,
    tiled_join,
)
from walletkin.operators.ranking import top_k_per_group
from walletkin.operators.similarity import PAIR_KEY
from walletkin.operators.vectors import Vectors, build_vectors, to_incidence, is_wide
from walletkin.workspace import materialize, materialize_measured, get_row_count

DEFAULT_TOP_K = 10


def score_given_pairs(pairs: DataFrame, vectors: Vectors) -> DataFrame:
    """Add a ``similarity`` column for each pair of ``wallet_1`` and ``wallet_2``.

    It is 0 if the wallets have no contracts in common and null if either has no vector.
    """
    sets, metrics = materialize_measured(vectors.sets(), wide=count_if(is_wide()))
    joined = pairs.join(with_side_suffix(sets, 1), "wallet_1", "left").join(
        with_side_suffix(sets, 2), "wallet_2", "left"
    )
    n_common = array_size(array_intersect("contracts_1", "contracts_2")).cast("bigint")
    overlaps = joined.select(
        *pairs.columns, "degree_1", "degree_2", n_common.alias("n_common")
    )
    if metrics["wide"]:
        overlaps = _recount_wide_pairs(materialize(overlaps), vectors.stored())
    return overlaps.select(*pairs.columns, cosine_similarity().alias("similarity"))


def _recount_wide_pairs(overlaps: DataFrame, vectors: Vectors) -> DataFrame:
    """Recount overlaps for wide wallets, which have no contract set, by joining on the smaller wallet's contracts."""
    has_wide = expr("degree_1 + degree_2 IS NOT NULL") & is_wide(
        greatest("degree_1", "degree_2")
    )
    wide_pairs = overlaps.filter(has_wide).drop("n_common")
    first_is_smaller = col("degree_1") <= col("degree_2")
    oriented_pairs = wide_pairs.select(
        *PAIR_KEY,
        when(first_is_smaller, col("wallet_1"))
        .otherwise(col("wallet_2"))
        .alias("smaller"),
        when(first_is_smaller, col("wallet_2"))
        .otherwise(col("wallet_1"))
        .alias("wallet"),
    )
    smaller_rows = vectors.rows.select(col("wallet").alias("smaller"), "contract")
    probes = tiled_join(
        materialize(oriented_pairs.distinct()), smaller_rows, ["smaller"]
    )
    common_contracts = probes.join(
        vectors.rows.filter(is_wide()), ["wallet", "contract"], "left_semi"
    )
    counts = materialize(
        common_contracts.groupBy(*PAIR_KEY).agg(count("*").alias("n_common"))
    )
    return overlaps.filter(~has_wide).unionByName(
        wide_pairs.join(counts, PAIR_KEY, "left").fillna(0, ["n_common"])
    )


def explode_request_members(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode requests into one row per ``request_id`` and distinct non-null ``wallet``."""
    members = requests.select(
        "request_id", *extra_cols, explode("wallets").alias("wallet")
    )
    return members.filter(col("wallet").isNotNull()).distinct()


def score_requested_pairs(requests: DataFrame, vectors: Vectors) -> DataFrame:
    """Compute the pairwise similarity of the wallets in each request."""
    members = materialize(explode_request_members(requests))
    pairs = self_join(members, ["request_id"]).filter("wallet_1 < wallet_2")
    return score_given_pairs(
        pairs, vectors.restricted_to(distinct_keys(members, "wallet"))
    )


def find_lookalikes(requests: DataFrame, vectors: Vectors) -> DataFrame:
    """Return each request's ``top_k`` non-member wallets, ranked by total similarity to its members.

    That total equals the dot product with the sum of the members' unit vectors. Each request is
    therefore aggregated into one vector first, which avoids generating member-candidate pairs.
    """
    valid_requests = requests.fillna(DEFAULT_TOP_K, ["top_k"]).filter(col("top_k") >= 1)
    members = materialize(explode_request_members(valid_requests, "top_k"))
    vectors = vectors.stored()
    unit_vectors = vectors.rows.selectExpr(
        "wallet", "contract", "1 / sqrt(degree) AS value"
    )
    member_vectors = tiled_join(
        members,
        unit_vectors,
        ["wallet"],
        vectors.join_bound(get_row_count(members), vectors.max_degree),
    )
    profiles = materialize(
        member_vectors.groupBy("request_id", "top_k", "contract").agg(
            F.sum("value").alias("pull")
        )
    )
    scores = (
        tiled_join(
            profiles,
            unit_vectors,
            ["contract"],
            vectors.join_bound(get_row_count(profiles), vectors.max_popularity),
        )
        .groupBy("request_id", "top_k", "wallet")
        .agg(F.sum(col("pull") * col("value")).alias("score"))
        .join(members, ["request_id", "wallet"], "left_anti")
    )
    top_matches = top_k_per_group(
        scores, ["request_id"], order_by_score_desc("score", "wallet"), col("top_k")
    )
    return top_matches.select(
        "request_id", col("wallet").alias("candidate"), "rank_no", "score"
    )


def match_new_wallets(feed: DataFrame, profiled: ProfiledEdges, k: int) -> DataFrame:
    """Return the ``k`` most similar known wallets for each sender in ``feed`` that has no existing edges.

    A new wallet's vector includes only contracts that appear in a known wallet's cleaned vector.
    """
    known_vectors = profiled.vectors()
    feed_edges = materialize(to_incidence(drop_null_addresses(feed)).distinct())
    # Filter the history by the feed's keys first, so that a small feed can be broadcast.
    existing_wallets = to_incidence(profiled.edges).join(
        distinct_keys(feed_edges, "wallet"), "wallet", "left_semi"
    )
    candidates = materialize(
        known_vectors.rows.join(
            distinct_keys(feed_edges, "contract"), "contract", "left_semi"
        )
    )
    new_vectors = build_vectors(
        feed_edges.join(
            prepare_lookup_table(
                existing_wallets.select("wallet").distinct(), get_row_count(feed_edges)
            ),
            "wallet",
            "left_anti",
        ).join(
            prepare_lookup_table(
                candidates.select("contract").distinct(), get_row_count(feed_edges)
            ),
            "contract",
            "left_semi",
        )
    )
    sides = with_side_suffix(new_vectors.rows, 1, ["contract"]), with_side_suffix(
        candidates, 2, ["contract"]
    )
    cooccurrences = tiled_join(
        *sides,
        ["contract"],
        known_vectors.join_bound(new_vectors.n_rows, known_vectors.max_popularity),
    )
    pairs = cooccurrences.groupBy(*PAIR_KEY, "degree_1", "degree_2").agg(
        count("*").alias("n_common")
    )
    scores = pairs.select(*PAIR_KEY, cosine_similarity()).toDF(
        "new_wallet", "known_wallet", "similarity"
    )
    top_matches = top_k_per_group(
        scores, ["new_wallet"], order_by_score_desc("similarity", "known_wallet"), k
    )
    return top_matches.select("new_wallet", "known_wallet", "rank_no", "similarity")
