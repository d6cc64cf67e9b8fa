"""Recommend contracts that a wallet has not used, based on what similar wallets use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, expr, lit, xxhash64

from walletkin.functions.aggregates import total
from walletkin.functions.scores import order_by_score_desc
from walletkin.operators.cleaning import ProfiledEdges, exceeds_threshold
from walletkin.operators.joins import Repartitioner, make_repartitioner, tiled_join
from walletkin.operators.ranking import number_rows, top_k_per_group
from walletkin.operators.vectors import EncodedVectors, to_incidence, is_wide
from walletkin.workspace import materialize, materialize_measured

# A contract's co-occurrence weights are split into one array per this many of its wallets, to bound array length.
WALLETS_PER_BATCH = 32

_CELL_KEY = ["wallet", "contract"]
# Ranked candidates per page; a wallet needs only one join row for each page.
_PAGE_SIZE = 32


def recommend_top_contracts(profiled: ProfiledEdges, k: int) -> DataFrame:
    """Return each wallet's top ``k`` unused contracts, scored by its total similarity to the wallets that use them.

    The sum is regrouped by contract: co-occurrence weights between contracts are aggregated once, and a
    wallet's score is the sum of the weights from its own contracts. Pairing all the contracts of a wide
    wallet would be quadratic, so wide wallets contribute through their overlaps with other wallets instead.
    """
    vectors = profiled.numbered_vectors()
    excluded = get_excluded_contracts(profiled, vectors)
    score_batches, repartition_by_wallet = _compute_partial_scores(vectors)
    # Give excluded contracts a partial score of -inf, which avoids joining the scores to the edges.
    score_batches = score_batches.union(
        excluded.select("wallet", lit(1), array("contract"), array(lit(float("-inf"))))
    )
    partial_scores = repartition_by_wallet(score_batches).selectExpr(
        "wallet", "degree", "inline(arrays_zip(contracts, ties)) AS (contract, tie)"
    )
    partial_scores = partial_scores.selectExpr(
        *_CELL_KEY, "tie / sqrt(degree) AS score"
    )
    scores = (
        _sum_scores_with_wide_wallets(partial_scores, vectors, excluded, k)
        if vectors.has_wide_wallets
        else _sum_scores(partial_scores)
    )
    top_contracts = top_k_per_group(
        scores.filter("score > 0"),
        ["wallet"],
        order_by_score_desc("score", "contract"),
        k,
    )
    return vectors.with_addresses(
        materialize(top_contracts.select(*_CELL_KEY, "rank_no", "score")), *_CELL_KEY
    )


def get_excluded_contracts(
    profiled: ProfiledEdges, vectors: EncodedVectors
) -> DataFrame:
    """Return each wallet's exclusions: its own address and the contracts it has an edge to before cleaning.

    Hubs and blocked contracts are never candidates, so only edges above the weight threshold still need encoding.
    """
    self_edges = vectors.wallets().select(
        col("address").alias("wallet"), col("address").alias("contract")
    )
    heavy_edges = profiled.edges.filter(
        exceeds_threshold("interactions_num", profiled.weight_threshold)
    )
    return vectors.rows.select(*_CELL_KEY).union(
        vectors.with_numbers(to_incidence(heavy_edges).union(self_edges))
    )


def _compute_partial_scores(vectors: EncodedVectors) -> tuple[DataFrame, Repartitioner]:
    """Return the partial scores from non-wide wallets, and a function that repartitions them by wallet.

    Each row holds a ``wallet``, its ``degree``, and a batch of candidate ``contracts`` and co-occurrence weights
    (``ties``) for one of its own contracts. Sorted arrays shuffle far less data than one row per partial score.
    """
    cooccurrences = (
        vectors.with_rows(vectors.rows.filter(~is_wide()))
        .co_uses()
        .filter("contract_1 <> contract_2")
    )
    cooccurrences = cooccurrences.selectExpr(
        "contract_1", "popularity_1", "contract_2", "degree"
    )
    [n_pairs] = (
        vectors.wallets().agg(total(expr("degree * degree"), ~is_wide())).first()
    )
    cooccurrences = make_repartitioner(
        "contract_1", n_pairs, vectors.max_popularity * vectors.max_degree
    )(cooccurrences)
    weights = cooccurrences.groupBy("contract_1", "popularity_1", "contract_2").agg(
        expr("sum(1 / sqrt(degree)) AS tie")
    )
    n_batches = f"ceil(popularity_1 / {WALLETS_PER_BATCH})"
    weight_batches = weights.groupBy(
        "contract_1", "popularity_1", expr(f"pmod(xxhash64(contract_2), {n_batches})")
    )
    weight_batches = weight_batches.agg(
        expr("sort_array(collect_list(struct(tie, contract_2))) AS list")
    )
    weight_batches, metrics = materialize_measured(
        weight_batches.selectExpr(
            "contract_1",
            "popularity_1",
            "list.contract_2 AS contracts",
            "list.tie AS ties",
        ),
        ballots="coalesce(sum(popularity_1), 1)",
        in_all="coalesce(sum(size(ties) * popularity_1), 0)",
        per_edge=f"coalesce(max(size(ties) * {n_batches}), 0)",
    )
    edges = vectors.rows.selectExpr("wallet", "degree", "contract AS contract_1")
    score_batches = tiled_join(
        edges,
        weight_batches,
        ["contract_1"],
        row_cost=max(metrics["in_all"] / metrics["ballots"], 1),
    )
    repartition_by_wallet = make_repartitioner(
        "wallet",
        metrics["in_all"] + vectors.n_rows,
        metrics["per_edge"] * vectors.max_degree,
    )
    return (
        score_batches.select("wallet", "degree", "contracts", "ties"),
        repartition_by_wallet,
    )


def _sum_scores(partial_scores: DataFrame) -> DataFrame:
    return partial_scores.groupBy(*_CELL_KEY).agg(F.sum("score").alias("score"))


def _sum_scores_with_wide_wallets(
    partial_scores: DataFrame, vectors: EncodedVectors, excluded: DataFrame, k: int
) -> DataFrame:
    """Sum the partial scores and add each wallet's similarity to the wide wallets that use the contract.

    Contracts used by the same wide wallets form a ``group`` and share a bonus, which is computed once.
    Those with no other partial score tie and rank by address, so only the first contracts of a group can qualify.
    """
    wide_edges = vectors.rows.filter(is_wide()).selectExpr(
        "contract", "wallet AS other", "degree AS other_degree"
    )
    signature_cols = [
        bit_xor(xxhash64("other", lit(seed))).alias(f"users_{seed}") for seed in (1, 2)
    ]
    signatures = materialize(wide_edges.groupBy("contract").agg(*signature_cols))
    group_ids = materialize(
        signatures.groupBy("users_1", "users_2").agg(F.min("contract").alias("group"))
    )
    groups = materialize(
        signatures.join(group_ids, ["users_1", "users_2"]).select("contract", "group")
    )

    cooccurrences = (
        tiled_join(vectors.rows, wide_edges, ["contract"])
        .filter("wallet <> other")
        .groupBy("wallet", "other")
    )
    similarities = materialize(
        cooccurrences.agg(
            expr("sum(1 / (sqrt(degree) * sqrt(other_degree))) AS similarity")
        )
    )
    members = materialize(
        wide_edges.join(groups.filter("contract = group"), "contract").select(
            "other", "group"
        )
    )
    group_similarities = tiled_join(similarities, members, ["other"]).groupBy(
        "wallet", "group"
    )
    bonuses = materialize(group_similarities.agg(F.sum("similarity").alias("bonus")))

    zero_scores = join_group_candidates(
        bonuses, groups, ["contract"], excluded, k
    ).select(*_CELL_KEY, lit(0.0))
    scores = (
        _sum_scores(partial_scores.union(zero_scores))
        .join(groups, "contract", "left")
        .join(bonuses, ["wallet", "group"], "left")
    )
    return scores.selectExpr(*_CELL_KEY, "score + coalesce(bonus, 0) AS score")


def join_group_candidates(
    wallet_groups: DataFrame,
    groups: DataFrame,
    order_by: Sequence[Column | str],
    excluded: DataFrame,
    k: int,
) -> DataFrame:
    """Join each ``wallet`` and ``group`` to enough of the group's contracts to cover the first ``k`` not ``excluded``.

    ``groups`` has one row per ``contract``. The limit is ``k`` plus the number of the group's contracts
    that are excluded for the wallet, so no later contract can be among those ``k``.
    """
    ranked = materialize(number_rows(groups, ["group", *order_by], "place"))
    bounds = materialize(
        ranked.groupBy("group").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
    )
    excluded_counts = (
        excluded.join(groups, "contract")
        .groupBy("wallet", "group")
        .agg(count("*").alias("n_known"))
    )
    cutoff = f"least(last, first + coalesce(n_known, 0) + {k - 1:d})"
    pages = (
        f"explode(sequence(first DIV {_PAGE_SIZE}, {cutoff} DIV {_PAGE_SIZE})) AS page"
    )
    wallet_pages = wallet_groups.join(
        excluded_counts, ["wallet", "group"], "left"
    ).join(bounds, "group")
    wallet_pages = wallet_pages.selectExpr(
        *wallet_groups.columns, f"{cutoff} AS last", pages
    )
    candidates = ranked.selectExpr("*", f"place DIV {_PAGE_SIZE} AS page")
    return (
        wallet_pages.join(candidates, ["group", "page"])
        .filter("place <= last")
        .drop("place", "page", "last")
    )


def join_ranked_candidates(depths: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each ``wallet`` to the contracts whose 0-based rank (``place``) is less than its ``depth``.

    Ranks are bucketed into bands that double in size, which turns the range join into an equi-join.
    """
    wallet_bands = depths.selectExpr(
        "*", "explode(sequence(1, length(bin(depth - 1)))) AS band"
    )
    wallet_bands, metrics = materialize_measured(
        wallet_bands,
        reach="coalesce(sum(shiftleft(1L, band)), 0)",
        deepest="max(depth)",
    )
    candidates = ranked.filter(col("place") < metrics["deepest"]).selectExpr(
        "*", "length(bin(place)) AS band"
    )
    return (
        tiled_join(wallet_bands, candidates, ["band"], metrics["reach"])
        .filter("place < depth")
        .drop("band", "depth")
    )
