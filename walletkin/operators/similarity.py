"""Exact similarity of all wallet pairs that share a contract."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    sort_array,
    sqrt,
    try_divide,
)

from walletkin.functions.addresses import AddressPacking
from walletkin.functions.aggregates import alias_columns
from walletkin.functions.scores import cosine_similarity, meets_cosine_threshold
from walletkin.operators.cleaning import CleaningRules, ProfiledEdges, screen
from walletkin.operators.edges import EDGE_KEY, roll_up
from walletkin.operators.groups import with_group_aggregates
from walletkin.operators.joins import fits_one_task, self_join, tiled_join
from walletkin.operators.overlap_counts import (
    count_overlaps_from_arrays,
    pair_columns,
    with_contract_ids,
)
from walletkin.operators.vectors import Vectors, build_vectors, to_incidence
from walletkin.period import Period
from walletkin.workspace import materialize, get_row_count

PAIR_KEY = ["wallet_1", "wallet_2"]


def wallet_similarity(
    interactions: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Clean the interactions and score wallet pairs, returning ``wallet_1``, ``wallet_2``, ``similarity``.

    The input rows (``from_address``, ``to_address``, ``interactions_num``) are not aggregated first. A
    duplicate address pair counts each time towards the thresholds, but once in a wallet's vector.
    """
    packing = AddressPacking.of(interactions, *EDGE_KEY)
    profiled = screen(
        packing.pack(interactions, *EDGE_KEY),
        rules.packed(interactions.sparkSession, packing),
    )
    cells = materialize(to_incidence(profiled.kept()).distinct())
    return packing.unpack(similarity_matrix(profiled.vectors_of(cells)), *PAIR_KEY)


def compute_overlaps(
    vectors: Vectors,
    *,
    diagonal: bool = False,
    at_least: float | None = None,
    carried: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return each pair ``wallet_1 < wallet_2`` that shares a contract, with ``n_common`` and both degrees.

    ``diagonal`` includes self-pairs, ``at_least`` sets the minimum cosine similarity, ``carried`` names
    columns with one non-null value per wallet to pass through for both wallets, and ``extra_aggs``
    adds aggregates over a pair's shared contracts.
    """
    pair_filter = "wallet_1 <= wallet_2" if diagonal else "wallet_1 < wallet_2"
    is_small_join = fits_one_task(
        vectors.join_bound(vectors.n_rows, vectors.max_popularity or vectors.n_rows)
    )
    if at_least is None and not extra_aggs and not is_small_join:
        cells = with_contract_ids(
            vectors.rows if vectors.cells is None else vectors.cells
        )
        if cells is not None:
            return count_overlaps_from_arrays(vectors, cells, pair_filter, carried)
    cooccurrences = vectors.meetings().filter(pair_filter)
    if at_least is not None:
        # Wallets of very different degree cannot reach the threshold, so prune those pairs before the shuffle.
        cooccurrences = cooccurrences.filter(
            meets_cosine_threshold(at_least, "least(degree_1, degree_2)")
        )
    pairs = cooccurrences.groupBy(*pair_columns(vectors, carried)).agg(
        count("*").alias("n_common"), *alias_columns(extra_aggs)
    )
    return pairs if at_least is None else pairs.filter(meets_cosine_threshold(at_least))


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Add the reverse of each pair of distinct wallets, swapping the ``_1`` and ``_2`` columns.

    Scores are symmetric, so only one direction is shuffled and the other is generated here.
    """

    def build_swap_expr(name: str) -> str:
        other_suffix = {"_1": "_2", "_2": "_1"}.get(name[-2:])
        return (
            f"if(_mirrored, {name[:-2]}{other_suffix}, {name}) AS {name}"
            if other_suffix
            else name
        )

    directions = "explode(if(wallet_1 = wallet_2, array(false), array(false, true))) AS _mirrored"
    return pairs.selectExpr("*", directions).selectExpr(
        *map(build_swap_expr, pairs.columns)
    )


def cosine_pairs(
    vectors: Vectors, *, diagonal: bool = False, at_least: float | None = None
) -> DataFrame:
    """Return the pairs from ``compute_overlaps`` with only their keys and cosine ``similarity``."""
    pairs = compute_overlaps(vectors, diagonal=diagonal, at_least=at_least)
    return pairs.select(
        *vectors.scope, *PAIR_KEY, cosine_similarity().alias("similarity")
    )


def similarity_matrix(vectors: Vectors) -> DataFrame:
    """Compute the cosine similarity of every ordered pair that shares a contract, including self-pairs."""
    return symmetrise_pairs(cosine_pairs(vectors, diagonal=True))


def pairs_with_shared_contracts(vectors: Vectors, at_least: float) -> DataFrame:
    """Return the pairs with a cosine similarity of ``at_least`` or more, and their sorted ``shared_contracts``.

    Pairs are filtered on counts first, so contract lists are collected only for pairs in the result.
    """
    vectors = vectors.stored()
    pairs = materialize(cosine_pairs(vectors, at_least=at_least))
    left, right = (
        vectors.rows.select(col("wallet").alias(side), "contract") for side in PAIR_KEY
    )
    candidates = tiled_join(
        pairs,
        left,
        ["wallet_1"],
        vectors.join_bound(get_row_count(pairs), vectors.max_degree),
    )
    shared = candidates.join(right, ["wallet_2", "contract"], "left_semi")
    return shared.groupBy(*pairs.columns).agg(
        sort_array(collect_list("contract")).alias("shared_contracts")
    )


def jaccard_pairs(vectors: Vectors) -> DataFrame:
    """Compute each pair's overlap as a fraction of the union (``jaccard``) and the smaller set (``containment``)."""
    n_common = col("n_common")
    return compute_overlaps(vectors).select(
        *PAIR_KEY,
        n_common,
        (n_common / (col("degree_1") + col("degree_2") - n_common)).alias("jaccard"),
        (n_common / least("degree_1", "degree_2")).alias("containment"),
    )


def weighted_pairs(profiled: ProfiledEdges) -> DataFrame:
    """Compute the cosine similarity of TF-IDF vectors, which upweight frequent use and rare contracts.

    A cleaned edge with a positive weight has the value ``weight * ln(1 + wallets / contract's wallets)``.
    """
    positive_cells = to_incidence(
        profiled.kept().filter("interactions_num > 0"), ["interactions_num"]
    )
    cells = materialize(
        with_group_aggregates(
            positive_cells,
            ["contract"],
            profiled.popularity_threshold,
            users=count("*"),
        )
    )
    n_wallets = cells.select("wallet").distinct().count()
    tfidf = cells.selectExpr(
        "wallet", "contract", f"interactions_num * log1p({n_wallets} / users) AS value"
    )
    with_squared_norms = with_group_aggregates(
        tfidf, ["wallet"], get_row_count(cells), squares=expr("sum(value * value)")
    )
    normalised = with_squared_norms.selectExpr(
        "wallet", "contract", "value / sqrt(squares) AS value"
    )
    cooccurrences = self_join(
        normalised, ["contract"], get_row_count(cells), profiled.popularity_threshold
    )
    return (
        cooccurrences.filter("wallet_1 < wallet_2")
        .groupBy(*PAIR_KEY)
        .agg(expr("sum(value_1 * value_2) AS similarity"))
    )


def contract_pairs(profiled: ProfiledEdges) -> DataFrame:
    """Compute the cosine similarity of contract pairs from the wallets they share."""
    transposed = profiled.kept().selectExpr(
        "to_address AS wallet", "from_address AS contract"
    )
    pairs = compute_overlaps(build_vectors(transposed, get_row_count(profiled.edges)))
    pairs = pairs.select(*PAIR_KEY, "n_common", cosine_similarity().alias("similarity"))
    return pairs.withColumnsRenamed(
        {"wallet_1": "contract_1", "wallet_2": "contract_2"}
    )


def self_similarity(
    transactions: DataFrame, rules: CleaningRules, earlier: Period, later: Period
) -> DataFrame:
    """Compute each wallet's cosine similarity to itself across two periods; null if inactive in one of them.

    Cleaning uses all dates. Period membership is tracked as two flags per edge to avoid a join.
    """
    day = col("date_")
    edges = roll_up(
        transactions,
        earlier=bool_or(earlier.holds(day)),
        later=bool_or(later.holds(day)),
    )
    active_edges = screen(edges, rules).kept().filter(col("earlier") | col("later"))
    contract_counts = active_edges.groupBy(col("from_address").alias("wallet")).agg(
        count_if("earlier").alias("n_earlier"),
        count_if("later").alias("n_later"),
        count_if(col("earlier") & col("later")).alias("n_common"),
    )
    return contract_counts.withColumn(
        "similarity", try_divide("n_common", sqrt("n_earlier") * sqrt("n_later"))
    )
