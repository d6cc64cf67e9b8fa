"""Multi-source shortest hop distances in the wallet similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from walletkin.operators.similarity import symmetrise_pairs
from walletkin.operators.threshold_join import find_similar_id_pairs
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import materialize, release, get_row_count

_MAX_UNIONS = 32


def shortest_hop_distances(
    sources: DataFrame, vectors: EncodedVectors, threshold: float
) -> DataFrame:
    """Return ``hops`` and ``nearest`` for each wallet reachable from an ``address`` in ``sources``.

    Runs a multi-source breadth-first search over pairs with cosine similarity of at least ``threshold``.
    ``nearest`` is the closest source, with ties going to the smallest. Edges are undirected, so each
    frontier only needs to be checked against the previous two. Whenever a quarter of the remaining
    wallets have been visited, their incoming edges are pruned so later iterations scan less data.
    """
    edges = materialize(symmetrise_pairs(find_similar_id_pairs(vectors, threshold)))
    source_wallets = vectors.wallets().join(
        sources.select("address").distinct(), "address", "left_semi"
    )
    frontier = materialize(
        source_wallets.selectExpr("wallet", "0 AS hops", "wallet AS nearest")
    )
    visited = frontier
    previous_frontier = frontier.limit(0)
    hops = 0
    n_unvisited = n_at_last_compaction = vectors.n_wallets
    while get_row_count(frontier):
        hops += 1
        n_unvisited -= get_row_count(frontier)
        if 4 * n_unvisited < 3 * n_at_last_compaction:
            previous_edges = edges
            n_at_last_compaction = n_unvisited
            edges = materialize(
                edges.join(
                    visited.selectExpr("wallet AS wallet_2"), "wallet_2", "left_anti"
                )
            )
            release(previous_edges)
        next_frontier = (
            edges.join(frontier.withColumnRenamed("wallet", "wallet_1"), "wallet_1")
            .groupBy(col("wallet_2").alias("wallet"))
            .agg(lit(hops).alias("hops"), F.min("nearest").alias("nearest"))
            .join(frontier.union(previous_frontier), "wallet", "left_anti")
        )
        previous_frontier = frontier
        frontier = materialize(next_frontier)
        visited = (
            visited.union(frontier)
            if hops % _MAX_UNIONS
            else materialize(visited.union(frontier))
        )
    return vectors.with_addresses(visited, "wallet", "nearest")
