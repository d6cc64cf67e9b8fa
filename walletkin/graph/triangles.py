"""Triangle counts and local clustering coefficients for the wallet similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from walletkin.operators.identical import deduplicate_vectors
from walletkin.operators.joins import with_side_suffix, self_join
from walletkin.operators.similarity import PAIR_KEY, symmetrise_pairs
from walletkin.operators.threshold_join import find_similar_id_pairs
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import materialize, materialize_measured, get_row_count


def count_triangles(vectors: EncodedVectors, threshold: float) -> DataFrame:
    """Return ``n_links``, ``n_triangles`` and the local ``clustering`` coefficient per non-isolated wallet.

    Wallets with identical contract sets are deduplicated into one node, and edges and triangles involving
    duplicates are derived from the group size. Many identical scripted wallets thus cost no more than one.
    """
    unique_vectors, duplicates = deduplicate_vectors(vectors)
    members = (
        vectors.wallets()
        .join(duplicates, "wallet", "left")
        .selectExpr("address", "nvl(leader, wallet) AS wallet")
    )
    sizes = materialize(members.groupBy("wallet").agg(count("*").alias("size")))
    edges = (
        find_similar_id_pairs(unique_vectors, threshold)
        .join(with_side_suffix(sizes, 1), "wallet_1")
        .join(with_side_suffix(sizes, 2), "wallet_2")
    )
    edges = materialize(edges)
    neighbourhoods = symmetrise_pairs(edges).groupBy(col("wallet_1").alias("wallet"))
    neighbourhoods, stats = materialize_measured(
        neighbourhoods.agg(
            expr("count(*) AS n_nodes"),
            expr("sum(size_2) AS n_others"),
            expr("sum(size_2 * (size_2 - 1) div 2) AS other_twin_pairs"),
        ),
        most="max(n_nodes)",
    )
    spanning_counts = _count_spanning_triangles(
        edges, neighbourhoods.select("wallet", "n_nodes"), stats["most"]
    )
    nodes = (
        sizes.join(neighbourhoods, "wallet", "left")
        .join(spanning_counts, "wallet", "left")
        .fillna(0)
    )
    counts = nodes.selectExpr(
        "wallet",
        "size - 1 + n_others AS n_links",
        "(size - 1) * (size - 2) div 2 + (size - 1) * n_others + other_twin_pairs + n_spanning AS n_triangles",
    )
    clustering_expr = "coalesce(try_divide(n_triangles, n_links / 2 * (n_links - 1)), 0) AS clustering"
    connected_wallets = members.join(
        materialize(counts.filter("n_links > 0")), "wallet"
    )
    return connected_wallets.selectExpr(
        "address AS wallet", "n_links", "n_triangles", clustering_expr
    )


def _count_spanning_triangles(
    edges: DataFrame, degrees: DataFrame, max_degree: int | None
) -> DataFrame:
    """Count the triangles (``n_spanning``) that one ``wallet`` of each node forms with two other nodes.

    Edges are oriented towards the higher-degree endpoint, and only edges with the same source are
    joined. This finds each triangle once and keeps the work for high-degree nodes minimal
    (Suri and Vassilvitskii, WWW 2011).
    """
    with_degrees = edges.join(with_side_suffix(degrees, 1), "wallet_1").join(
        with_side_suffix(degrees, 2), "wallet_2"
    )
    oriented = symmetrise_pairs(with_degrees).filter(
        "n_nodes_1 < n_nodes_2 OR (n_nodes_1 = n_nodes_2 AND wallet_1 < wallet_2)"
    )
    oriented = oriented.selectExpr(
        "wallet_1 AS corner",
        "size_1 AS corner_size",
        "wallet_2 AS wallet",
        "size_2 AS size",
    )
    wedges = self_join(
        oriented, ["corner", "corner_size"], get_row_count(edges), max_degree
    ).filter("wallet_1 < wallet_2")
    vertex_counts = wedges.join(
        edges.select(*PAIR_KEY), PAIR_KEY, "left_semi"
    ).selectExpr(
        "stack(3, corner, size_1 * size_2, wallet_1, corner_size * size_2, wallet_2, corner_size * size_1)"
    )
    return (
        vertex_counts.toDF("wallet", "n_pairs")
        .groupBy("wallet")
        .agg(F.sum("n_pairs").alias("n_spanning"))
    )
