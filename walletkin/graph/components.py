"""Cluster wallets by the connected components of the similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from walletkin.operators.groups import with_group_aggregates
from walletkin.operators.identical import deduplicate_vectors
from walletkin.operators.joins import with_side_suffix
from walletkin.operators.similarity import PAIR_KEY, symmetrise_pairs
from walletkin.operators.threshold_join import find_similar_id_pairs
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import materialize, release, get_row_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``wallet`` in the undirected ``edges`` with its component ``label``.

    Each iteration maps every wallet to the lowest-hash node among itself and its neighbours, then
    contracts the graph onto those representatives. The graph shrinks by a constant factor each time,
    so even a long chain needs only a logarithmic number of iterations (Bögeholz et al., ICDE 2020).
    """
    edges = materialize(edges.select(*PAIR_KEY))
    labels = edges.toDF("wallet", "label").limit(0)
    contractions: list[DataFrame] = []
    while get_row_count(edges):
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        endpoints = edges.join(with_side_suffix(representatives, 1), "wallet_1").join(
            with_side_suffix(representatives, 2), "wallet_2"
        )
        contracted_edges = endpoints.filter("leader_1 <> leader_2").selectExpr(
            "least(leader_1, leader_2) AS wallet_1",
            "greatest(leader_1, leader_2) AS wallet_2",
        )
        previous_edges = edges
        edges = materialize(contracted_edges.distinct())
        release(previous_edges)
    for representatives in reversed(contractions):
        propagated = representatives.join(
            labels.withColumnRenamed("wallet", "leader"), "leader", "left"
        )
        labels = propagated.select("wallet", coalesce("label", "leader").alias("label"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    lower_hash_expr = f"if(xxhash64({seed}, wallet_1) < xxhash64({seed}, wallet_2), wallet_1, wallet_2) AS better"
    candidates = symmetrise_pairs(edges).selectExpr(
        "wallet_1 AS wallet", lower_hash_expr
    )
    return candidates.groupBy("wallet").agg(
        expr(f"min_by(better, xxhash64({seed}, better)) AS leader")
    )


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with ``<prefix>_id`` (the smallest wallet in the group) and ``<prefix>_size``."""
    labels = materialize(labels.select("wallet", "label"))
    aggregates = {f"{prefix}_id": F.min("wallet"), f"{prefix}_size": count("*")}
    return with_group_aggregates(
        labels, ["label"], get_row_count(labels), **aggregates
    ).select("wallet", *aggregates)


def similarity_clusters(vectors: EncodedVectors, threshold: float) -> DataFrame:
    """Return each wallet's ``cluster_id`` and ``cluster_size``. Isolated wallets form singleton clusters."""
    unique_vectors, duplicates = deduplicate_vectors(vectors)
    components = connected_components(
        find_similar_id_pairs(unique_vectors, threshold).union(duplicates)
    )
    labels = (
        vectors.wallets()
        .join(components, "wallet", "left")
        .withColumn("label", coalesce("label", "wallet"))
    )
    return vectors.with_addresses(
        assign_group_ids(labels, "cluster"), "wallet", "cluster_id"
    )
