"""Extract the dense core of the bipartite wallet-contract graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletkin.operators.vectors import build_encoded_vectors
from walletkin.workspace import materialize, release, get_row_count

_NODE_TYPE_BY_COLUMN = {"from_address": "wallet", "to_address": "contract"}


def bipartite_core(edges: DataFrame, min_contracts: int, min_wallets: int) -> DataFrame:
    """Return the largest subset of edges in which every wallet and contract meets its minimum degree.

    Removing a node lowers its neighbours' degrees, so pruning repeats until convergence. The ``spare``
    column tracks each node's degree above the minimum, and each iteration subtracts only the edges of
    newly removed nodes. The edges are rematerialized whenever the node count halves.
    """
    vectors = build_encoded_vectors(edges.withColumnsRenamed(_NODE_TYPE_BY_COLUMN))
    slack_expr = f"size - if(is_wallet, {min_contracts:d}, {min_wallets:d}) AS spare"
    incidence = vectors.rows
    nodes = materialize(vectors.nodes.selectExpr("node", slack_expr))
    n_at_last_compaction = get_row_count(nodes)
    while get_row_count(
        removed_nodes := materialize(nodes.filter("spare < 0").select("node"))
    ):
        adjacency = incidence.selectExpr(
            "stack(2, wallet, contract, contract, wallet) AS (node, other)"
        )
        decrements = (
            adjacency.join(removed_nodes, "node", "left_semi")
            .groupBy(col("other").alias("node"))
            .count()
        )
        remaining = nodes.filter("spare >= 0").join(decrements, "node", "left")
        previous_nodes = nodes
        nodes = materialize(
            remaining.selectExpr("node", "spare - coalesce(count, 0) AS spare")
        )
        release(previous_nodes, removed_nodes)
        if 2 * get_row_count(nodes) < n_at_last_compaction:
            incidence = materialize(_induced_subgraph(incidence, nodes))
            n_at_last_compaction = get_row_count(nodes)
    core = vectors.with_addresses(
        _induced_subgraph(incidence, nodes), *_NODE_TYPE_BY_COLUMN.values()
    )
    return core.select(
        *[_NODE_TYPE_BY_COLUMN.get(name, name) for name in edges.columns]
    ).toDF(*edges.columns)


def _induced_subgraph(incidence: DataFrame, nodes: DataFrame) -> DataFrame:
    for node_type in _NODE_TYPE_BY_COLUMN.values():
        incidence = incidence.join(
            nodes.select(col("node").alias(node_type)), node_type, "left_semi"
        )
    return incidence
