"""Community detection on the wallet similarity graph."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from walletkin.graph.components import assign_group_ids
from walletkin.graph.pulls import CommunityAffinities
from walletkin.operators.joins import prepare_lookup_table, fits_one_task
from walletkin.operators.similarity import symmetrise_pairs, cosine_pairs
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import (
    materialize,
    materialize_measured,
    release,
    get_row_count,
)

logger = logging.getLogger(__name__)


def detect_communities(vectors: EncodedVectors, min_gain: float = 0.001) -> DataFrame:
    """Return the ``community_id`` and ``community_size`` of each wallet that has a neighbour.

    Wallets start in the community of their most popular contract. In each iteration, every wallet moves
    to the neighbouring community with the highest weighted modularity gain, as in the first phase of the
    Louvain method (Blondel et al., 2008), until an iteration gains less than ``min_gain``. Labels propagate
    only along edges, so no community spans multiple connected components.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive, or the passes might never end")
    initial_labels = vectors.rows.groupBy("wallet").agg(
        F.max(struct("popularity", "contract"))["contract"].alias("label")
    )
    is_small_graph = fits_one_task(
        vectors.join_bound(vectors.n_rows, vectors.max_popularity)
    )
    state = (
        _BruteForceAffinities(vectors, initial_labels)
        if is_small_graph
        else CommunityAffinities(vectors, materialize(initial_labels))
    )
    best_members = state.members
    best_modularity = float("-inf")
    while get_row_count(state.members):
        updated_members, pre_move_metrics = materialize_measured(
            _move(*state.graph(), state.total_weight), modularity=F.sum("old_share")
        )
        gain = pre_move_metrics["modularity"] - best_modularity
        if gain > 0:
            if best_members is not state.members:
                release(best_members)
            best_members = state.members
            best_modularity = pre_move_metrics["modularity"]
        if gain < min_gain:
            break
        state.follow(updated_members)
    logger.info("the communities have a modularity of %.3f", best_modularity)
    return vectors.with_addresses(
        assign_group_ids(best_members, "community"), "wallet", "community_id"
    )


class _BruteForceAffinities:
    """``CommunityAffinities`` for small graphs, where scoring all edges in each iteration is faster than pruning."""

    def __init__(self, vectors: EncodedVectors, labels: DataFrame):
        self._links, metrics = materialize_measured(
            symmetrise_pairs(cosine_pairs(vectors)), weight=F.sum("similarity")
        )
        strengths = self._links.groupBy(col("wallet_1").alias("wallet")).agg(
            F.sum("similarity").alias("strength")
        )
        self.members = materialize(strengths.join(labels, "wallet"))
        self.total_weight = metrics["weight"]

    def graph(self) -> tuple[DataFrame, DataFrame]:
        return self._links, self.members

    def follow(self, updated_members: DataFrame) -> None:
        self.members = updated_members


def _move(links: DataFrame, members: DataFrame, total_weight: float) -> DataFrame:
    """Return each wallet's best ``label`` and its modularity contribution before the move (``old_share``).

    ``links`` connect ``wallet_1`` either to a ``wallet_2`` or directly to a community ``label``.
    """
    volumes = prepare_lookup_table(
        members.groupBy("label").agg(F.sum("strength").alias("volume")),
        get_row_count(members),
    )
    if "label" not in links.columns:
        links = links.join(
            members.selectExpr("wallet AS wallet_2", "label"), "wallet_2"
        )
    community_links = links.selectExpr("wallet_1 AS wallet", "label", "similarity")
    community_links = community_links.union(members.selectExpr("wallet", "label", "0D"))
    candidates = (
        community_links.groupBy("wallet", "label")
        .agg(F.sum("similarity").alias("pull"))
        .join(volumes, "label")
        .join(members.withColumnRenamed("label", "old_label"), "wallet")
        .selectExpr(
            "*",
            "label = old_label AS stays",
            f"pull - strength * volume / {total_weight}D AS excess",
        )
        # The current community's volume includes the wallet's own strength, so exclude it from the penalty term.
        .selectExpr(
            "*", f"excess + if(stays, strength * strength / {total_weight}D, 0) AS gain"
        )
    )
    return candidates.groupBy("wallet").agg(
        expr("max(strength) AS strength"),
        expr("max_by(label, (floor(gain * 1e9), stays, label)) AS label"),
        expr(f"sum(if(stays, excess / {total_weight}D, 0)) AS old_share"),
    )
