"""Wallet-to-community affinities, updated incrementally as wallets change community.

An affinity (the ``pull`` column) is the sum of a wallet's similarities to the other members of a community.
It changes only when a neighbour moves, and a wallet stays unless another affinity approaches that of its
own community. Each iteration therefore evaluates only the few wallets that could move, and
wallet-to-wallet edges are never materialized or shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from walletkin.functions.aggregates import sum_by
from walletkin.operators.joins import distinct_keys, prefilter_by_keys, tiled_join
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import (
    ADDRESS_CODEC,
    materialize,
    materialize_measured,
    release,
    get_row_count,
    select_materialized_columns,
)

# Recompute all affinities when the fraction of wallets moved at once or the number of deltas exceeds its limit.
MAX_MOVED_SHARE = 1 / 8
MAX_CORRECTIONS = 16


class CommunityAffinities:
    """Track community affinities for all non-isolated wallets, starting from the assignments in ``labels``.

    ``members`` has columns ``wallet``, ``label``, ``strength`` (weighted degree) and ``inside``
    (affinity to the wallet's own community).
    """

    def __init__(self, vectors: EncodedVectors, labels: DataFrame):
        self._vectors = vectors
        self._cells = vectors.rows.select("wallet", "contract", "degree")
        self._parts: list[DataFrame] = []
        self._sum_afresh(labels)
        totals = _with_affinity(self._parts[0]).groupBy("wallet")
        totals = totals.agg(
            expr("sum(pull) AS strength"), expr("sum(if(is_own, pull, 0)) AS inside")
        )
        self.members, stats = materialize_measured(
            labels.join(totals, "wallet"), weight=F.sum("strength")
        )
        self.total_weight = stats["weight"]

    def graph(self) -> tuple[DataFrame, DataFrame]:
        """Return the edges and members of a reduced graph with the same modularity and best moves.

        Within each community, wallets guaranteed to stay are merged into one node whose ID is the label.
        """
        totals = sum_by(["label"])(self.members.select("label", "strength", "inside"))
        totals, volumes = materialize_measured(totals, largest=F.max("strength"))
        # Lower bound on the gain from staying. The gain from moving is less than the affinity to the target.
        min_stay_gain = expr(
            f"inside - strength * {volumes['largest'] / self.total_weight}D - 1e-9"
        )
        movable = materialize(
            self.members.filter(expr("strength - inside") >= min_stay_gain)
        )

        affinities = reduce(
            DataFrame.union, (part.drop("is_own") for part in self._parts)
        )
        thresholds = movable.select(
            "wallet", col("label").alias("own"), min_stay_gain.alias("bar")
        )
        candidates = (
            prefilter_by_keys(
                affinities, select_materialized_columns(movable, "wallet")
            )
            .join(thresholds, "wallet")
            .filter("label <> own")
        )
        candidates = sum_by(["wallet", "label", "bar"])(
            _with_affinity(candidates).drop("own")
        )
        # Deltas can leave floating-point residue after the last edge is gone, so check the overlap count too.
        self._rivals = materialize(
            candidates.filter("n_shared > 0 AND pull >= bar").select(
                "wallet", "label", "pull"
            )
        )
        self._doubtful, self._totals = movable, totals

        stable_terms = totals.union(movable.selectExpr("label", "-strength", "-inside"))
        members = movable.unionByName(
            sum_by(["label"])(stable_terms).withColumn("wallet", col("label"))
        )
        self._weighed = materialize(members)
        edges = self._rivals.union(self._weighed.select("wallet", "label", "inside"))
        return edges.toDF("wallet_1", "label", "similarity"), self._weighed

    def follow(self, assignments: DataFrame) -> None:
        """Apply the new labels for the members of the latest ``graph`` and release ``assignments``."""
        accepted = self._rivals.join(assignments, ["wallet", "label"], "left_semi")
        moves = materialize(
            accepted.join(
                self._doubtful.selectExpr("wallet", "strength", "label AS old"),
                "wallet",
            )
        )
        release(assignments, self._rivals, self._doubtful, self._totals, self._weighed)
        entries = self.members.selectExpr(
            "wallet", "label", "strength", "inside", "1 AS belongs"
        ).union(
            moves.selectExpr(
                "wallet", "stack(2, old, 0D, 0D, -1, label, strength, pull, 1)"
            )
        )
        if (
            get_row_count(moves) > MAX_MOVED_SHARE * get_row_count(self.members)
            or len(self._parts) > MAX_CORRECTIONS
        ):
            labels = self.members.join(
                moves.selectExpr("wallet", "label AS new"), "wallet", "left"
            )
            self._sum_afresh(
                labels.selectExpr("wallet", "coalesce(new, label) AS label")
            )
            entries = entries.withColumn("inside", lit(0.0))
            deltas = self._parts[0].filter("is_own")
        else:
            deltas = self._corrections(moves)
            self._parts.append(deltas)
        entries = entries.union(
            _with_affinity(deltas).selectExpr("wallet", "label", "0D", "pull", "0")
        )
        members = sum_by(["wallet", "label"])(entries).filter("belongs > 0")
        self.members = materialize(members.drop("belongs"), ADDRESS_CODEC)

    def _sum_afresh(self, labels: DataFrame) -> None:
        release(*self._parts)
        pairs = (
            self._vectors.with_rows(self._cells.join(labels, "wallet"))
            .meetings()
            .filter("wallet_1 <> wallet_2")
        )
        pairs = pairs.withColumnsRenamed(
            {"wallet_1": "wallet", "degree_1": "degree", "label_2": "label"}
        )
        affinities = pairs.groupBy("wallet", "degree", "label").agg(
            expr("sum(1 / sqrt(degree_2)) AS mass"),
            expr("count(*) AS n_shared"),
            expr("bool_or(label_1 = label) AS is_own"),
        )
        self._parts = [materialize(affinities, ADDRESS_CODEC)]

    def _corrections(self, moves: DataFrame) -> DataFrame:
        """Compute affinity deltas to the old and new communities for the neighbours of moved wallets."""
        moved_rows = prefilter_by_keys(
            self._cells, select_materialized_columns(moves, "wallet")
        ).join(moves, "wallet")
        moved_rows = materialize(
            moved_rows.selectExpr(
                "contract", "wallet AS mover", "degree AS mover_degree", "old", "label"
            )
        )
        contracts = distinct_keys(moved_rows, "contract")
        bound = self._vectors.join_bound(
            get_row_count(moved_rows), self._vectors.max_popularity
        )
        pairs = tiled_join(
            prefilter_by_keys(self._cells, contracts), moved_rows, ["contract"], bound
        ).filter("wallet <> mover")
        mass_expr = "1 / sqrt(mover_degree)"
        delta_expr = f"stack(2, old, -{mass_expr}, -1L, label, {mass_expr}, 1L) AS (label, mass, n_shared)"
        deltas = sum_by(["wallet", "degree", "label"])(
            pairs.selectExpr("wallet", "degree", delta_expr)
        )
        deltas = materialize(deltas, ADDRESS_CODEC)
        release(moved_rows, contracts)
        return deltas


def _with_affinity(df: DataFrame) -> DataFrame:
    """Divide ``mass`` by the wallet's norm to get the affinity column ``pull``.

    Normalization is deferred because ``mass`` values repeat and compress better.
    """
    return df.withColumn("pull", expr("mass / sqrt(degree)")).drop("mass", "degree")
