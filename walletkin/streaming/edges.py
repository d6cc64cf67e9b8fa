"""Streaming edge jobs: weight aggregation, new edge detection and weight threshold alerts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from walletkin.functions.aggregates import alias_columns, sum_by, total
from walletkin.operators.cleaning import drop_self_edges, exceeds_threshold
from walletkin.operators.edges import (
    EDGE_KEY,
    select_null_address_rows,
    roll_up,
    drop_null_addresses,
)
from walletkin.operators.joins import distinct_keys, prefilter_by_keys, filter_by_keys
from walletkin.operators.percentiles import validate_percentile, compute_percentile
from walletkin.operators.ranking import top_k_per_group
from walletkin.sinks.merged import MergedTable
from walletkin.sinks.versioned import VersionedTable
from walletkin.sources.dataset import SCHEMAS
from walletkin.streaming.job import FeedJob, StreamJob
from walletkin.workspace import (
    ADDRESS_CODEC,
    materialize,
    get_row_count,
    select_materialized_columns,
)


class EdgeRollup(FeedJob):
    """Incrementally updates each edge's ``interactions_num``, ``first_seen`` and ``last_seen``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.edges = MergedTable(spark, f"{root}/edges", self._combine)
        self.quarantine = VersionedTable(spark, f"{root}/without_address")

    @staticmethod
    def _combine(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*EDGE_KEY).agg(
            total("interactions_num").alias("interactions_num"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def apply_new(self, transactions: DataFrame, token: str) -> None:
        self.quarantine.append(select_null_address_rows(transactions), token)
        block_time = col("block_time")
        initial_stats = {
            "interactions_num": lit(1),
            "first_seen": block_time,
            "last_seen": block_time,
        }
        self.edges.merge(
            self._combine(drop_null_addresses(transactions).withColumns(initial_stats)),
            token,
        )

    def read(self) -> DataFrame:
        return self.edges.read()


class NewEdges(StreamJob):
    """Records the first transaction of each address pair that is not in ``history``.

    Keeping the earliest record per pair also removes duplicates, so this job needs no deduplication ledger.
    """

    schema = SCHEMAS["tx_feed"]

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        super().__init__(spark, root)
        self._history = history
        self._known = VersionedTable(spark, f"{root}/known_pairs")
        self.first_uses = MergedTable(spark, f"{root}/first_uses", self._earliest)

    def prepare(self) -> None:
        if not self._known.exists():
            pairs = (
                self._history.select(*EDGE_KEY).dropna(subset="from_address").distinct()
            )
            self._known.replace(pairs.orderBy(*EDGE_KEY))

    @staticmethod
    def _earliest(edges: DataFrame) -> DataFrame:
        value_columns = [name for name in edges.columns if name not in EDGE_KEY]
        return (
            edges.groupBy(*EDGE_KEY)
            .agg(F.min(struct(*value_columns)).alias("first"))
            .select(*EDGE_KEY, "first.*")
        )

    def apply(self, batch: DataFrame, token: str) -> None:
        edges = drop_self_edges(batch).select(
            *EDGE_KEY, col("block_time").alias("first_seen"), "tx_hash"
        )
        edges = materialize(self._earliest(edges))
        known_edges = materialize(
            filter_by_keys(self._known.read(), distinct_keys(edges, "from_address"))
        )
        known_wallets = distinct_keys(known_edges, "from_address").withColumn(
            "new_wallet", lit(False)
        )
        new_edges = edges.join(known_edges, EDGE_KEY, "left_anti").join(
            known_wallets, "from_address", "left"
        )
        self.first_uses.merge(new_edges.fillna(True, "new_wallet"), token)

    def read(self) -> DataFrame:
        return self.first_uses.read()


class HeavyEdgeAlerts(FeedJob):
    """Flags address pairs whose total weight (history plus feed) exceeds the historical weight percentile.

    The job covers the feed since a given batch run. Use a new ``root`` once the next run has merged
    that feed into the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        weight_percentile: float,
    ):
        super().__init__(spark, root)
        validate_percentile(weight_percentile)
        self._history = history
        self._percentile = weight_percentile
        self._weights = MergedTable(
            spark, f"{root}/weights", sum_by(EDGE_KEY), sort_by="from_address"
        )
        self.alerts = MergedTable(
            spark, f"{root}/alerts", self._combine, sort_by="from_address"
        )

    def prepare(self) -> None:
        weights_table = self._weights.files
        if not weights_table.exists():
            weight_exprs = (
                "interactions_num AS history_weight",
                "interactions_num AS final_weight",
            )
            self._weights.replace(
                roll_up(self._history).selectExpr(*EDGE_KEY, *weight_exprs)
            )
        # Store the threshold in a separate commit so that the history is written only once.
        if "threshold" not in weights_table.notes():
            history = weights_table.read()
            percentile = self._percentile
            threshold = (
                None
                if percentile is None
                else compute_percentile(history, "history_weight", percentile)
            )
            weights_table.append(history.limit(0), threshold=threshold)

    @staticmethod
    def _combine(alerts: DataFrame) -> DataFrame:
        """Keep the maximum weight and earliest alert time for each edge.

        New transactions can only increase a weight, and late-arriving ones can only move its alert earlier.
        """
        return alerts.groupBy(*EDGE_KEY, "history_weight").agg(
            F.max("final_weight").alias("final_weight"),
            F.min("alert_time").alias("alert_time"),
        )

    def apply_new(self, transactions: DataFrame, token: str) -> None:
        """Update the running weight totals and upsert alerts for edges above the threshold.

        Past calls are read only for edges whose alert is new or may move earlier.
        """
        threshold = self._weights.files.notes()["threshold"]
        batch = roll_up(
            transactions.withColumn("tx_count", lit(1)), first_call=F.min("block_time")
        )
        batch = materialize(
            batch.withColumnRenamed("interactions_num", "n_calls"), ADDRESS_CODEC
        )
        weight_type = self._weights.files.read().schema["final_weight"].dataType
        deltas = {
            "history_weight": lit(0).cast(weight_type),
            "final_weight": col("n_calls").cast(weight_type),
        }
        self._weights.merge(batch.select(*EDGE_KEY, *alias_columns(deltas)), token)

        batch_keys = select_materialized_columns(batch, *EDGE_KEY)
        heavy_edges = self._weights.lookup(batch_keys).filter(
            exceeds_threshold("final_weight", threshold)
        )
        alerts = heavy_edges.withColumn("alert_time", lit(None).cast("timestamp_ntz"))
        if self.alerts.files.exists():
            alerts = self._combine(alerts.unionByName(self.alerts.lookup(batch_keys)))
        alerts = materialize(alerts)
        candidate_edges = prefilter_by_keys(
            batch, select_materialized_columns(alerts, *EDGE_KEY)
        )
        alerts_to_update = alerts.join(candidate_edges, EDGE_KEY).filter(
            "alert_time IS NULL OR first_call < alert_time"
        )
        if get_row_count(edges := distinct_keys(alerts_to_update, *EDGE_KEY)):
            alerts = self._combine(
                alerts.unionByName(
                    self._crossings(edges, alerts.drop("alert_time"), threshold)
                )
            )
        self.alerts.merge(alerts, token)

    def _crossings(
        self, edges: DataFrame, weights: DataFrame, threshold: float
    ) -> DataFrame:
        """Return each edge's weights and the time of the first call at which it exceeded the threshold."""
        calls = filter_by_keys(
            self.ledger.read().select(*EDGE_KEY, "block_time"), edges
        )
        calls_needed = greatest(
            math.floor(threshold) + 1 - col("history_weight"), lit(1)
        )
        earliest_calls = top_k_per_group(
            calls.join(weights, EDGE_KEY), EDGE_KEY, ["block_time"], calls_needed
        )
        triggering_calls = earliest_calls.filter(col("rank_no") == calls_needed)
        return triggering_calls.select(
            *weights.columns, col("block_time").alias("alert_time")
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
