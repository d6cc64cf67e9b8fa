"""Persisted edge tables that are updated incrementally, without re-aggregating the full history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from walletkin.functions.aggregates import total
from walletkin.functions.times import start_of_day
from walletkin.operators.edges import EDGE_KEY, filter_by_period, roll_up
from walletkin.period import Period, distinct_days
from walletkin.sinks.merged import MergedTable
from walletkin.workspace import materialize


def loaded_before(day: date) -> Column:
    return col("loaded_at") < start_of_day(day)


class EdgeStore:
    """Cumulative edges across all nightly loads, with their first and last load timestamps."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, self._combine)

    @staticmethod
    def _combine(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*EDGE_KEY).agg(
            total("interactions_num").alias("interactions_num"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )

    @staticmethod
    def _edges(transactions: DataFrame) -> DataFrame:
        return roll_up(
            transactions,
            first_loaded=F.min("loaded_at"),
            last_loaded=F.max("loaded_at"),
        )

    def build(self, transactions: DataFrame, until: date) -> None:
        """Initialize the table from the transactions loaded before ``until``."""
        if self.table.files.exists():
            raise FileExistsError(f"{self.table.files.root} already holds edges")
        self.table.replace(
            self._edges(transactions.filter(loaded_before(until))),
            built_until=until.isoformat(),
        )

    def merge_load(self, transactions: DataFrame, day: date) -> None:
        """Merge the rows loaded on ``day``, unless that load is already in the table."""
        if day < self._built_until() or self.table.files.has(f"load-{day}"):
            return
        daily_load = transactions.filter(
            ~loaded_before(day) & loaded_before(day + timedelta(days=1))
        )
        # A load that has not arrived yet must not be recorded as merged.
        if not daily_load.isEmpty():
            self.table.merge(self._edges(daily_load), token=f"load-{day}")

    def catch_up(self, transactions: DataFrame) -> list[date]:
        """Merge all pending loads from ``transactions`` in date order and return their load dates."""
        load_days = transactions.filter(~loaded_before(self._built_until())).select(
            to_date("loaded_at").alias("day")
        )
        pending_days = [
            day
            for day in distinct_days(load_days, "day")
            if not self.table.files.has(f"load-{day}")
        ]
        for day in pending_days:
            self.merge_load(transactions, day)
        return pending_days

    def read(self) -> DataFrame:
        return self.table.read()

    def _built_until(self) -> date:
        return date.fromisoformat(self.table.files.notes()["built_until"])


class EdgeWindow:
    """Edges over a sliding window. An edge is retained while it has a row in the window, even at weight 0."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, self._combine)

    @staticmethod
    def _combine(edges: DataFrame) -> DataFrame:
        sums = [total(name).alias(name) for name in ("interactions_num", "n_rows")]
        return edges.groupBy(*EDGE_KEY).agg(*sums).filter(col("n_rows") > 0)

    def build(self, transactions: DataFrame, period: Period) -> None:
        """Rebuild the table from the transactions in ``period``."""
        edges = roll_up(filter_by_period(transactions, period), n_rows=count("*"))
        self.table.replace(edges, **self._position(transactions, period))

    def slide(self, transactions: DataFrame, period: Period) -> DataFrame:
        """Slide to ``period`` and return ``change``, ``old_weight`` and ``new_weight`` for each changed edge.

        Only rows entering or leaving the window are read: those on added or expired days, and late-arriving
        rows on overlapping days. Late-arriving rows on expired days were never counted, so are not subtracted.
        """
        metadata = self.table.files.notes()
        old_period = Period(*map(date.fromisoformat, metadata["period"]))
        was_loaded = col("loaded_at") <= lit(metadata["last_load"]).cast(
            "timestamp_ntz"
        )
        was_counted = old_period.holds(col("date_")) & was_loaded
        is_counted = period.holds(col("date_"))
        delta_rows = transactions.filter(
            (is_counted & ~was_counted) | (was_counted & ~is_counted)
        )
        sign = when(is_counted, 1).otherwise(-1)
        deltas = materialize(
            roll_up(
                delta_rows.withColumn("tx_count", col("tx_count") * sign),
                n_rows=F.sum(sign),
            )
        )
        changes = self._describe(self.table.read(), deltas)
        self.table.merge(deltas, **self._position(transactions, period))
        return changes

    def read(self) -> DataFrame:
        return self.table.read().drop("n_rows")

    @staticmethod
    def _position(transactions: DataFrame, period: Period) -> dict:
        watermark = transactions.agg(F.max("loaded_at").cast("string")).first()[0]
        return {
            "period": [str(period.first_day), str(period.last_day)],
            "last_load": watermark or str(date.min),
        }

    @staticmethod
    def _describe(stored_edges: DataFrame, deltas: DataFrame) -> DataFrame:
        old_edges = stored_edges.withColumnsRenamed(
            {"interactions_num": "old_weight", "n_rows": "old_rows"}
        )
        has_rows = coalesce("old_rows", lit(0)) + col("n_rows") > 0
        old_weight = col("old_weight")
        new_weight = when(
            has_rows, coalesce(old_weight, lit(0)) + col("interactions_num")
        )
        change_type = (
            when(old_weight.isNull(), "insert")
            .when(new_weight.isNull(), "delete")
            .otherwise("update")
        )
        changed_edges = deltas.join(old_edges, EDGE_KEY, "left").filter(
            ~old_weight.eqNullSafe(new_weight)
        )
        return changed_edges.select(
            *EDGE_KEY,
            change_type.alias("change"),
            old_weight,
            new_weight.alias("new_weight"),
        )
