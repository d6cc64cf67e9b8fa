"""Streaming event-time aggregations: sliding-window contract popularity and wallet sessionization."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when

from walletkin.functions.aggregates import total
from walletkin.functions.times import epoch_micros, time_bucket, to_micros
from walletkin.operators.edges import EDGE_KEY, drop_null_addresses
from walletkin.operators.groups import with_group_aggregates
from walletkin.operators.joins import prepare_lookup_table, distinct_keys
from walletkin.sinks.merged import MergedTable
from walletkin.streaming.job import FeedJob
from walletkin.workspace import materialize, materialize_measured, get_row_count

_DAY = timedelta(days=1)
_SESSION_KEY_COLUMNS = ["wallet", "session_start", "session_end"]


class ContractPopularity(FeedJob):
    """Maintains each contract's ``n_transactions`` and exact distinct ``n_wallets`` per sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: timedelta = _DAY,
        slide: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, root)
        self._length = length
        self._step = slide
        self.windows = MergedTable(
            spark, f"{root}/windows", self._combine, partition_by="day"
        )

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        sums = [total(name).alias(name) for name in ("n_transactions", "n_wallets")]
        return (
            counts.groupBy("window_start", "to_address")
            .agg(*sums)
            .withColumn("day", to_date("window_start"))
        )

    def apply_new(self, transactions: DataFrame, token: str) -> None:
        """Update window counts. A wallet is new to a contract's window if all its ledger rows there are in this batch."""
        batch_df = drop_null_addresses(transactions).select(*EDGE_KEY, "block_time")
        n_days = math.ceil(self._length / _DAY)
        days = {
            day + offset * _DAY
            for day in self.ledger.days_of(token)
            for offset in range(-n_days, n_days + 1)
        }
        ledger_df = self.ledger.read(days).select(*batch_df.columns)
        ledger_df = ledger_df.join(
            distinct_keys(batch_df, *EDGE_KEY), EDGE_KEY, "left_semi"
        )
        calls = batch_df.withColumn("is_new", lit(True)).union(
            ledger_df.withColumn("is_new", lit(False))
        )

        window = F.window(
            "block_time",
            *[
                f"{to_micros(duration)} microseconds"
                for duration in (self._length, self._step)
            ],
        )
        deltas = calls.groupBy(window["start"].alias("window_start"), *EDGE_KEY).agg(
            count_if("is_new").alias("n_transactions"),
            (count_if("is_new") == count_if(~col("is_new")))
            .cast("int")
            .alias("n_wallets"),
        )
        self.windows.merge(
            self._combine(deltas.filter(col("n_transactions") > 0)), token
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("day")


class WalletSessions(FeedJob):
    """Groups each wallet's transactions into sessions that end after more than ``gap`` of inactivity.

    ``visits`` has one row per session and contract, partitioned by session end date. A batch reopens
    only its own wallets' sessions within ``gap`` of their new time range. It retracts those rows with
    negative counts and adds the recomputed sessions, so a late transaction can merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self._gap = gap
        self.visits = MergedTable(
            spark,
            f"{root}/visits",
            self._combine,
            partition_by="end_day",
            sort_by="wallet",
        )

    @staticmethod
    def _combine(visits: DataFrame) -> DataFrame:
        totals = visits.groupBy(*_SESSION_KEY_COLUMNS, "to_address").agg(
            total("n_transactions").alias("n_transactions")
        )
        return totals.filter("n_transactions <> 0").withColumn(
            "end_day", to_date("session_end")
        )

    def apply_new(self, transactions: DataFrame, token: str) -> None:
        if self.visits.files.has(token):
            return
        new_visits, n_new, first_day = self._slot_visits(transactions)
        needs_lookup = self.visits.files.exists() and n_new
        reopened = materialize(
            self._within_reach(new_visits, first_day)
            if needs_lookup
            else new_visits.limit(0)
        )
        combined_df = new_visits.union(reopened)
        sessions = prepare_lookup_table(
            self._chain(combined_df.select(*_SESSION_KEY_COLUMNS).distinct()),
            n_new + get_row_count(reopened),
        )
        visits = combined_df.join(sessions, _SESSION_KEY_COLUMNS).select(
            "wallet", "start", "end", "to_address", "n_transactions"
        )
        retractions = reopened.withColumn("n_transactions", -col("n_transactions"))
        self.visits.merge(self._combine(retractions.union(visits)), token)

    def _within_reach(self, new_visits: DataFrame, first_day: date) -> DataFrame:
        """Return stored visits within ``gap`` of the time range covered by the same wallet's ``new_visits``."""
        gap = lit(self._gap)
        bounds = (F.min("session_start") - gap).alias("earliest"), (
            F.max("session_end") + gap
        ).alias("latest")
        time_ranges = materialize(new_visits.groupBy("wallet").agg(*bounds))
        days = [
            day
            for day in self.visits.files.partitions()
            if day >= first_day.isoformat()
        ]
        stored_visits = self.visits.lookup(
            distinct_keys(time_ranges, "wallet"), days
        ).join(time_ranges, "wallet")
        return stored_visits.filter(
            "session_end >= earliest AND session_start <= latest"
        ).select(*new_visits.columns)

    def _slot_visits(
        self, transactions: DataFrame
    ) -> tuple[DataFrame, int, date | None]:
        """Return the batch aggregated into visits, their count, and the earliest end date of a session they can extend.

        A wallet's calls in a time bucket of length ``gap`` always share a session, so each bucket becomes
        one interval. Even a high-volume wallet then has only a few dozen intervals per day to sort.
        """
        event_time = col("block_time")
        bucketed_df, metrics = materialize_measured(
            transactions.dropna(subset="from_address")
            .groupBy(
                col("from_address").alias("wallet"),
                time_bucket(event_time, self._gap).alias("slot"),
                "to_address",
            )
            .agg(
                F.min(event_time).alias("first"),
                F.max(event_time).alias("last"),
                count("*").alias("n_transactions"),
            ),
            first_day=to_date(F.min("first") - lit(self._gap)),
        )
        bounds = {"session_start": F.min("first"), "session_end": F.max("last")}
        visits = with_group_aggregates(
            bucketed_df, ["wallet", "slot"], metrics["rows"], **bounds
        )
        return (
            visits.select(*_SESSION_KEY_COLUMNS, "to_address", "n_transactions"),
            metrics["rows"],
            metrics["first_day"],
        )

    def _chain(self, intervals: DataFrame) -> DataFrame:
        """Sessionize ``intervals``, adding the ``start`` and ``end`` of the session that each belongs to."""
        wallet_window = Window.partitionBy("wallet").orderBy(
            "session_start", "session_end"
        )
        max_prev_end = F.max("session_end").over(
            wallet_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = epoch_micros(col("session_start")) - epoch_micros(
            max_prev_end
        ) <= to_micros(self._gap)
        return (
            intervals.withColumn(
                "opens", when(~is_within_gap.eqNullSafe(True), col("session_start"))
            )
            .withColumn("start", F.max("opens").over(wallet_window))
            .withColumn(
                "end", F.max("session_end").over(Window.partitionBy("wallet", "start"))
            )
            .drop("opens")
        )

    def read(self) -> DataFrame:
        sessions = self.visits.read().groupBy(*_SESSION_KEY_COLUMNS)
        return sessions.agg(
            total("n_transactions").alias("n_transactions"),
            count("to_address").alias("n_contracts"),
        )
