"""A date-partitioned transaction store and its two ingestion jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from walletkin.functions.addresses import AddressPacking
from walletkin.operators.edges import (
    EDGE_KEY,
    select_null_address_rows,
    drop_null_addresses,
)
from walletkin.period import distinct_days
from walletkin.sinks.ledger import Ledger
from walletkin.sinks.versioned import VersionedTable, rebalance_by
from walletkin.workspace import scratch_scope


class DailyStore:
    """Daily transaction counts in ``days``, with separate quarantine tables for null addresses and null dates."""

    def __init__(self, spark: SparkSession, root: str):
        self.days = VersionedTable(spark, f"{root}/days", partition_by="date_")
        self.without_address = VersionedTable(
            spark, f"{root}/without_address", partition_by="date_"
        )
        self.without_date = VersionedTable(spark, f"{root}/without_date")
        self._counted = Ledger(
            spark, f"{root}/counted", key="tx_hash", time="block_time"
        )

    def compact(self, feed: DataFrame) -> None:
        """Merge individual transactions into the counts for their address pair and ``block_time`` date.

        Transactions are deduplicated by hash across calls, so batches may be late, out of order or
        replayed. A partition that receives a new transaction is rewritten, including its existing data.
        """
        with scratch_scope(feed.sparkSession):
            if (previous_token := self._counted.latest_token()) is not None:
                self._count(previous_token)
            token = f"compaction-{uuid.uuid4().hex}"
            self._counted.admit(feed, token)
            self._count(token)

    def _count(self, token: str) -> None:
        if self.days.has(token):
            return
        new_transactions = self._counted.admitted(token).withColumnRenamed(
            "day", "date_"
        )
        self.without_address.append(select_null_address_rows(new_transactions), token)
        rows = drop_null_addresses(new_transactions).selectExpr(
            "date_", *EDGE_KEY, "1L AS tx_count", "batch_hour AS loaded_at"
        )
        if self.days.exists():
            rows = rows.unionByName(self.days.read(self._counted.days_of(token)))
        aggregates = F.sum("tx_count").alias("tx_count"), F.max("loaded_at").alias(
            "loaded_at"
        )
        self.days.replace_partitions(
            rows.groupBy("date_", *EDGE_KEY).agg(*aggregates), token
        )

    def add(self, df: DataFrame, token: str) -> None:
        """Add rows to their date partitions, idempotently per ``token``. Other partitions are not rewritten."""
        if self.days.has(token):
            return
        self.without_date.append(df.filter(col("date_").isNull()), token)
        dated = df.filter(col("date_").isNotNull())
        if self.days.exists():
            dated = self.days.read(distinct_days(dated, "date_")).unionByName(dated)
        packing = AddressPacking.of(dated, *EDGE_KEY)
        rebalanced = rebalance_by(packing.pack(dated, *EDGE_KEY), "date_")
        self.days.replace_partitions(packing.unpack(rebalanced, *EDGE_KEY), token)
