"""Streaming ingestion of exported CSV objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from walletkin.functions.aggregates import total
from walletkin.plans.ingest import IngestedExports
from walletkin.sinks.versioned import VersionedTable
from walletkin.sources.dataset import SCHEMAS
from walletkin.streaming.job import StreamJob
from walletkin.workspace import materialize


class ExportIngest(StreamJob):
    """Ingests each object once and records its ``n_ok`` and ``n_bad`` line counts and its ``tx_total``.

    All lines of an object must arrive in one batch. Redelivered objects are ignored.
    """

    schema = SCHEMAS["export_lines"]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ingested = IngestedExports(spark, root)
        self.objects = VersionedTable(spark, f"{root}/objects")

    def apply(self, batch: DataFrame, token: str) -> None:
        """Ingest the batch's new objects and record their statistics.

        The objects table is committed last, so a retried batch identifies the same objects as new.
        """
        if self.objects.has(token):
            return
        new_lines = (
            batch.join(self.objects.read(), "path", "left_anti")
            if self.objects.exists()
            else batch
        )
        lines = materialize(new_lines.distinct())
        self.ingested.append(lines, token)

        line_counts = lines.groupBy("path").agg(
            count_if(col("line_no") != 1).alias("n_lines")
        )
        valid = self.ingested.transactions.read_added(token).groupBy("path")
        valid = valid.agg(count("*").alias("n_ok"), total("tx_count").alias("tx_total"))
        n_bad = (col("n_lines") - col("n_ok")).alias("n_bad")
        self.objects.append(
            line_counts.join(valid, "path", "left")
            .fillna(0)
            .select("path", "n_ok", n_bad, "tx_total"),
            token,
        )

    def read(self) -> DataFrame:
        return self.objects.read()
