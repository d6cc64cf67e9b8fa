"""Output targets that a job can overwrite with similarity scores."""

import json
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, split

from walletkin.sinks.folder import PublishedFolder
from walletkin.sinks.versioned import JSON, TEXT, FileFormat, VersionedTable
from walletkin.workspace import ADDRESS_CODEC, materialize, scratch_scope

SCORE_COLUMNS = ["wallet_1", "wallet_2", "similarity"]


class Target(Protocol):
    """Interface for a sink that a job publishes to."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the target with ``rows``, raising on failure."""

    def read(self) -> DataFrame:
        """Read the target's current contents."""


def to_documents(scores: DataFrame) -> DataFrame:
    """Cast the three score columns to strings to match the stored document schema."""
    return scores.select(*[col(name).cast("string") for name in SCORE_COLUMNS])


class DocumentCollection:
    """Stores one document per wallet pair in an underlying target, such as JSON files or a document store."""

    def __init__(self, store: Target):
        self.store = store

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, compression: str = "none"
    ) -> "DocumentCollection":
        """Create a collection backed by a folder of optionally compressed JSON Lines files."""
        file_format = FileFormat(
            JSON.name, {**JSON.options, "compression": compression}
        )
        return cls(
            PublishedFolder(
                spark,
                root,
                file_format,
                ", ".join(f"{name} string" for name in SCORE_COLUMNS),
            )
        )

    @classmethod
    def in_store(
        cls,
        spark: SparkSession,
        store_format: str,
        options: Mapping[str, str],
        name: str,
    ) -> "DocumentCollection":
        """Open collection ``name`` in a document store whose connector accepts a ``collection`` option."""
        return cls(Connector(spark, store_format, {**options, "collection": name}))

    def replace(self, rows: DataFrame) -> None:
        self.store.replace(to_documents(rows))

    def read(self) -> DataFrame:
        return self.store.read().select(
            "wallet_1", "wallet_2", col("similarity").cast("double")
        )


class ScoreLines:
    """Headerless text files with one unquoted ``wallet_1,wallet_2,similarity`` line per pair.

    This format cannot represent addresses containing commas or line breaks, so those pairs are quarantined
    as JSON in ``<root>.quarantine``. All scores are materialized before either folder is modified.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.files = PublishedFolder(spark, root, TEXT)
        schema = "wallet_1 string, wallet_2 string, similarity double"
        self._quarantine = PublishedFolder(
            spark, f"{self.files.root}.quarantine", JSON, schema
        )

    def replace(self, rows: DataFrame) -> None:
        has_delimiter = concat("wallet_1", "wallet_2").rlike(r"[,\r\n]")
        with scratch_scope(rows.sparkSession):
            scores = materialize(rows.select(*SCORE_COLUMNS), ADDRESS_CODEC)
            self._quarantine.replace(scores.filter(has_delimiter))
            self.files.replace(
                scores.filter(~has_delimiter).select(concat_ws(",", *SCORE_COLUMNS))
            )

    def read(self) -> DataFrame:
        fields_df = self.files.read().select(split("value", ",").alias("fields"))
        wallet_1, wallet_2, score = (col("fields")[i] for i in range(3))
        return fields_df.select(wallet_1, wallet_2, score.cast("double")).toDF(
            *SCORE_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        """Read the quarantined pairs."""
        return self._quarantine.read()


class CatalogTable:
    """A Parquet catalog table, overwritten by writing new files and then updating the table location.

    An existing table must be an unpartitioned, unbucketed Parquet table with the same schema. Any other
    table would serve stale partitions or misread the new files, so it is rejected before anything is written.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self._spark = spark
        self._name = name
        self.files = VersionedTable(spark, root)

    def replace(self, rows: DataFrame) -> None:
        catalog = self._spark.catalog
        table_exists = catalog.tableExists(self._name)
        if table_exists:
            self._check_replaceable(rows)
        self.files.replace(rows)
        [location] = self.files.paths()
        if table_exists:
            escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_path}'",
                {"name": self._name},
            )
            catalog.refreshTable(self._name)
        else:
            catalog.createTable(self._name, location, "parquet", rows.schema)

    def _check_replaceable(self, rows: DataFrame) -> None:
        describe_df = self._spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self._name}
        )
        metadata = json.loads(describe_df.first()[0])
        if metadata.get("provider", "").lower() != "parquet":
            raise ValueError(f"cannot replace {self._name}: it is not a Parquet table")
        if metadata.get("partition_columns") or metadata.get("bucket_columns"):
            raise ValueError(
                f"cannot replace {self._name}: it is partitioned or bucketed"
            )
        if self.read().dtypes != rows.dtypes:
            raise ValueError(
                f"cannot replace {self._name}: it has other columns, {self.read().dtypes}"
            )

    def read(self) -> DataFrame:
        return self._spark.read.table(self._name)


class Connector:
    """A target backed by a Spark connector, such as ``mongodb`` or ``jdbc``.

    Writes use the connector's overwrite mode, so atomicity depends on the store. All rows are
    materialized first, so existing data is deleted only once the new data is ready to write.
    """

    def __init__(
        self, spark: SparkSession, store_format: str, options: Mapping[str, str]
    ):
        if any(key.lower() == "path" for key in options):
            raise ValueError(
                "publish files through a PublishedFolder, which keeps the old ones if a write fails"
            )
        self._spark = spark
        self._format = store_format
        self._options = dict(options)

    def replace(self, rows: DataFrame) -> None:
        self._activate_session()
        with scratch_scope(self._spark):
            materialized_df = materialize(rows, ADDRESS_CODEC)
            materialized_df.write.format(self._format).options(**self._options).mode(
                "overwrite"
            ).save()

    def read(self) -> DataFrame:
        self._activate_session()
        return self._spark.read.format(self._format).options(**self._options).load()

    def _activate_session(self) -> None:
        """Set the thread's active session. Spark needs it to resolve Python data sources, and new threads have none."""
        self._spark._jvm.SparkSession.setActiveSession(self._spark._jsparkSession)
