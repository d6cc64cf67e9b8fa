"""Persistent mappings between addresses and dense integer ids."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletkin.operators.encoding import assign_dense_ids, encode
from walletkin.operators.ranking import number_rows
from walletkin.sinks.versioned import VersionedTable
from walletkin.workspace import scratch_scope


class WalletDictionary:
    """An append-only mapping of wallets to ids. Once assigned, an id never changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def size(self) -> int:
        return self.table.read().count() if self.table.exists() else 0

    def extend(self, transactions: DataFrame) -> None:
        """Assign the next ids, in address order, to senders that are not yet in the dictionary."""
        wallets = (
            transactions.select(col("from_address").alias("wallet")).dropna().distinct()
        )
        if self.table.exists():
            wallets = wallets.join(self.table.read(), "wallet", "left_anti")
        with scratch_scope(transactions.sparkSession):
            self.table.append(
                number_rows(wallets, ["wallet"], "wallet_id", start=self.size())
            )


class MatrixExport:
    """The wallet-by-contract matrix as integer ``coordinates``, with a dictionary for each axis."""

    def __init__(self, spark: SparkSession, root: str):
        self.coordinates = VersionedTable(spark, f"{root}/coordinates")
        self._wallets = VersionedTable(spark, f"{root}/wallets")
        self._contracts = VersionedTable(spark, f"{root}/contracts")

    def replace(self, edges: DataFrame) -> None:
        """Export distinct edges. The coordinates are committed last and reference their dictionary versions."""
        export_id = uuid.uuid4().hex
        with scratch_scope(edges.sparkSession):
            self._wallets.replace(assign_dense_ids(edges, "from_address"), export_id)
            self._contracts.replace(assign_dense_ids(edges, "to_address"), export_id)
        encoded = encode(
            edges,
            self._wallets.read_added(export_id),
            self._contracts.read_added(export_id),
        )
        self.coordinates.replace(encoded, dictionaries=export_id)

    def wallets(self) -> DataFrame:
        return self._wallets.read_added(self.coordinates.notes()["dictionaries"])

    def contracts(self) -> DataFrame:
        return self._contracts.read_added(self.coordinates.notes()["dictionaries"])
