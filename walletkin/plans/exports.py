"""CSV export of edges for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletkin.operators.edges import roll_up
from walletkin.sinks.folder import PublishedFolder
from walletkin.sinks.versioned import CSV


def export_edges(transactions: DataFrame, root: str) -> PublishedFolder:
    """Overwrite the CSV export at ``root`` with the aggregated edges, in a format that round-trips losslessly.

    Edges with an empty address are excluded because an empty CSV field represents null.
    """
    edges = roll_up(
        transactions.filter((col("from_address") != "") & (col("to_address") != ""))
    )
    export = PublishedFolder(transactions.sparkSession, root, CSV, edges.schema.toDDL())
    export.replace(edges)
    return export
