"""Compute wallet similarity from contract interactions with Spark."""

from walletkin.operators.cleaning import CleaningRules, clean, screen
from walletkin.operators.edges import roll_up
from walletkin.operators.similarity import similarity_matrix, wallet_similarity
from walletkin.period import Period
from walletkin.plans.similarity_job import RunReport, run_similarity_job
from walletkin.session import build_session
from walletkin.sinks.folder import PublishedFolder
from walletkin.sinks.targets import (
    CatalogTable,
    Connector,
    DocumentCollection,
    ScoreLines,
)
from walletkin.sinks.versioned import VersionedTable
from walletkin.sources.csv_files import read_transactions_csv
from walletkin.sources.tables import (
    ColumnMapping,
    as_transactions,
    read_connector,
    read_table,
)

__all__ = [
    "CatalogTable",
    "CleaningRules",
    "ColumnMapping",
    "Connector",
    "DocumentCollection",
    "Period",
    "PublishedFolder",
    "RunReport",
    "ScoreLines",
    "VersionedTable",
    "as_transactions",
    "build_session",
    "clean",
    "read_connector",
    "read_table",
    "read_transactions_csv",
    "roll_up",
    "run_similarity_job",
    "screen",
    "similarity_matrix",
    "wallet_similarity",
]
