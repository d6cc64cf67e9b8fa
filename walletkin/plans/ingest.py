"""Raw CSV ingestion: write valid rows to a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from walletkin.operators.cleaning import CleaningRules
from walletkin.period import Period
from walletkin.plans.similarity_job import RunReport, run_similarity_job
from walletkin.sinks.targets import Target
from walletkin.sinks.versioned import VersionedTable
from walletkin.sources.export_lines import TRANSACTION_FIELDS, parse_transactions
from walletkin.sources.listing import extract_folder_date
from walletkin.workspace import scratch_scope


class IngestedExports:
    """Ingested CSV exports: a typed ``transactions`` table and a ``quarantine`` table of invalid lines.

    Both tables retain ``path`` and ``line_no``, so each row can be traced to its source.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.transactions = VersionedTable(spark, f"{root}/transactions")
        self.quarantine = VersionedTable(spark, f"{root}/quarantine")

    def replace(self, lines: DataFrame) -> None:
        with scratch_scope(lines.sparkSession):
            valid_rows, invalid_rows = _split_valid_and_quarantined(lines)
            self.quarantine.replace(invalid_rows)
            self.transactions.replace(valid_rows)

    def append(self, lines: DataFrame, token: str) -> None:
        """Append lines from new files, using ``token`` as the idempotency key."""
        with scratch_scope(lines.sparkSession):
            valid_rows, invalid_rows = _split_valid_and_quarantined(lines)
            self.quarantine.append(invalid_rows, token)
            self.transactions.append(valid_rows, token)

    def line_statuses(self) -> DataFrame:
        """Return each ingested line's ``status``, with its parsed values if the status is ``ok``."""
        valid_rows = self.transactions.read().select(
            "path", "line_no", lit("ok").alias("status"), *TRANSACTION_FIELDS
        )
        invalid_rows = self.quarantine.read().select(
            "path", "line_no", col("reason").alias("status")
        )
        return valid_rows.unionByName(invalid_rows, allowMissingColumns=True)


def _split_valid_and_quarantined(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_transactions(lines)
    is_valid = col("status") == "ok"
    valid_rows = parsed.filter(is_valid).select("path", "line_no", *TRANSACTION_FIELDS)
    return valid_rows, parsed.filter(~is_valid).select(
        "path", "line_no", "line", col("status").alias("reason")
    )


def run_dated_files_job(
    lines: DataFrame,
    prefix: str,
    period: Period,
    ingested: IngestedExports,
    target: Target,
    rules: CleaningRules,
) -> RunReport:
    """Load the objects in ``<prefix>/transactions/<day>/`` for the days of a period, and score them.

    Objects are picked by path before any line is parsed. The dates inside them play no part.
    """
    ingested.replace(
        lines.filter(
            period.holds(extract_folder_date(col("path"), prefix, "transactions"))
        )
    )
    return run_similarity_job(ingested.transactions.read(), target, rules)
