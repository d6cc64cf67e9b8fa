"""Queries over the bucket listing and its raw CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletkin.operators.quality import reconcile
from walletkin.plans.ingest import IngestedExports
from walletkin.queries.standard import DAILY_PREFIX, PERIOD
from walletkin.sinks.versioned import VersionedTable
from walletkin.sources import export_lines, listing
from walletkin.sources.dataset import load
from walletkin.workspace import new_scratch_path

logger = logging.getLogger(__name__)

PERIOD_DAYS_SQL = f"SELECT DATE '{PERIOD.first_day}' + n::INT AS file_date FROM range({len(PERIOD.days())}) t(n)"

# Split each data line into fields and join it to its file's header. Lines with malformed quoting parse to null.
_RECORDS_CTE = """
split AS (
    SELECT path, line_no, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM export_lines),
records AS (
    SELECT body.*, header.fields AS header
    FROM split body LEFT JOIN split header ON header.path = body.path AND header.line_no = 1
    WHERE body.line_no <> 1)"""
_UNIQUE_HEADER_TEMPLATE = "len([name FOR name IN header IF name = '{0}']) = 1"
_FIELD_TEMPLATE = "nullif(fields[list_position(header, '{0}')], '') AS {0}"


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files into typed and quarantine tables and return each line's status."""
    ingested = IngestedExports(spark, new_scratch_path(spark, "ingested"))
    ingested.replace(load(spark, data_dir, "export_lines"))
    return ingested.line_statuses()


INGEST_CSV_EXPORTS_SQL = f"""
WITH {_RECORDS_CTE},
named AS (SELECT *, {", ".join(map(_FIELD_TEMPLATE.format, export_lines.TRANSACTION_FIELDS))} FROM records),
judged AS (
    SELECT *, CASE
        WHEN ({" AND ".join(map(_UNIQUE_HEADER_TEMPLATE.format, export_lines.TRANSACTION_FIELDS))}) IS NOT TRUE THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN date_ IS DISTINCT FROM try_cast(date_ AS DATE)::VARCHAR OR len(date_) <> 10 THEN 'bad_date'
        WHEN NOT regexp_full_match(tx_count, '-?[0-9]{{1,18}}') THEN 'bad_count'
        ELSE 'ok' END AS status
    FROM named)
SELECT path, line_no, status, if(status = 'ok', date_, NULL)::DATE AS date_,
       if(status = 'ok', from_address, NULL) AS from_address, if(status = 'ok', to_address, NULL) AS to_address,
       if(status = 'ok', tx_count, NULL)::BIGINT AS tx_count
FROM judged"""


def read_selected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``to_address`` and ``from_address`` from files with varying headers, and report skipped files."""
    lines = load(spark, data_dir, "export_lines")
    fields = ["to_address", "from_address"]
    skipped_table = VersionedTable(spark, new_scratch_path(spark, "skipped-objects"))
    skipped_table.replace(export_lines.skipped_objects(lines, fields))
    logger.info(
        "objects whose header does not name %s are listed in %s",
        fields,
        skipped_table.root,
    )
    return export_lines.select_fields(lines, fields)


READ_SELECTED_FIELDS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT path, line_no, {_FIELD_TEMPLATE.format("to_address")}, {_FIELD_TEMPLATE.format("from_address")} FROM records
WHERE {_UNIQUE_HEADER_TEMPLATE.format("to_address")} AND {_UNIQUE_HEADER_TEMPLATE.format("from_address")} AND len(fields) = len(header)"""


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the bucket export and the warehouse table."""
    lines = load(spark, data_dir, "export_lines").filter(
        col("path").startswith(f"{DAILY_PREFIX}/transactions/")
    )
    exported = export_lines.parse_transactions(lines).filter(col("status") == "ok")
    return reconcile(exported, load(spark, data_dir, "tx_daily"))


RECONCILE_EXPORTS_SQL = f"""
WITH exported AS (
    SELECT date_, from_address, to_address, tx_count, true AS in_file FROM ({INGEST_CSV_EXPORTS_SQL})
    WHERE status = 'ok' AND starts_with(path, '{DAILY_PREFIX}/transactions/')),
stored AS (
    SELECT date_, from_address, to_address, tx_count, false FROM tx_daily WHERE date_ IN (SELECT date_ FROM exported))
SELECT date_, from_address, to_address,
       count(*) FILTER (in_file) AS file_rows, count(*) FILTER (NOT in_file) AS table_rows,
       coalesce(sum(tx_count) FILTER (in_file), 0)::BIGINT AS file_total,
       coalesce(sum(tx_count) FILTER (NOT in_file), 0)::BIGINT AS table_total
FROM (FROM exported UNION ALL FROM stored) WHERE date_ IS NOT NULL AND from_address <> '' AND to_address <> ''
GROUP BY 1, 2, 3 HAVING file_rows <> table_rows OR file_total <> table_total"""


def filter_objects_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bucket objects whose path contains ``daily_data/transactions``."""
    objects = load(spark, data_dir, "bucket_objects")
    return listing.filter_by_path_substring(objects, "daily_data/transactions").select(
        "path", "size_bytes"
    )


FILTER_OBJECTS_BY_PATH_SQL = """
SELECT path, size_bytes FROM bucket_objects WHERE contains(path, 'daily_data/transactions')"""

_DATED_FILES_TEMPLATE = f"""
SELECT path, arg_min(file_date, place) AS file_date
FROM (SELECT path, file_date, strpos('/' || path, folder) AS place
      FROM bucket_objects JOIN (SELECT *, '/{{layout}}/' || file_date || '/' AS folder FROM ({PERIOD_DAYS_SQL}))
      ON contains('/' || path, folder))
GROUP BY path"""


def select_tx_files_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction files for the standard period."""
    objects = load(spark, data_dir, "bucket_objects")
    return listing.filter_by_date(objects, "transactions", PERIOD).select(
        "path", "file_date"
    )


SELECT_TX_FILES_BY_DATE_SQL = _DATED_FILES_TEMPLATE.format(layout="transactions")


def select_action_files_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipt action files for the standard period."""
    objects = load(spark, data_dir, "bucket_objects")
    return listing.filter_by_date(objects, "action_receipt_actions", PERIOD).select(
        "path", "file_date"
    )


SELECT_ACTION_FILES_BY_DATE_SQL = _DATED_FILES_TEMPLATE.format(
    layout="action_receipt_actions"
)


def daily_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily file coverage for the standard period, to identify missing, empty or late files."""
    return listing.compute_daily_coverage(
        load(spark, data_dir, "bucket_objects"), DAILY_PREFIX, PERIOD
    )


DAILY_FILE_COVERAGE_SQL = f"""
SELECT layout, file_date, count(path) AS n_objects, count(*) FILTER (size_bytes = 0) AS n_empty,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(updated_at) AS last_updated
FROM (SELECT unnest(['transactions', 'action_receipt_actions']) AS layout, file_date FROM ({PERIOD_DAYS_SQL}))
LEFT JOIN bucket_objects ON starts_with(path, '{DAILY_PREFIX}/' || layout || '/' || file_date || '/')
GROUP BY 1, 2"""
