"""Schemas and loader for the standard tables, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "tx_daily": "date_ date, from_address string, to_address string, tx_count bigint, loaded_at timestamp_ntz",
    "tx_feed": (
        "tx_hash string, block_time timestamp_ntz, from_address string, to_address string, batch_hour timestamp_ntz"
    ),
    "receipt_actions": (
        "receipt_id bigint, action_index int, block_time_ns bigint, sender_account string, "
        "receiver_account string, action_kind string, args string"
    ),
    "export_lines": "path string, line_no bigint, line string",
    "bucket_objects": "path string, size_bytes bigint, updated_at timestamp_ntz",
    "wallet_labels": "address string, is_bot boolean, labelled_at timestamp_ntz",
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, wallets array<string>, top_k int",
    "blocked_contracts": "to_address string",
    "run_settings": (
        "run_id bigint, start_date string, dates_range string, remove_contracts string, "
        "remove_wallets_percentile string, remove_contracts_percentile string, target_name string"
    ),
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
