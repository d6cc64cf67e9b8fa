"""Data quality checks for transactions that scoring would silently drop or miscount."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    posexplode,
    to_date,
)

from walletkin.functions.addresses import canonical, is_malformed
from walletkin.functions.aggregates import total
from walletkin.operators.edges import EDGE_KEY
from walletkin.operators.joins import prepare_lookup_table, distinct_keys
from walletkin.workspace import materialize, get_row_count


def count_errors_per_load(transactions: DataFrame) -> DataFrame:
    """Count the rows that fail each check per ``load_date``; a row can fail several checks."""
    sender = col("from_address")
    receiver = col("to_address")
    tx_count = col("tx_count")
    checks = {
        "n_rows": None,
        "n_null_date": col("date_").isNull(),
        "n_null_address": sender.isNull() | receiver.isNull(),
        "n_malformed": is_malformed(sender) | is_malformed(receiver),
        "n_bad_count": tx_count.isNull() | (tx_count < 1),
        "n_self": sender == receiver,
        "n_late": datediff(to_date("loaded_at"), "date_") > 1,
    }
    row_counts = transactions.groupBy("date_", *EDGE_KEY, "tx_count", "loaded_at").agg(
        count("*").alias("copies")
    )
    return row_counts.groupBy(to_date("loaded_at").alias("load_date")).agg(
        *[total("copies", condition).alias(name) for name, condition in checks.items()],
        total(col("copies") - 1).alias("n_repeats"),
    )


def find_address_variants(transactions: DataFrame) -> DataFrame:
    """Return each ``spelling`` of the addresses that have multiple variants, with its occurrence counts."""
    addresses = transactions.select(
        posexplode(array(*EDGE_KEY)).alias("side", "spelling")
    ).dropna()
    variants = addresses.groupBy("spelling").agg(
        canonical(col("spelling")).alias("canonical"),
        count_if(col("side") == 0).alias("n_as_wallet"),
        count_if(col("side") == 1).alias("n_as_contract"),
    )
    variants = materialize(variants)
    variant_counts = variants.groupBy("canonical").agg(count("*").alias("n_spellings"))
    ambiguous = prepare_lookup_table(
        variant_counts.filter("n_spellings > 1"), get_row_count(variants)
    )
    return variants.join(ambiguous, "canonical").select(
        *variants.columns, "n_spellings"
    )


def reconcile(file_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Return the dates and address pairs where an export and its table differ in row count or total ``tx_count``.

    Only dates present in the export are compared, and only rows with two non-empty addresses,
    because CSV cannot distinguish an empty string from a null.
    """
    key_cols = ["date_", *EDGE_KEY]
    exported = materialize(file_df.select(*key_cols, "tx_count"))
    stored = table_df.select(*key_cols, "tx_count").join(
        distinct_keys(exported, "date_"), "date_", "left_semi"
    )
    combined = exported.withColumn("in_file", lit(True)).union(
        stored.withColumn("in_file", lit(False))
    )
    is_comparable = (
        col("date_").isNotNull()
        & (col("from_address") != "")
        & (col("to_address") != "")
    )
    in_file = col("in_file")
    totals = (
        combined.filter(is_comparable)
        .groupBy(*key_cols)
        .agg(
            count_if(in_file).alias("file_rows"),
            count_if(~in_file).alias("table_rows"),
            total("tx_count", in_file).alias("file_total"),
            total("tx_count", ~in_file).alias("table_total"),
        )
    )
    return totals.filter(
        (col("file_rows") != col("table_rows"))
        | (col("file_total") != col("table_total"))
    )
