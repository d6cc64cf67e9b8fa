"""Vectors over the methods that accounts call, a finer-grained signal than contracts alone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, length

from walletkin.functions.evaluation import prevent_inlining
from walletkin.functions.parsing import extract_json_string
from walletkin.operators.cleaning import find_outliers
from walletkin.operators.percentiles import materialize_with_percentile
from walletkin.operators.vectors import Vectors, build_vectors
from walletkin.workspace import materialize, get_row_count


def build_method_vectors(actions: DataFrame, popularity_percentile: float) -> Vectors:
    """Build vectors whose features are (receiver, method name) pairs instead of contracts.

    Only function calls to another account with a parseable ``method_name`` are included. Methods whose
    distinct caller count exceeds the given percentile are dropped.
    """
    calls = actions.filter(
        "action_kind = 'FUNCTION_CALL' AND sender_account <> receiver_account"
    )
    parsed_calls = calls.withColumn(
        "method", prevent_inlining(extract_json_string(col("args"), "method_name"))
    )
    cells = parsed_calls.filter(col("method").isNotNull()).select(
        col("sender_account").alias("wallet"),
        # Length-prefix the receiver so that different pairs never produce the same key.
        concat_ws(":", length("receiver_account"), "receiver_account", "method").alias(
            "contract"
        ),
    )
    cells = materialize(cells.distinct())
    caller_counts, threshold = materialize_with_percentile(
        cells.groupBy("contract").count(), "count", popularity_percentile
    )
    filtered_cells = cells.join(
        find_outliers(caller_counts, "count", threshold), "contract", "left_anti"
    )
    return build_vectors(filtered_cells, get_row_count(cells), threshold)
