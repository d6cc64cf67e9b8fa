"""Encode addresses as dense integer IDs for tools that work on matrix coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletkin.functions.addresses import AddressPacking
from walletkin.operators.ranking import number_rows
from walletkin.operators.similarity import PAIR_KEY, symmetrise_pairs
from walletkin.operators.vectors import Vectors


def distinct_addresses(edges: DataFrame, column: str) -> DataFrame:
    return edges.select(col(column).alias("address")).distinct()


def assign_dense_ids(edges: DataFrame, column: str) -> DataFrame:
    """Assign each distinct ``address`` in a column a zero-based ``entity_id``, in ascending address order."""
    return number_rows(distinct_addresses(edges, column), ["address"], "entity_id")


def encode(
    edges: DataFrame, wallet_ids: DataFrame, contract_ids: DataFrame
) -> DataFrame:
    """Encode edges as ``index_from`` and ``index_to`` using lookup tables from ``assign_dense_ids``."""
    row_indices = wallet_ids.select(
        col("address").alias("from_address"), col("entity_id").alias("index_from")
    )
    column_indices = contract_ids.select(
        col("address").alias("to_address"), col("entity_id").alias("index_to")
    )
    return (
        edges.join(row_indices, "from_address")
        .join(column_indices, "to_address")
        .select("index_from", "index_to")
    )


def decode(df: DataFrame, lookup: DataFrame, **id_cols: str) -> DataFrame:
    """Add an address column for each ID column, e.g. ``decode(pairs, wallet_ids, wallet_1="index_1")``."""
    for address_col, id_col in id_cols.items():
        df = df.join(
            lookup.select(
                col("entity_id").alias(id_col), col("address").alias(address_col)
            ),
            id_col,
        )
    return df


def decode_scores(scores: DataFrame, wallet_ids: DataFrame) -> DataFrame:
    """Replace wallet IDs with addresses in a symmetric score matrix by joining its upper triangle and mirroring it."""
    packing = AddressPacking.of(wallet_ids, "address")
    upper_triangle = scores.filter("wallet_1 <= wallet_2").selectExpr(
        "wallet_1 AS index_1", "wallet_2 AS index_2", "similarity"
    )
    decoded = decode(
        upper_triangle,
        packing.pack(wallet_ids, "address"),
        wallet_1="index_1",
        wallet_2="index_2",
    )
    return symmetrise_pairs(
        packing.unpack(decoded.select(*PAIR_KEY, "similarity"), *PAIR_KEY)
    )


def with_wallet_index(vectors: Vectors) -> Vectors:
    """Add each wallet's dense ID as ``index``, so that pairs carry both the ID and the address."""
    vectors = vectors.stored()
    wallet_ids = assign_dense_ids(vectors.rows, "wallet").toDF("wallet", "index")
    return vectors.with_rows(vectors.rows.join(wallet_ids, "wallet"))
