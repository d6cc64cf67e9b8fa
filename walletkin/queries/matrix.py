"""Queries on the cleaned wallet-by-contract matrix: entries, norms, IDs and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from walletkin.operators import encoding, vectors
from walletkin.operators.similarity import (
    PAIR_KEY,
    symmetrise_pairs,
    compute_overlaps,
    similarity_matrix,
)
from walletkin.plans.dictionaries import MatrixExport
from walletkin.queries.standard import (
    SCORES_SQL,
    STANDARD_RUN_CTE,
    profile_standard_edges,
)
from walletkin.workspace import new_scratch_path

_ADDRESS_COLUMN_BY_SIDE = {"wallet": "from_address", "contract": "to_address"}


def binary_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the binary incidence matrix."""
    return vectors.to_incidence(profile_standard_edges(spark, data_dir).kept())


BINARY_INCIDENCE_SQL = f"WITH {STANDARD_RUN_CTE} SELECT wallet, contract FROM cells"


def wallet_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's degree (contract count after cleaning) and L2 norm."""
    return vectors.compute_wallet_norms(binary_incidence(spark, data_dir))


WALLET_NORMS_SQL = f"WITH {STANDARD_RUN_CTE} SELECT DISTINCT wallet, degree, sqrt(degree) AS norm FROM cells"


def entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs separately to the wallets and contracts that remain after cleaning."""
    cleaned_edges = profile_standard_edges(spark, data_dir).kept()
    wallets, contracts = (
        encoding.assign_dense_ids(cleaned_edges, column).select(
            lit(side).alias("side"), "*"
        )
        for side, column in _ADDRESS_COLUMN_BY_SIDE.items()
    )
    return wallets.union(contracts)


ENTITY_IDS_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT *, row_number() OVER (PARTITION BY side ORDER BY address) - 1 AS entity_id
FROM (SELECT 'wallet' AS side, wallet AS address FROM cells UNION SELECT 'contract', contract FROM cells)"""


def _export_matrix(spark: SparkSession, data_dir: str) -> MatrixExport:
    export = MatrixExport(spark, new_scratch_path(spark, "matrix"))
    export.replace(profile_standard_edges(spark, data_dir).kept())
    return export


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matrix in coordinate (COO) format with both ID dictionaries and return the coordinates."""
    return _export_matrix(spark, data_dir).coordinates.read()


ENCODE_EDGES_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT dense_rank() OVER (ORDER BY wallet) - 1 AS index_from, dense_rank() OVER (ORDER BY contract) - 1 AS index_to
FROM cells"""


def scores_of_exported_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity from an exported matrix and decode the wallet IDs back to addresses."""
    export = _export_matrix(spark, data_dir)
    scores = similarity_matrix(
        vectors.build_vectors(export.coordinates.read().toDF("wallet", "contract"))
    )
    return encoding.decode_scores(scores, export.wallets())


SCORES_OF_EXPORTED_MATRIX_SQL = f"WITH {STANDARD_RUN_CTE} {SCORES_SQL}"


def common_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared contract count and both dense IDs for each ordered wallet pair."""
    indexed_vectors = encoding.with_wallet_index(
        profile_standard_edges(spark, data_dir).vectors()
    )
    pairs = compute_overlaps(indexed_vectors, diagonal=True, carried=["index"])
    return symmetrise_pairs(pairs.select(*PAIR_KEY, "index_1", "index_2", "n_common"))


COMMON_CONTRACTS_SQL = f"""
WITH {STANDARD_RUN_CTE}
SELECT wallet_1, wallet_2, dense_rank() OVER (ORDER BY wallet_1) - 1 AS index_1,
       dense_rank() OVER (ORDER BY wallet_2) - 1 AS index_2, n_common
FROM pairs"""
