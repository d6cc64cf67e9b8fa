"""Count the contracts that wallets have in common without shuffling wallet pairs.

Each wallet-contract row holds an array of all the wallet's contract IDs. A pair's full intersection can
then be computed from any one joined row, and the pair is emitted only for its lowest common contract ID.
The output is clustered by contract, so its files repeat a few addresses and compress well.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from walletkin.functions.evaluation import prevent_inlining
from walletkin.operators.vectors import Vectors, is_wide
from walletkin.workspace import materialize, get_row_count

# Above this length, a contract array costs more than the pair shuffle it avoids.
MAX_CARRIED_CONTRACTS = 64


def with_contract_ids(cells: DataFrame) -> DataFrame | None:
    """Replace each ``contract`` in ``cells`` with a unique numeric ID, or return ``None`` on a hash collision."""
    contract = col("contract")
    if isinstance(cells.schema["contract"].dataType, IntegralType):
        return cells.withColumn("contract", contract.cast("long"))
    contract_id = when(contract.isNotNull(), _hashed(contract))
    id_counts = (
        cells.select(contract).distinct().groupBy(contract_id.alias("number")).count()
    )
    return (
        None
        if get_row_count(materialize(id_counts.filter("count > 1")))
        else cells.withColumn("contract", contract_id)
    )


def _hashed(contract: Column) -> Column:
    return xxhash64(contract)


def count_overlaps_from_arrays(
    vectors: Vectors, cells: DataFrame, predicate: str, carried: Sequence[str]
) -> DataFrame:
    """Return the pairs that satisfy ``predicate``, with ``n_common``, both degrees and the ``carried`` columns.

    ``cells`` holds the entries of ``vectors`` with numeric contract IDs. A wallet with too many contracts
    gets an empty array, and its pairs fall back to a shuffle aggregation.
    """
    wallet_key = [*vectors.scope, "wallet", *carried]
    empty_array = array().cast("array<long>")
    degree = (F.max("degree") if "degree" in cells.columns else count("*")).alias(
        "degree"
    )
    large_wallets = materialize(
        cells.groupBy(*wallet_key)
        .agg(degree)
        .filter(is_wide() | (col("degree") > MAX_CARRIED_CONTRACTS))
    )
    small_wallet_cells = (
        cells.join(large_wallets, wallet_key, "left_anti")
        if get_row_count(large_wallets)
        else cells
    )
    arrays = materialize(
        small_wallet_cells.groupBy(*wallet_key).agg(
            degree, collect_list("contract").alias("used")
        )
    )
    # No filter is pushed down onto a non-nullable array, so all consumers below reuse one shuffle.
    contract_ids = coalesce("used", empty_array).alias("used")
    rows = arrays.select(
        *wallet_key, "degree", contract_ids, explode("used").alias("contract")
    )
    if get_row_count(large_wallets):
        rows = rows.unionByName(
            cells.select(*wallet_key, "contract")
            .join(large_wallets, wallet_key)
            .withColumn("used", empty_array)
        )

    pair_cols = pair_columns(vectors, carried)
    cooccurrences = vectors.with_rows(rows).meetings().filter(predicate)
    intersections = cooccurrences.withColumn(
        "shared", prevent_inlining(array_intersect("used_1", "used_2"))
    )
    overlaps = intersections.filter("array_min(shared) = contract").selectExpr(
        *pair_cols, "bigint(size(shared)) AS n_common"
    )
    if not get_row_count(large_wallets):
        return overlaps
    return overlaps.union(
        cooccurrences.filter("size(used_1) = 0 OR size(used_2) = 0")
        .groupBy(*pair_cols)
        .count()
    )


def pair_columns(vectors: Vectors, carried: Sequence[str]) -> list[str]:
    """Return the columns of ``Vectors.meetings`` that are constant for a given wallet pair."""
    return [
        *vectors.scope,
        *[
            f"{name}_{side}"
            for name in ("wallet", "degree", *carried)
            for side in (1, 2)
        ],
    ]
