"""Find groups of wallets that use exactly the same contracts."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, xxhash64

from walletkin.operators.joins import prepare_lookup_table
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import materialize, get_row_count


def find_identical_groups(cells: DataFrame) -> DataFrame:
    """Return wallets whose contract set matches another's, with ``group_id``, ``group_size`` and ``n_contracts``.

    Wallets are grouped by a fingerprint computed as a regular aggregate, which avoids collecting sets
    or comparing wallets pairwise. The groups are then verified against the actual contracts. On a hash
    collision, the grouping is retried with a different seed.
    """
    cells = materialize(cells)
    for attempt in count():
        group_cols = ["n_contracts", "fingerprint"]
        fingerprints = materialize(
            cells.groupBy("wallet").agg(
                F.count("*").alias("n_contracts"),
                _fingerprint(attempt).alias("fingerprint"),
            )
        )
        groups = fingerprints.groupBy(*group_cols).agg(
            F.min("wallet").alias("group_id"), F.count("*").alias("group_size")
        )
        members = fingerprints.join(
            prepare_lookup_table(
                groups.filter("group_size > 1"), get_row_count(fingerprints)
            ),
            group_cols,
        )
        members = materialize(
            members.select("wallet", "group_id", "group_size", "n_contracts")
        )
        if _all_groups_identical(members, cells):
            return members


def deduplicate_vectors(vectors: EncodedVectors) -> tuple[EncodedVectors, DataFrame]:
    """Return the deduplicated vectors and a mapping from each duplicate ``wallet`` to its ``leader``.

    The leader is the one wallet retained per contract set. Duplicates have similarity 1 with each other
    and identical scores against all other wallets, so their pairs need not be enumerated.
    """
    duplicates = (
        find_identical_groups(vectors.rows)
        .filter("wallet <> group_id")
        .selectExpr("wallet", "group_id AS leader")
    )
    return (
        vectors.with_rows(vectors.rows.join(duplicates, "wallet", "left_anti")),
        duplicates,
    )


def _fingerprint(attempt: int) -> Column:
    """Return an order-independent 128-bit hash of the contracts, seeded by ``attempt``."""
    return struct(
        *[
            bit_xor(xxhash64(lit(2 * attempt + seed_offset), "contract"))
            for seed_offset in (0, 1)
        ]
    )


def _all_groups_identical(members: DataFrame, cells: DataFrame) -> bool:
    """Return whether every contract in each group is used by all of the group's members."""
    usage_counts = (
        cells.join(members, "wallet")
        .groupBy("group_id", "group_size", "contract")
        .count()
    )
    return usage_counts.filter(col("count") != col("group_size")).isEmpty()
