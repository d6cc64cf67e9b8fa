"""Wallets as sparse binary vectors over contracts: the input of every similarity operator."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    when,
)

from walletkin.functions.addresses import AddressPacking
from walletkin.operators import joins
from walletkin.operators.groups import with_group_aggregates
from walletkin.workspace import materialize, materialize_measured, get_row_count

# The maximum number of contracts collected into one array. Wider wallets keep one row per contract.
MAX_SET_SIZE = 512


def is_wide(degree: Column | str = "degree") -> Column:
    """Check whether a wallet has too many contracts to collect into an array."""
    return (col(degree) if isinstance(degree, str) else degree) > MAX_SET_SIZE


@dataclass(frozen=True, kw_only=True)
class Vectors:
    """Sparse vectors with one row per ``wallet`` and ``contract``, including the wallet's ``degree``.

    The ``scope`` columns, such as a week, group the rows into independent sets of vectors.
    ``n_rows``, ``max_popularity`` and ``max_degree`` are optional upper bounds on the row count in
    total, per contract and per wallet. They let operators skip skew handling when hot keys cannot
    occur. ``cells`` holds the rows without their degrees, when those are cheaper to read.
    """

    rows: DataFrame
    n_rows: int | None = None
    max_popularity: float | None = None
    max_degree: int | None = None
    scope: tuple[str, ...] = ()
    cells: DataFrame | None = None

    @property
    def has_wide_wallets(self) -> bool:
        return self.max_degree is None or self.max_degree > MAX_SET_SIZE

    def stored(self) -> Self:
        """Materialize the vectors and collect size statistics, for operators that read them several times."""
        if self.max_degree is not None:
            return self
        rows, metrics = materialize_measured(
            self.rows, max_degree="coalesce(max(degree), 0)"
        )
        return replace(
            self.with_rows(rows),
            n_rows=metrics["rows"],
            max_degree=metrics["max_degree"],
        )

    def join_bound(self, n_other_rows: int, max_matches: float | None) -> float | None:
        """Bound the rows processed by a join with ``n_other_rows`` rows that each have up to ``max_matches`` matches."""
        if self.n_rows is None or max_matches is None:
            return None
        return max(self.n_rows + n_other_rows, n_other_rows * max_matches)

    def with_rows(self, rows: DataFrame) -> Self:
        """The same vectors with fewer rows or other columns."""
        return replace(self, rows=rows, cells=None)

    def restricted_to(self, wallets: DataFrame) -> Self:
        """Filter the vectors to those in ``wallets``, which has one row per ``wallet``."""
        return self.with_rows(self.rows.join(wallets, "wallet", "left_semi"))

    def sets(self, sort_key: Column | None = None) -> DataFrame:
        """Return one row per wallet with its ``degree`` and ``contracts`` array, which is null for wide wallets.

        If ``sort_key`` is given, the array is sorted by that expression, then by contract.
        """
        entry = (
            col("contract")
            if sort_key is None
            else struct(sort_key.alias("order"), "contract")
        )
        entries = collect_list(when(~is_wide(), entry))
        contracts = entries if sort_key is None else sort_array(entries)["contract"]
        return self.rows.groupBy(*self.scope, "wallet", "degree").agg(
            when(~is_wide(), contracts).alias("contracts")
        )

    def meetings(self) -> DataFrame:
        """One row per contract and ordered pair of its wallets, other columns ending in ``_1``, ``_2``.

        This is the sparse product of the matrix with its transpose before summing, so wallets that
        share nothing never meet.
        """
        return joins.self_join(
            self.rows, [*self.scope, "contract"], self.n_rows, self.max_popularity
        )

    def co_uses(self) -> DataFrame:
        """Self-join on wallet, returning one row per wallet and ordered pair of its contracts (cf. ``meetings``)."""
        return joins.self_join(
            self.rows, [*self.scope, "wallet", "degree"], self.n_rows, self.max_degree
        )


@dataclass(frozen=True, kw_only=True)
class EncodedVectors(Vectors):
    """Materialized vectors whose wallets and contracts are encoded as integer ids that preserve address order.

    Jobs that shuffle them repeatedly move 8 bytes instead of a full address. The rows also include
    the contract's ``popularity``. ``nodes`` is the lookup table: each ``address``, its ``is_wallet``
    flag, its row count ``size`` and its ``node`` id. Wallets and contracts never share an id.
    """

    nodes: DataFrame
    n_wallets: int

    def wallets(self) -> DataFrame:
        return self.nodes.filter("is_wallet").selectExpr(
            "node AS wallet", "size AS degree", "address"
        )

    def contracts(self) -> DataFrame:
        return self.nodes.filter("NOT is_wallet").selectExpr(
            "node AS contract", "size AS popularity", "address"
        )

    def with_addresses(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Decode columns of wallet or contract ids back into addresses."""
        column_order = rows.columns
        packing = AddressPacking.of(self.nodes, "address")
        node_filters = {"wallet": "is_wallet", "contract": "NOT is_wallet"}
        for column in columns:
            lookup = packing.pack(
                self.nodes.filter(node_filters.get(column, "true")), "address"
            )
            lookup = lookup.selectExpr(f"node AS {column}", "address AS _address")
            rows = (
                rows.join(lookup, column)
                .drop(column)
                .withColumnRenamed("_address", column)
            )
        return packing.unpack(rows, *columns).select(*column_order)

    def with_numbers(self, cells: DataFrame) -> DataFrame:
        """Encode the ``wallet`` and ``contract`` of ``cells`` as ids, dropping rows where either is unknown."""
        return _encode_cells(cells, self.nodes).select(*cells.columns)


def to_incidence(edges: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Edges as ``wallet`` and ``contract``, with no other columns than the ``carried`` ones."""
    return edges.selectExpr(
        *carried, "from_address AS wallet", "to_address AS contract"
    )


def compute_wallet_norms(cells: DataFrame) -> DataFrame:
    """Compute each wallet's ``degree`` and the L2 ``norm`` of its binary vector."""
    return (
        cells.groupBy("wallet")
        .agg(count("*").alias("degree"))
        .withColumn("norm", sqrt("degree"))
    )


def build_vectors(
    cells: DataFrame,
    n_rows: int | None = None,
    max_popularity: float | None = None,
    scope: Sequence[str] = (),
) -> Vectors:
    """Build vectors from distinct ``wallet`` and ``contract`` rows, passing through any other columns.

    ``n_rows`` is an upper bound on the row count. If omitted, the cells are materialized and counted first.
    """
    if n_rows is None:
        cells = materialize(cells)
        n_rows = get_row_count(cells)
    rows = with_group_aggregates(cells, [*scope, "wallet"], n_rows, degree=count("*"))
    return Vectors(
        rows=rows,
        n_rows=n_rows,
        max_popularity=max_popularity,
        scope=tuple(scope),
        cells=cells,
    )


def build_encoded_vectors(cells: DataFrame) -> EncodedVectors:
    """Build encoded vectors from distinct ``wallet`` and ``contract`` rows. A single sort assigns ids to both."""
    packing = AddressPacking.of(cells, "wallet", "contract")
    degrees = compute_node_degrees(packing.pack(cells, "wallet", "contract"), "address")
    sorted_nodes = packing.unpack(degrees, "address").orderBy("is_wallet", "address")
    nodes, metrics = materialize_measured(
        sorted_nodes.withColumn("node", monotonically_increasing_id()),
        n_wallets="count_if(is_wallet)",
        max_degree="coalesce(max(if(is_wallet, size, 0)), 0)",
        max_popularity="coalesce(max(if(is_wallet, 0, size)), 0)",
    )
    rows = materialize(_encode_cells(cells, nodes))
    return EncodedVectors(
        rows=rows,
        n_rows=get_row_count(rows),
        max_popularity=metrics["max_popularity"],
        max_degree=metrics["max_degree"],
        nodes=nodes,
        n_wallets=metrics["n_wallets"],
    )


def compute_node_degrees(cells: DataFrame, name: str) -> DataFrame:
    """Compute the degree (``size``) of each wallet and contract, keyed by ``is_wallet`` and the ``name`` column."""
    endpoints = cells.selectExpr(
        f"stack(2, true, wallet, false, contract) AS (is_wallet, {name})"
    )
    return endpoints.groupBy("is_wallet", name).agg(expr("count(*) AS size"))


def _encode_cells(cells: DataFrame, nodes: DataFrame) -> DataFrame:
    packing = AddressPacking.of(cells, "wallet", "contract")
    cells = packing.pack(cells, "wallet", "contract")
    nodes = packing.pack(nodes, "address")
    for column, node_filter, size_column in (
        ("wallet", "is_wallet", "degree"),
        ("contract", "NOT is_wallet", "popularity"),
    ):
        lookup = nodes.filter(node_filter).selectExpr(
            f"address AS {column}", "node", f"size AS {size_column}"
        )
        cells = (
            cells.join(lookup, column).drop(column).withColumnRenamed("node", column)
        )
    return cells
