"""Filter noise from edges: weight outliers, hub contracts, blocked contracts and self-transfers.

Both thresholds are computed on the unfiltered edges, so the rules are independent of each other.
Values equal to a threshold are kept. Dropping a weight outlier does not affect the wallet's other edges.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
)

from walletkin.functions.addresses import AddressPacking
from walletkin.operators.edges import (
    contract_popularity,
    aggregate_wallet_activity,
    drop_null_addresses,
)
from walletkin.operators.percentiles import (
    validate_percentile,
    materialize_with_percentile,
    compute_quantiles,
)
from walletkin.operators.vectors import (
    EncodedVectors,
    Vectors,
    build_encoded_vectors,
    build_vectors,
    to_incidence,
)
from walletkin.workspace import (
    ADDRESS_CODEC,
    create_local_table,
    materialize,
    get_row_count,
)

# Address tables with up to this many rows fit within Spark's default broadcast threshold.
SMALL_TABLE_ROWS = 100_000
# Above this many contracts, even the top few percent may exceed the broadcast threshold.
MANY_CONTRACTS = 1_000_000
_MAX_LARGEST_HUBS = 10_000
_MAX_HUB_BYTES = 256


@dataclass(frozen=True)
class CleaningRules:
    """Which edges to remove. ``None`` or 0 turns a cut off; self-transfers always go.

    ``weight_percentile`` cuts edges by their weight and ``popularity_percentile`` contracts by
    their number of edges. ``blocked`` holds contracts to leave out, compared exactly: addresses,
    or a table with a ``to_address`` column.
    """

    weight_percentile: float | None = None
    popularity_percentile: float | None = None
    blocked: DataFrame | Collection[str] = ()

    def __post_init__(self):
        validate_percentile(self.weight_percentile)
        validate_percentile(self.popularity_percentile)
        if isinstance(self.blocked, str):
            raise TypeError("blocked takes a collection of addresses, not one string")

    def block_list(self, spark: SparkSession) -> DataFrame:
        """Return the non-null blocked addresses as a DataFrame with a ``to_address`` column."""
        if isinstance(self.blocked, DataFrame):
            return self.blocked.select("to_address").dropna()
        rows = [(address,) for address in self.blocked or () if address is not None]
        return create_local_table(spark, rows, "to_address string")

    def packed(self, spark: SparkSession, packing: AddressPacking) -> "CleaningRules":
        """Return equivalent rules for edges with packed addresses."""
        return replace(self, blocked=packing.pack(self.block_list(spark), "to_address"))


def exceeds_threshold(value: str, threshold: float | Column | None) -> Column:
    """Return whether column ``value`` exceeds ``threshold``, evaluating to false if either is null."""
    return (
        lit(False)
        if threshold is None
        else coalesce(col(value) > threshold, lit(False))
    )


def find_outliers(
    materialized_df: DataFrame, column: str, threshold: float | None
) -> DataFrame:
    """Return the rows of a materialized DataFrame that exceed a threshold, for use in a join.

    Spark estimates a filtered table at its unfiltered size. Outliers from a large table are therefore
    materialized separately, so that their actual size determines whether they are broadcast.
    """
    outliers = materialized_df.filter(exceeds_threshold(column, threshold))
    return (
        outliers
        if threshold is None or get_row_count(materialized_df) <= SMALL_TABLE_ROWS
        else materialize(outliers)
    )


def drop_self_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("from_address <> to_address")


def drop_heavy_edges(edges: DataFrame, threshold: float | None) -> DataFrame:
    return edges.filter(~exceeds_threshold("interactions_num", threshold))


def drop_contracts(edges: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the edges whose ``to_address`` is not in ``contracts``."""
    return edges.join(contracts, "to_address", "left_anti").select(*edges.columns)


def keep_contracts(edges: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the edges whose ``to_address`` is in ``contracts``."""
    return edges.join(contracts, "to_address", "left_semi").select(*edges.columns)


@dataclass(frozen=True)
class ProfiledEdges:
    """Materialized edges and the statistics needed to apply cleaning rules.

    ``hubs`` lists the contracts above the popularity threshold. Anti-joining this small list is cheaper
    than joining all allowed contracts, because a broadcast drops edges during the scan, before any
    shuffle. If the popularity cutoff is disabled, ``contracts`` is evaluated lazily.
    """

    edges: DataFrame
    contracts: DataFrame
    hubs: DataFrame
    block_list: DataFrame
    weight_threshold: float | None
    popularity_threshold: float | None

    @property
    def popularity(self) -> DataFrame:
        """Every contract's ``n_wallets`` before cleaning."""
        return self.contracts.select("to_address", "n_wallets")

    @property
    def _has_many_hubs(self) -> bool:
        return (
            self.popularity_threshold is not None
            and get_row_count(self.contracts) > MANY_CONTRACTS
        )

    def allowed_contracts(self) -> DataFrame:
        """Return the contracts that are neither hubs nor blocked, with their popularity."""
        return self._allowed(materialize(self.contracts)).select(
            "to_address", "n_wallets"
        )

    def kept_contracts(self) -> DataFrame:
        """Return the contracts that remain after cleaning, without another pass over the edges."""
        return self._allowed(self.contracts.filter("has_passing_edge")).select(
            "to_address"
        )

    def _allowed(self, contracts: DataFrame) -> DataFrame:
        return drop_contracts(
            contracts.filter(
                ~exceeds_threshold("n_wallets", self.popularity_threshold)
            ),
            self.block_list,
        )

    def kept(self) -> DataFrame:
        """Return the edges that pass every rule, preserving all columns."""
        filtered_edges = drop_heavy_edges(
            drop_self_edges(self.edges), self.weight_threshold
        )
        if self._has_many_hubs:
            filtered_edges = drop_contracts(
                filtered_edges, broadcast(self._largest_hubs())
            )
        return drop_contracts(
            filtered_edges, self.hubs.select("to_address").union(self.block_list)
        )

    def _largest_hubs(self) -> DataFrame:
        """Return the hubs that would skew a shuffle join, for use when the full list is too large to broadcast.

        At most ``n`` contracts can each have more than ``1/n`` of the edges, so the result is always under 3 MB.
        """
        is_hot_key = col("n_wallets") > get_row_count(self.edges) / _MAX_LARGEST_HUBS
        return self.hubs.filter(
            is_hot_key & (octet_length("to_address") <= _MAX_HUB_BYTES)
        ).select("to_address")

    def flagged(self) -> DataFrame:
        """Return all edges with the flags ``too_heavy``, ``too_popular``, ``blocked`` and ``self_edge``."""
        hubs = self.hubs.select("to_address", lit(True).alias("too_popular"))
        blocked = self.block_list.distinct().withColumn("blocked", lit(True))
        flagged_edges = self.edges.join(hubs, "to_address", "left").join(
            blocked, "to_address", "left"
        )
        return flagged_edges.select(
            *self.edges.columns,
            exceeds_threshold("interactions_num", self.weight_threshold).alias(
                "too_heavy"
            ),
            col("too_popular").isNotNull().alias("too_popular"),
            col("blocked").isNotNull().alias("blocked"),
            (col("from_address") == col("to_address")).alias("self_edge"),
        )

    def vectors(self) -> Vectors:
        """Build binary vectors from the cleaned edges. Address pairs must be unique, as after ``roll_up``."""
        return self.vectors_of(to_incidence(self.kept()))

    def vectors_of(self, cells: DataFrame) -> Vectors:
        """Build vectors from a subset of the cleaned edges, reusing the size bounds of the full set."""
        return build_vectors(
            self._reusable(cells), get_row_count(self.edges), self.popularity_threshold
        )

    def numbered_vectors(self) -> EncodedVectors:
        """Build ``vectors`` with integer-encoded addresses, for shuffle-heavy jobs."""
        return build_encoded_vectors(self._reusable(to_incidence(self.kept())))

    def _reusable(self, cells: DataFrame) -> DataFrame:
        """Materialize ``cells`` if cleaning needs a shuffle; otherwise recomputing them a few times is cheaper."""
        return materialize(cells, ADDRESS_CODEC) if self._has_many_hubs else cells


def screen(edges: DataFrame, rules: CleaningRules) -> ProfiledEdges:
    """Materialize ``edges`` (``from_address``, ``to_address``, ``interactions_num``) and compute both thresholds."""
    edges, weight_threshold = materialize_with_percentile(
        drop_null_addresses(edges), "interactions_num", rules.weight_percentile or None
    )
    is_valid_edge = expr("from_address <> to_address") & ~exceeds_threshold(
        "interactions_num", weight_threshold
    )
    contracts = contract_popularity(edges, has_passing_edge=bool_or(is_valid_edge))
    popularity_threshold = None
    if percent := rules.popularity_percentile:
        contracts, popularity_threshold = materialize_with_percentile(
            contracts, "n_wallets", percent
        )
    hubs = find_outliers(contracts, "n_wallets", popularity_threshold)
    block_list = rules.block_list(edges.sparkSession)
    return ProfiledEdges(
        edges, contracts, hubs, block_list, weight_threshold, popularity_threshold
    )


def clean(edges: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the edges that pass all cleaning rules."""
    return screen(edges, rules).kept()


def build_vectors_by_group(
    edges: DataFrame, group_cols: Sequence[str], rules: CleaningRules
) -> Vectors:
    """Build vectors for each group (e.g. each week), cleaning the edges with per-group thresholds."""
    edges = materialize(edges)
    popularity = materialize(contract_popularity(edges, group_cols), ADDRESS_CODEC)
    thresholds = compute_quantiles(
        _union_threshold_metrics(edges, popularity, rules, group_cols),
        [*group_cols, "measure"],
    )

    def join_thresholds(df: DataFrame, metric: str) -> DataFrame:
        return df.join(
            thresholds.filter(col("measure") == metric), list(group_cols), "left"
        )

    hubs = join_thresholds(popularity, "popularity").filter(
        exceeds_threshold("n_wallets", col("threshold"))
    )
    filtered_edges = join_thresholds(drop_self_edges(edges), "weight").filter(
        ~exceeds_threshold("interactions_num", col("threshold"))
    )
    non_hub_edges = filtered_edges.join(
        materialize(hubs.select(*group_cols, "to_address")),
        [*group_cols, "to_address"],
        "left_anti",
    )
    cells = to_incidence(
        drop_contracts(non_hub_edges, rules.block_list(edges.sparkSession)), group_cols
    )
    [max_popularity] = (
        thresholds.filter("measure = 'popularity'").agg(F.max("threshold")).first()
    )
    return build_vectors(
        materialize(cells, ADDRESS_CODEC),
        get_row_count(edges),
        max_popularity,
        scope=group_cols,
    )


def find_overactive_wallets(edges: DataFrame, percent: float) -> DataFrame:
    """Return the wallets whose total edge weight exceeds the given percentile across all wallets."""
    activity, threshold = materialize_with_percentile(
        aggregate_wallet_activity(edges), "total_weight", percent
    )
    return find_outliers(activity, "total_weight", threshold)


def _union_threshold_metrics(
    edges: DataFrame,
    popularity: DataFrame,
    rules: CleaningRules,
    group_cols: Sequence[str],
) -> DataFrame:
    """Union edge weights and contract popularity so that both thresholds can be computed in one pass."""

    def select_metric(
        df: DataFrame, metric: str, value_col: str, percent: float | None
    ) -> DataFrame:
        quantile = lit((percent or 0) / 100).alias("quantile")
        enabled_rows = df.filter(lit(bool(percent)))
        return enabled_rows.select(
            *group_cols,
            lit(metric).alias("measure"),
            col(value_col).alias("value"),
            quantile,
        )

    weights = select_metric(
        edges, "weight", "interactions_num", rules.weight_percentile
    )
    return weights.union(
        select_metric(
            popularity, "popularity", "n_wallets", rules.popularity_percentile
        )
    )
