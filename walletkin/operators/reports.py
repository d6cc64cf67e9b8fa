"""Reports on a run: hub contracts, the impact of cleaning rules and the score distribution."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from walletkin.functions.aggregates import total
from walletkin.functions.scores import cosine_bucket
from walletkin.operators.cleaning import ProfiledEdges, find_overactive_wallets
from walletkin.operators.edges import contract_popularity
from walletkin.operators.ranking import number_rows, top_k_per_group
from walletkin.operators.similarity import PAIR_KEY, symmetrise_pairs, compute_overlaps
from walletkin.operators.vectors import Vectors
from walletkin.workspace import materialize

# Maps each optional cleaning rule to the flag column that marks the edges it removes.
_RULE_TO_REASON = {
    "weight_cut": "too_heavy",
    "popularity_cut": "too_popular",
    "block_list": "blocked",
}
_REMOVAL_REASONS = [*_RULE_TO_REASON.values(), "self_edge"]
_IS_REMOVED = " OR ".join(_REMOVAL_REASONS)


def _popularity_order() -> list[Column]:
    return [desc("n_wallets"), asc("to_address")]


def rank_by_popularity(popularity: DataFrame) -> DataFrame:
    """Add a ``rank_no`` to every contract, starting at 1 for the most popular."""
    return number_rows(popularity, _popularity_order(), "rank_no", start=1)


def get_most_popular(popularity: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of ``rank_by_popularity`` without a full sort."""
    top = popularity.orderBy(*_popularity_order()).limit(k)
    return top.withColumn(
        "rank_no",
        row_number().over(Window.orderBy(*_popularity_order())).cast("bigint"),
    )


def _scored_pairs(vectors: Vectors) -> DataFrame:
    return (
        vectors.meetings().filter("wallet_1 <= wallet_2").select(*PAIR_KEY).distinct()
    )


def summarise_run(profiled: ProfiledEdges) -> DataFrame:
    """Return one row with both thresholds and the counts of wallets, contracts and ordered pairs."""
    entity_kinds = _scored_pairs(profiled.vectors()).selectExpr(
        "if(wallet_1 = wallet_2, 'wallet', 'pair') AS kind"
    )
    return entity_kinds.union(profiled.kept_contracts().selectExpr("'contract'")).agg(
        lit(profiled.weight_threshold).cast("double").alias("weight_threshold"),
        lit(profiled.popularity_threshold).cast("double").alias("popularity_threshold"),
        expr("count_if(kind = 'wallet') AS n_wallets"),
        expr("count_if(kind = 'contract') AS n_contracts"),
        expr("count_if(kind = 'wallet') + 2 * count_if(kind = 'pair') AS n_pairs"),
    )


def count_neighbours(vectors: Vectors) -> DataFrame:
    """Count the other wallets that each scored ``wallet`` is paired with."""
    pairs = symmetrise_pairs(_scored_pairs(vectors))
    return pairs.groupBy(col("wallet_1").alias("wallet")).agg(
        (count("*") - 1).alias("n_neighbours")
    )


def score_histogram(vectors: Vectors, n_buckets: int = 20) -> DataFrame:
    """Count unordered pairs in ``n_buckets`` equal-width score buckets, with the cumulative count at or above each."""
    histogram = (
        compute_overlaps(vectors)
        .groupBy(cosine_bucket(n_buckets).alias("bucket"))
        .count()
    )
    counts = histogram.agg(
        expr("map_from_entries(collect_list(struct(bucket, count))) AS counts")
    )
    return counts.selectExpr(
        "counts", f"explode(sequence(1, {n_buckets})) AS bucket"
    ).selectExpr(
        "bucket",
        "coalesce(counts[bucket], 0) AS n_pairs",
        "aggregate(map_values(map_filter(counts, (b, n) -> b >= bucket)), 0L, (sum, n) -> sum + n) AS n_from_here",
    )


def find_removed_edges(profiled: ProfiledEdges) -> DataFrame:
    """Return the edges removed by cleaning, with a flag for each removal reason."""
    return profiled.flagged().filter(_IS_REMOVED)


def find_unscored_wallets(profiled: ProfiledEdges) -> DataFrame:
    """Return the wallets that have no score because all their edges were removed, with removal counts per rule."""
    counts = [count_if(reason).alias(f"n_{reason}") for reason in _REMOVAL_REASONS]
    wallets = profiled.flagged().groupBy(col("from_address").alias("wallet"))
    wallets = wallets.agg(
        count("*").alias("n_edges"),
        *counts,
        expr(f"bool_and({_IS_REMOVED}) AS unscored"),
    )
    return wallets.filter("unscored").drop("unscored")


def find_bot_contracts(
    profiled: ProfiledEdges, percent: float, min_bots: int, min_share: float
) -> DataFrame:
    """Return the allowed contracts that are used largely by wallets above a percentile of total weight.

    These contracts pass the popularity filter but make unrelated bots appear similar.
    """
    bots = find_overactive_wallets(profiled.edges, percent)
    bot_counts = contract_popularity(
        profiled.edges.join(bots, "from_address", "left_semi")
    ).toDF("to_address", "n_bots")
    return (
        profiled.allowed_contracts()
        .join(bot_counts, "to_address")
        .withColumn("bot_share", col("n_bots") / col("n_wallets"))
        .filter((col("n_bots") >= min_bots) & (col("bot_share") >= min_share))
    )


def measure_block_list_impact(profiled: ProfiledEdges) -> DataFrame:
    """Count the incoming edges of each block-list entry, and how many of them no other rule would remove."""
    only_blocked = ~(col("too_heavy") | col("too_popular") | col("self_edge"))
    impact = (
        profiled.flagged()
        .filter("blocked")
        .groupBy("to_address")
        .agg(
            count("*").alias("n_edges"),
            total("interactions_num").alias("total_weight"),
            count_if(only_blocked).alias("n_decisive"),
        )
    )
    return profiled.block_list.distinct().join(impact, "to_address", "left").fillna(0)


def compare_rule_combinations(profiled: ProfiledEdges) -> DataFrame:
    """Summarise the data retained under each of the eight combinations of the three optional rules.

    Edges are pre-aggregated to eight counts per wallet and per contract before the shuffle.
    """
    edges = profiled.flagged().filter(~col("self_edge"))
    combinations = list(product([False, True], repeat=len(_RULE_TO_REASON)))

    def passes_rules(combination: tuple[bool, ...]) -> Column:
        condition = lit(True)
        for flag, enabled in zip(_RULE_TO_REASON.values(), combination, strict=True):
            condition = condition & ~col(flag) if enabled else condition
        return condition

    def count_retained_edges(address_col: str) -> DataFrame:
        counts = [
            count_if(passes_rules(combination)).alias(f"kept_{index}")
            for index, combination in enumerate(combinations)
        ]
        return (
            edges.groupBy(address_col)
            .agg(lit(address_col == "to_address").alias("is_contract"), *counts)
            .drop(address_col)
        )

    def build_summary(index: int) -> Column:
        n_retained = col(f"kept_{index}")
        is_contract = col("is_contract")
        return struct(
            *[
                lit(enabled).alias(name)
                for name, enabled in zip(
                    _RULE_TO_REASON, combinations[index], strict=True
                )
            ],
            total(n_retained, is_contract).alias("n_edges"),
            count_if(~is_contract & (n_retained > 0)).alias("n_wallets"),
            count_if(is_contract & (n_retained > 0)).alias("n_contracts"),
            total(n_retained * n_retained, is_contract).alias("pair_work"),
        )

    summaries = array(*map(build_summary, range(len(combinations)))).alias("rows")
    return (
        count_retained_edges("from_address")
        .union(count_retained_edges("to_address"))
        .agg(summaries)
        .select(inline("rows"))
    )


def describe_overactive_wallets(edges: DataFrame, percent: float) -> DataFrame:
    """Return the wallets above a percentile of total weight, each with its highest-weight edge."""
    edges = materialize(edges)
    overactive_edges = edges.join(
        find_overactive_wallets(edges, percent), "from_address"
    )
    top_edges = top_k_per_group(
        overactive_edges, ["from_address"], [desc("interactions_num"), "to_address"], 1
    )
    return top_edges.select(
        col("from_address").alias("wallet"),
        "total_weight",
        "n_contracts",
        col("to_address").alias("top_contract"),
        col("interactions_num").alias("top_weight"),
    )
