"""Threshold similarity joins that avoid enumerating every overlapping pair.

With all contracts in one global order, two wallets that share enough of them must share one in the
prefixes of both lists (prefix filtering: Bayardo et al., WWW 2007; Xiao et al., WWW 2008). Only
those prefixes are joined. Each row includes the wallet's full list, so a pair is scored in the join
stage and emitted only for its first shared contract; candidate pairs are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count_if,
    floor,
    greatest,
    least,
    posexplode,
    size,
)

from walletkin.functions.evaluation import prevent_inlining
from walletkin.functions.scores import cosine_similarity, meets_cosine_threshold
from walletkin.operators.joins import with_side_suffix, tiled_join
from walletkin.operators.similarity import PAIR_KEY, compute_overlaps
from walletkin.operators.vectors import EncodedVectors, Vectors, is_wide
from walletkin.workspace import materialize_measured

# The maximum number of wallets for a contract to count as small.
SMALL_CONTRACT = 100
# Added before rounding a length down, so that floating-point error can only lengthen a prefix.
_EPSILON = 1e-6


def find_similar_pairs(
    vectors: EncodedVectors, threshold: float, min_degree: int = 1
) -> DataFrame:
    """Return the exact set of wallet pairs with cosine >= ``threshold`` and both degrees >= ``min_degree``.

    Rare contracts sort first, so a hub is a join key only for wallets that mostly use hubs.
    """
    eligible = vectors.with_rows(vectors.rows.filter(col("degree") >= min_degree))
    return vectors.with_addresses(_prefix_join(eligible, threshold), *PAIR_KEY)


def find_similar_id_pairs(vectors: EncodedVectors, threshold: float) -> DataFrame:
    """Return the exact set of id pairs ``wallet_1 < wallet_2`` with cosine >= ``threshold``.

    When all contracts are small, counting every overlap is cheaper than building prefixes.
    """
    if vectors.max_popularity <= SMALL_CONTRACT:
        return compute_overlaps(vectors, at_least=threshold).select(*PAIR_KEY)
    return _prefix_join(vectors, threshold).select(*PAIR_KEY)


def _prefix_join(vectors: Vectors, threshold: float) -> DataFrame:
    sets, metrics = materialize_measured(
        vectors.sets(col("popularity")), wide=count_if(is_wide())
    )
    # A matching pair shares at least `threshold` of the smaller wallet's contracts and `threshold**2` of the larger's.
    smaller = with_side_suffix(_explode_prefixes(sets, threshold), 1, ["contract"])
    larger = with_side_suffix(_explode_prefixes(sets, threshold**2), 2, ["contract"])
    pairs = (
        tiled_join(smaller, larger, ["contract"])
        .filter("degree_1 < degree_2 OR (degree_1 = degree_2 AND wallet_1 < wallet_2)")
        .filter(meets_cosine_threshold(threshold, "least(remaining_1, remaining_2)"))
        .withColumn(
            "shared", prevent_inlining(array_intersect("contracts_1", "contracts_2"))
        )
        .filter(col("shared")[0] == col("contract"))
        .withColumn("n_common", size("shared").cast("bigint"))
        .filter(meets_cosine_threshold(threshold))
    )
    output_columns = [
        least(*PAIR_KEY).alias("wallet_1"),
        greatest(*PAIR_KEY).alias("wallet_2"),
    ]
    output_columns += [col("n_common"), cosine_similarity().alias("similarity")]
    if not metrics["wide"]:
        return pairs.select(*output_columns)
    return pairs.select(*output_columns).union(
        _find_wide_pairs(vectors, threshold).select(*output_columns)
    )


def _explode_prefixes(sets: DataFrame, min_overlap_ratio: float) -> DataFrame:
    """Explode each wallet's prefix into rows; ``remaining`` counts its contracts from that position onwards."""
    prefix_length = (
        floor(col("degree") * (1 - min_overlap_ratio) + _EPSILON).cast("int") + 1
    )
    prefix = F.slice("contracts", 1, prefix_length)
    entries = sets.select("*", posexplode(prefix).alias("place", "contract"))
    return entries.withColumn("remaining", col("degree") - col("place")).drop("place")


def _find_wide_pairs(vectors: Vectors, threshold: float) -> DataFrame:
    """Find pairs with a wallet too wide for an array. Both need a high degree, so there are few candidates."""
    high_degree_rows = vectors.rows.filter(
        is_wide(col("degree") / threshold**2 + _EPSILON)
    )
    pairs = compute_overlaps(vectors.with_rows(high_degree_rows), at_least=threshold)
    return pairs.filter(is_wide(greatest("degree_1", "degree_2")))
