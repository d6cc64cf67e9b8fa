"""Approximate quantiles and distinct counts from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from walletkin.functions.aggregates import total
from walletkin.operators.edges import contract_popularity, drop_null_addresses
from walletkin.period import Period
from walletkin.workspace import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches have 2**bits four-bit registers, and a standard error of
# 1.04 / sqrt(2**bits). Small sets use a sparse representation instead and are nearly exact.
POPULARITY_SKETCH_BITS = 13
NEIGHBOUR_SKETCH_BITS = 12


def estimate_thresholds(edges: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles, with bounded rank error, of ``weight`` and ``popularity``."""
    edges = materialize(edges.select("to_address", "interactions_num"))

    def estimate_percentiles(df: DataFrame, measure: str, column: str) -> DataFrame:
        quantiles = df.agg(
            percentile_approx(
                column, [pct / 100 for pct in percents], QUANTILE_ACCURACY
            ).alias("found")
        )
        exploded = quantiles.select(
            "found", posexplode(lit(list(percents))).alias("place", "pct")
        )
        return exploded.select(
            lit(measure).alias("measure"),
            "pct",
            get("found", "place").alias("estimate"),
        )

    weight_estimates = estimate_percentiles(edges, "weight", "interactions_num")
    return weight_estimates.union(
        estimate_percentiles(contract_popularity(edges), "popularity", "n_wallets")
    )


def _wallet_sketch(wallet_column: str, bits: int) -> Column:
    # Hash first: the sketch skips empty strings, but an empty address still counts as a wallet.
    return hll_sketch_agg(xxhash64(wallet_column), bits)


def daily_wallet_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the wallets for each ``date_`` and ``to_address``."""
    dated = drop_null_addresses(transactions).filter(col("date_").isNotNull())
    sketch = _wallet_sketch("from_address", POPULARITY_SKETCH_BITS)
    return dated.groupBy("date_", "to_address").agg(sketch.alias("sketch"))


def estimate_popularity(daily_sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate each contract's distinct wallets in a period, as ``est_wallets``, by merging daily sketches."""
    period_sketches = daily_sketches.filter(period.holds(col("date_")))
    return period_sketches.groupBy("to_address").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_wallets")
    )


def estimate_pair_count(cells: DataFrame) -> DataFrame:
    """Return one row with exact ``n_wallets`` and ``pair_work`` and the estimated ordered pair count, ``est_pairs``.

    A wallet's neighbours are the union of its contracts' wallets. Merging one sketch per contract
    estimates that union's cardinality at a cost linear in the edges (Boldi et al., WWW 2011).
    """
    cells = materialize(cells)
    contract_sketches = cells.groupBy("contract").agg(
        count("*").alias("popularity"),
        _wallet_sketch("wallet", NEIGHBOUR_SKETCH_BITS).alias("sketch"),
    )
    wallet_estimates = (
        cells.join(materialize(contract_sketches), "contract")
        .groupBy("wallet")
        .agg(
            F.max("popularity").alias("fewest"),
            F.sum("popularity").alias("most"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )
    return wallet_estimates.agg(
        count("*").alias("n_wallets"),
        total("most").alias("pair_work"),
        total(least(greatest("estimate", "fewest"), "most")).alias("est_pairs"),
    )
