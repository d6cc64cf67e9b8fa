"""Estimate the cost of similarity scoring without running it.

A contract with ``n`` wallets produces ``n * n`` self-join rows; ``pair_work`` is the sum over contracts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    when,
)

from walletkin.functions.aggregates import alias_columns, total
from walletkin.operators.edges import EDGE_KEY, filter_by_period, drop_null_addresses
from walletkin.operators.percentiles import validate_percentile, compute_quantiles
from walletkin.period import Period
from walletkin.workspace import create_local_table, materialize


def estimate_cost_by_cutoff(
    popularity: DataFrame, per_mille: Sequence[int]
) -> DataFrame:
    """Estimate the retained data volume and scoring cost for each popularity cutoff in ``per_mille``."""
    for cutoff in per_mille:
        validate_percentile(cutoff / 10)
    popularity_by_cutoff = materialize(popularity.select("n_wallets")).withColumn(
        "per_mille", explode(lit(list(per_mille)))
    )
    return _estimate_scenario_costs(
        popularity_by_cutoff, "per_mille", per_mille, col("per_mille") / 1000
    ).drop("n_cut")


def estimate_cost_by_period_length(
    transactions: DataFrame,
    end_date: date,
    period_lengths: Sequence[int],
    percent: float,
) -> DataFrame:
    """Estimate the popularity threshold and scoring cost for each lookback period ending on ``end_date``.

    An address pair belongs to every period that includes its latest transaction date, so a single pass
    covers all periods.
    """
    validate_percentile(percent)
    recent_transactions = drop_null_addresses(
        filter_by_period(transactions, Period.ending(end_date, max(period_lengths)))
    )
    pairs = recent_transactions.groupBy(*EDGE_KEY).agg(
        datediff(lit(end_date), F.max("date_")).alias("age")
    )
    counts = [
        struct(lit(n).alias("n_days"), count_if(col("age") < n).alias("n_wallets"))
        for n in period_lengths
    ]
    popularity = (
        pairs.groupBy("to_address")
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )
    costs = _estimate_scenario_costs(
        materialize(popularity.filter(col("n_wallets") > 0)),
        "n_days",
        period_lengths,
        lit(percent / 100),
    )
    return costs.drop("n_contracts", "n_edges")


def _estimate_scenario_costs(
    popularity: DataFrame, scenario_col: str, scenarios: Sequence[int], quantile: Column
) -> DataFrame:
    n_wallets = col("n_wallets")
    thresholds = compute_quantiles(
        popularity.select(
            scenario_col, n_wallets.alias("value"), quantile.alias("quantile")
        ),
        [scenario_col],
    )
    within_threshold = n_wallets <= col("threshold")
    metrics = {
        "n_cut": count_if(~within_threshold),
        "n_contracts": count_if(within_threshold),
        "n_edges": total(n_wallets, within_threshold),
        "max_popularity": F.max(when(within_threshold, n_wallets)),
        "pair_work": total(n_wallets * n_wallets, within_threshold),
    }
    costs = (
        popularity.join(thresholds, scenario_col)
        .groupBy(scenario_col, "threshold")
        .agg(*alias_columns(metrics))
    )
    all_scenarios = create_local_table(
        popularity.sparkSession,
        [(value,) for value in scenarios],
        f"{scenario_col} int",
    )
    return all_scenarios.join(costs, scenario_col, "left").fillna(0, list(metrics))


def find_cap_within_budget(popularity: DataFrame, work_per_edge: int) -> DataFrame:
    """Find the highest popularity cap whose ``pair_work`` is at most ``work_per_edge`` times the total edge count.

    The running sum is over distinct popularity values. ``E`` edges yield fewer than ``sqrt(2 * E)`` of
    these (under 1.5 million for a trillion edges), so the unpartitioned window fits in a single task.
    """
    histogram = (
        popularity.groupBy("n_wallets")
        .count()
        .withColumn("edges", col("n_wallets") * col("count"))
    )
    cumulative_window = Window.orderBy("n_wallets")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = histogram.withColumns(
        {
            # Cast to decimal because squaring the popularity of the largest hubs can overflow a bigint.
            "work": F.sum(col("edges").cast("decimal(19,0)") * col("n_wallets")).over(
                cumulative_window
            ),
            "budget": F.sum("edges").over(global_window) * work_per_edge,
        }
    )
    within_budget = col("work") <= col("budget")
    return histogram.agg(
        F.max("budget").alias("budget"),
        F.max(when(within_budget, col("n_wallets"))).alias("popularity_cap"),
        F.max(when(within_budget, col("work"))).cast("bigint").alias("pair_work"),
        total("edges", within_budget).alias("n_edges"),
        total("count", ~within_budget).alias("n_cut"),
    ).fillna(0)
