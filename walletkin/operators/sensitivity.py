"""Sensitivity of the served nearest neighbours to the percentiles used for cleaning."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, explode

from walletkin.operators.cleaning import CleaningRules, screen
from walletkin.operators.edges import EDGE_KEY, drop_null_addresses
from walletkin.operators.encoding import assign_dense_ids
from walletkin.operators.neighbours import nearest_neighbours
from walletkin.workspace import create_local_table, materialize, scratch_scope

_SCHEMA = (
    "weight_per_mille int, popularity_per_mille int, n_served bigint, n_lost bigint, n_gained bigint, "
    "mean_retained double"
)


def measure_neighbour_sensitivity(
    edges: DataFrame, baseline: CleaningRules, trials: Sequence[tuple[int, int]], k: int
) -> DataFrame:
    """Compare each trial's nearest neighbours with the baseline, returning one row per trial.

    A trial is a pair of weight and popularity quantiles, both in thousandths. Each row counts the
    wallets that have neighbours in the trial, only under the ``baseline`` rules, and only in the trial.
    ``mean_retained`` is the mean fraction of a wallet's baseline neighbours that the trial retains.
    """
    edges, baseline = _encode_addresses(edges, baseline)

    def compute_neighbours(rules: CleaningRules) -> DataFrame:
        return materialize(
            nearest_neighbours(screen(edges, rules).vectors(), k).select(
                "wallet", "neighbour"
            )
        )

    baseline_neighbours = compute_neighbours(baseline)
    rows = []
    for weight, popularity in trials:
        with scratch_scope(edges.sparkSession):
            trial_neighbours = compute_neighbours(
                replace(
                    baseline,
                    weight_percentile=weight / 10,
                    popularity_percentile=popularity / 10,
                )
            )
            rows.append(
                (
                    weight,
                    popularity,
                    *_compare_neighbours(baseline_neighbours, trial_neighbours),
                )
            )
    return create_local_table(edges.sparkSession, rows, _SCHEMA)


def _encode_addresses(
    edges: DataFrame, rules: CleaningRules
) -> tuple[DataFrame, CleaningRules]:
    """Encode the edges and rules with order-preserving integer ids, so trials do not shuffle addresses."""
    edges = materialize(drop_null_addresses(edges))
    ids = assign_dense_ids(
        edges.select(explode(array(*EDGE_KEY)).alias("address")), "address"
    )
    for name in EDGE_KEY:
        edges = (
            edges.join(ids.toDF(name, "_id"), name)
            .drop(name)
            .withColumnRenamed("_id", name)
        )
    blocked = ids.join(
        rules.block_list(edges.sparkSession).toDF("address"), "address", "left_semi"
    )
    return materialize(edges), replace(
        rules, blocked=materialize(blocked.selectExpr("entity_id AS to_address"))
    )


def _compare_neighbours(
    baseline_neighbours: DataFrame, trial_neighbours: DataFrame
) -> tuple:
    combined = baseline_neighbours.selectExpr(
        "wallet", "neighbour AS old", "NULL AS new"
    ).union(trial_neighbours.selectExpr("wallet", "NULL", "neighbour"))
    neighbour_lists = combined.groupBy("wallet").agg(
        collect_list("old").alias("old"), collect_list("new").alias("new")
    )
    return neighbour_lists.selectExpr(
        "count_if(size(new) > 0)",
        "count_if(size(new) = 0)",
        "count_if(size(old) = 0)",
        "avg(try_divide(size(array_intersect(old, new)), size(old)))",
    ).first()
