"""Behavioural segmentation of wallets, from one-time users to power users."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from walletkin.functions.aggregates import total
from walletkin.operators.edges import drop_null_addresses
from walletkin.sinks.versioned import VersionedTable
from walletkin.workspace import (
    create_local_table,
    materialize,
    materialize_measured,
    get_row_count,
)

FEATURES = ["n_contracts", "total_weight", "n_days"]
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def segment_wallets(
    transactions: DataFrame, root: str, n_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Assign each ``wallet`` a ``segment``, numbered from least to most active.

    Segments are k-means clusters of the log-transformed, standardised ``FEATURES``. Their centres
    are saved to ``root`` in both original and standardised units. Most wallets have duplicate
    feature vectors, so clustering runs on the distinct points, weighted by count.
    """
    spark = transactions.sparkSession
    activity = (
        drop_null_addresses(transactions)
        .groupBy(col("from_address").alias("wallet"))
        .agg(
            log1p(count_distinct("to_address")).alias("n_contracts"),
            log1p(greatest(total("tx_count"), lit(0))).alias("total_weight"),
            log1p(count_distinct("date_")).alias("n_days"),
        )
    )
    wallets, stats = materialize_measured(
        activity,
        means=array(*map(avg, FEATURES)),
        deviations=array(*map(stddev_pop, FEATURES)),
    )
    if not stats["rows"]:
        return wallets.select("wallet", lit(0).alias("segment"))
    scales = list(zip(FEATURES, stats["means"], stats["deviations"]))
    z_scores = [
        (
            (col(name) - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else lit(0.0)
        )
        for name, mean, stddev in scales
    ]

    points = wallets.groupBy(array(*z_scores).alias("point")).count()
    centres = sorted(
        _fit_cluster_centres(materialize(points), n_segments, seed), key=sum
    )
    rows = [
        (
            segment,
            centre,
            *[
                math.expm1(mean + value * stddev)
                for value, (_, mean, stddev) in zip(centre, scales)
            ],
        )
        for segment, centre in enumerate(centres)
    ]
    schema = "segment int, standardised array<double>, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    VersionedTable(spark, root).replace(create_local_table(spark, rows, schema))

    distances = array(
        *[
            sum((z - value) ** 2 for z, value in zip(z_scores, centre))
            for centre in centres
        ]
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return wallets.withColumn("distances", distances).select(
        "wallet", nearest.cast("int").alias("segment")
    )


def _fit_cluster_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    if get_row_count(points) <= k:
        return [row.point for row in points.take(k)]
    k_means = KMeans(k=k, weightCol="count", seed=seed, maxIter=60, tol=0.005)
    model = k_means.fit(points.withColumn("features", array_to_vector(col("point"))))
    return [centre.tolist() for centre in model.clusterCenters()]
