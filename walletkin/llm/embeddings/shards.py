"""Partition vectors into overlapping shards of bounded size by recursively clustering oversized shards."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, explode, expr, pmod, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from walletkin.llm.arrays import splitmix64
from walletkin.llm.embeddings.vectors import to_unit_vectors
from walletkin.workspace import materialize, release, get_row_count

MAX_CLUSTERS = 256
# Approximate number of vectors sampled to fit centroids when splitting a shard.
SAMPLE_ROWS = 8192
# Target number of rows per UDF call when a shard has many rows to assign or queries to run.
BLOCK_ROWS = 4096
_KMEANS_ITERATIONS = 8
# A clustering is degenerate if any cluster would receive more than this fraction of the vectors.
_MAX_CLUSTER_FRACTION = 0.9


def build_overlapping_shards(
    nodes: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Return one row per ``node`` and assigned ``shard``, with its ``vector``, ``copies`` and ``is_home`` flag.

    Every ``space`` starts as one shard. A shard with more than ``shard_size`` vectors is split by
    spherical k-means, and each vector is assigned to its ``overlap`` nearest clusters, so that similar
    vectors are rarely separated. Each node has exactly one home shard, reached by following the
    nearest cluster at every split.

    The result's lineage no longer depends on ``nodes``. Of the intermediate levels, only the completed
    shards stay materialised.
    """

    def fit_shard_model(sample: pa.Table) -> pa.Table:
        # Target half-full shards to leave room for skewed cluster sizes.
        n_clusters = min(
            math.ceil(2 * overlap * sample["count"][0].as_py() / shard_size),
            MAX_CLUSTERS,
        )
        centroids = _fit_centroids(
            to_unit_vectors(sample.sort_by("node")["vector"]), n_clusters, overlap
        )
        return pa.table(
            {"shard": sample["shard"][:1], "centroids": [centroids.tobytes()]}
        )

    def assign_block(rows: pa.Table, model: pa.Table) -> pa.Table:
        return _assign_to_shards(rows.drop_columns("block"), model, overlap)

    members = nodes.selectExpr(
        "space AS shard", "true AS is_home", "node", "copies", "vector"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in members.dtypes)
    completed_shards = []
    previous_level = []
    while get_row_count(
        oversized := materialize(
            members.groupBy("shard").count().where(col("count") > shard_size)
        )
    ):
        completed_shards.append(
            materialize(members.join(oversized, "shard", "left_anti"))
        )
        sample = members.join(oversized, "shard").where(
            pmod(xxhash64("shard", "node"), "count") < SAMPLE_ROWS
        )
        models = materialize(
            sample.groupBy("shard").applyInArrow(
                fit_shard_model, "shard long, centroids binary"
            )
        )
        members = materialize(
            cogroup_by_block(members, oversized, models).applyInArrow(
                assign_block, schema
            )
        )
        release(models, *previous_level)
        previous_level = [members]
    return reduce(DataFrame.unionByName, completed_shards, materialize(members))


def cogroup_by_block(
    rows: DataFrame, shard_counts: DataFrame, shared: DataFrame
) -> PandasCogroupedOps:
    """Split each shard's ``rows`` into bounded blocks and cogroup every block with all the shard's ``shared`` rows.

    Only shards listed in ``shard_counts`` are included.
    """
    block_counts = shard_counts.select(
        "shard", ceil(col("count") / BLOCK_ROWS).alias("n_blocks")
    )
    left = rows.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("node"), "n_blocks")
    )
    right = shared.join(block_counts, "shard").withColumn(
        "block", explode(expr("sequence(0, n_blocks - 1)"))
    )
    return _group_by_block(left).cogroup(_group_by_block(right))


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by shard and block, aliasing columns to avoid ambiguity when both cogroup sides share a source."""
    columns = [col(name).alias(name) for name in df.columns if name != "n_blocks"]
    return df.select(*columns).groupBy("shard", "block")


def _fit_centroids(points: np.ndarray, n_clusters: int, overlap: int) -> np.ndarray:
    """Fit unit centroids with spherical k-means, or return zeros if the points are too similar to split."""
    centroids = points[
        np.resize(np.random.default_rng(0).permutation(len(points)), n_clusters)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.eye(n_clusters)[(points @ centroids.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    max_cluster_size = np.bincount(
        _top_n_indices(points @ centroids.T, overlap).ravel()
    ).max()
    return (
        centroids
        if max_cluster_size <= _MAX_CLUSTER_FRACTION * len(points)
        else np.zeros_like(centroids)
    )


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    return np.argsort(scores, axis=1)[:, ::-1][:, :n]


def _assign_to_shards(rows: pa.Table, model: pa.Table, overlap: int) -> pa.Table:
    if not len(rows):
        return rows
    points = to_unit_vectors(rows["vector"])
    centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
        -1, points.shape[1]
    )
    child_shards = splitmix64(
        splitmix64(model["shard"].to_numpy())
        + np.arange(1, len(centroids) + 1, dtype=np.uint64)
    )
    if centroids.any():
        scores = points @ centroids.T
    else:
        scores = splitmix64(splitmix64(rows["node"].to_numpy())[:, None] + child_shards)
    replicas = rows.take(np.repeat(np.arange(len(rows)), overlap))
    is_home = replicas["is_home"].to_numpy() & (np.arange(len(replicas)) % overlap == 0)
    assignments = {
        "shard": child_shards[_top_n_indices(scores, overlap).ravel()].view(np.int64),
        "is_home": is_home,
    }
    return pa.table(
        {name: assignments.get(name, replicas[name]) for name in rows.column_names}
    )
