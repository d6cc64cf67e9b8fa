from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm.embeddings import dedup, shards
from walletkin.llm.embeddings.dedup import group_near_duplicate_vectors
from walletkin.llm.embeddings.graph import ShardGraph, robust_prune
from walletkin.llm.embeddings.search import GraphSettings
from walletkin.workspace import materialize, release, new_scratch_path, scratch_scope

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.array([0.0, 0.1, 0.2, 0.3, -0.15])
    neighbours = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=3, alpha=1.2
    )
    assert neighbours[0].tolist() == [1, 4, -1]


@pytest.mark.parametrize("n_points", [1, 2, 75])
def test_pruning_matches_sequential_reference(n_points):
    points = l2_normalize(np.random.default_rng(2).normal(size=(n_points, 4)))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    for point, actual in enumerate(robust_prune(points, degree=10, alpha=1.2)):
        selected = []
        for candidate in np.argsort(distances[point])[1:]:
            if all(
                1.2 * distances[other, candidate] > distances[point, candidate]
                for other in selected
            ):
                selected.append(candidate)
        assert actual.tolist() == (selected + [-1] * 10)[:10]


def test_greedy_search_reaches_target_from_medoid():
    points = l2_normalize(np.random.default_rng(0).normal(size=(400, 8)))
    neighbours = robust_prune(points, degree=16, alpha=1.2)
    graph = ShardGraph(
        points, np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
    )
    assert np.mean(graph.greedy_search(points, 16)[:, 0] == np.arange(400)) > 0.98


def test_finds_near_duplicates_across_shards(clashing, monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(1)
    base_points = l2_normalize(rng.normal(size=(500, 16)))
    # Add pairs on both sides of the similarity threshold, a cluster larger than a shard, and exact duplicates.
    perturbed = base_points[:200] + rng.normal(scale=0.05, size=(200, 16))
    dense_cluster = base_points[300] + rng.normal(scale=0.03, size=(330, 16))
    points = np.vstack(
        [base_points, perturbed, dense_cluster, np.repeat(base_points[:2], 20, axis=0)]
    )
    labels = (rng.random(len(points)) < 0.1).astype(int)
    adjacency = (
        (l2_normalize(points) @ l2_normalize(points).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )

    vectors = clashing(
        zip(range(len(points)), points.tolist(), labels.tolist()), SCHEMA
    )
    result = (
        group_near_duplicate_vectors(vectors, settings=GraphSettings(shard_size=256))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (result.n_links.to_numpy() <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() >= 0.98 * adjacency.sum()
    assert 0.97 <= result.audit_recall.min() <= 1
    expected = plain.connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    assert all(
        expected[row.vec_id] == expected[row.component_id]
        for row in result.itertuples()
    )
    assert (
        np.mean(
            [expected[row.vec_id] == row.component_id for row in result.itertuples()]
        )
        > 0.99
    )


def test_shard_size_limit_holds_for_inseparable_vectors(table):
    collinear_rows = [(0, n, 1, [float(n), 0.0]) for n in range(1, 101)]
    nodes = table(
        collinear_rows, "space long, node long, copies long, vector array<double>"
    )
    members = shards.build_overlapping_shards(
        nodes, shard_size=48, overlap=2
    ).toPandas()
    assert members.groupby("shard").size().max() <= 48
    assert sorted(members[members.is_home].node) == list(range(1, 101))


def test_sharding_cleans_up_intermediate_vectors(spark, table, monkeypatch):
    monkeypatch.setattr(shards, "MAX_CLUSTERS", 8)
    points = np.random.default_rng(3).normal(size=(310, 8)).tolist()
    # One vector space fits in a single shard; the other is split at least twice.
    rows = [(int(node < 10), node, 1, point) for node, point in enumerate(points)]
    with scratch_scope(spark):
        nodes = materialize(
            table(rows, "space long, node long, copies long, vector array<double>")
        )
        sharded = shards.build_overlapping_shards(nodes, shard_size=48, overlap=2)
        release(nodes)
        members = sharded.toPandas()
        files = Path(urlparse(new_scratch_path(spark, "any")).path).parent.rglob(
            "part-*.parquet"
        )
        n_stored = sum(
            pq.read_metadata(file).num_rows
            for file in files
            if "vector" in pq.read_schema(file).names
        )
    assert n_stored == len(members) > 2 * len(rows)
    assert sorted(members[members.is_home].node) == list(range(len(rows)))


def test_handles_edge_case_vectors(clashing):
    nan, inf = float("nan"), float("inf")
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, inf],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1.0, 1.0], 0),
        (3, [1e300, 1e300], 0),
        (4, [1.0, 1.0], 1),
    ]
    rows += [(5, [1.0, 1.0], None), (6, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    rows += [(vec_id, vector, 0) for vec_id, vector in enumerate(singletons, 7)]
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(4, 7 + len(singletons))]
    assert_same_rows(
        group_near_duplicate_vectors(clashing(rows, SCHEMA)).drop("audit_recall"),
        expected,
    )


def test_duplicate_id_resolves_to_one_vector(clashing):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 0),
        (2, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
    ]
    first, duplicate, *others = (
        group_near_duplicate_vectors(clashing(rows, SCHEMA)).orderBy("vec_id").collect()
    )
    assert first == duplicate and first.n_links == 1
    assert sorted((row.n_links, row.kept) for row in others) == [(0, True), (1, False)]


def test_handles_empty_input(clashing):
    assert group_near_duplicate_vectors(clashing([], SCHEMA)).collect() == []


def test_raises_when_recall_audit_fails(clashing, monkeypatch):
    monkeypatch.setattr(dedup, "ATTEMPTS", 1)
    dense_cluster = 1 + np.random.default_rng(0).normal(scale=0.01, size=(60, 16))
    vectors = clashing(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(dense_cluster.tolist())],
        SCHEMA,
    )
    with pytest.raises(RuntimeError, match="audited links"):
        group_near_duplicate_vectors(
            vectors, settings=GraphSettings(degree=1, beam_width=1)
        )
