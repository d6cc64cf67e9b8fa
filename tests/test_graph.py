"""Tests for the graph jobs against brute-force reference implementations."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations
from math import comb

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, connect, collect_rows
from walletkin import CleaningRules
from walletkin.graph import communities
from walletkin.graph.centrality import centrality
from walletkin.graph.communities import detect_communities
from walletkin.graph.components import (
    connected_components,
    assign_group_ids,
    similarity_clusters,
)
from walletkin.graph.core import bipartite_core
from walletkin.graph.distances import shortest_hop_distances
from walletkin.graph.scripted_groups import detect_scripted_groups
from walletkin.graph.triangles import count_triangles
from walletkin.operators.vectors import build_encoded_vectors
from walletkin.queries.edges import CLEAN_INTERACTIONS_SQL
from walletkin.sources.dataset import SCHEMAS

SETS = brute_force.make_skewed_sets()


def to_incidence_matrix(sets):
    contracts = sorted(brute_force.invert_sets(sets))
    return np.array(
        [[contract in used for contract in contracts] for used in sets.values()],
        dtype=float,
    )


def expected_centrality(sets):
    linked_sets = {wallet: sets[wallet] for wallet in brute_force.links(sets)}
    normalized = to_incidence_matrix(linked_sets) / np.sqrt(
        to_incidence_matrix(linked_sets).sum(axis=1, keepdims=True)
    )
    weights = normalized @ normalized.T - np.eye(len(linked_sets))
    scores = np.linalg.solve(
        np.eye(len(linked_sets)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(linked_sets), 0.15),
    )
    return dict(zip(linked_sets, scores))


def expected_recursive_scores(sets, depth):
    matrix = to_incidence_matrix(sets)
    weights = matrix / np.sqrt(matrix.sum(axis=1, keepdims=True) * matrix.sum(axis=0))
    transitions = [
        weights.T if remaining % 2 else weights for remaining in reversed(range(depth))
    ]
    scores = np.eye(transitions[0].shape[1])
    for transition in transitions:
        scores = 0.8 * transition @ scores @ transition.T
        np.fill_diagonal(scores, 1)
    return {
        (u, v): scores[i, j]
        for i, u in enumerate(sets)
        for j, v in enumerate(sets)
        if scores[i, j]
    }


def test_connected_components_handle_long_chains_and_large_stars(table, either_size):
    chain = random.Random(0).sample(range(200), 200)
    pairs = [*zip(chain, chain[1:]), *[(1000, leaf) for leaf in range(500, 600)]]
    clusters = assign_group_ids(
        connected_components(table(pairs, "wallet_1 bigint, wallet_2 bigint")),
        "cluster",
    )
    expected = [(node, 0, 200) for node in chain] + [
        (node, 500, 101) for node in [1000, *range(500, 600)]
    ]
    assert_same_rows(clusters, expected)


def test_triangle_counts_with_hubs_and_identical_wallets(cells, as_if_huge):
    sets = SETS | {
        f"{name}/{n}": used
        for i, (name, used) in enumerate(SETS.items())
        for n in range(i % 4)
    }
    adjacency = brute_force.links(sets, 0.5)
    expected = []
    for wallet, neighbors in adjacency.items():
        is_closed = [v in adjacency[u] for u, v in combinations(neighbors, 2)]
        expected.append(
            (
                wallet,
                len(neighbors),
                sum(is_closed),
                sum(is_closed) / max(len(is_closed), 1),
            )
        )
    assert_same_rows(count_triangles(build_encoded_vectors(cells(sets)), 0.5), expected)


def test_identical_wallets_avoid_pairwise_expansion(cells):
    # Enumerating all pairs of identical wallets would produce over a billion links.
    n_identical = 50_000
    vectors = build_encoded_vectors(
        cells(
            {f"w{n}": "ab" for n in range(n_identical)} | {"near": "abc", "loner": "z"}
        )
    )
    triangles = (
        count_triangles(vectors, 0.5)
        .groupBy("n_links", "n_triangles", "clustering")
        .count()
    )
    assert_same_rows(
        triangles, [(n_identical, comb(n_identical, 2), 1.0, n_identical + 1)]
    )
    clusters = (
        similarity_clusters(vectors, 0.7).groupBy("cluster_id", "cluster_size").count()
    )
    assert_same_rows(
        clusters, [("near", n_identical + 1, n_identical + 1), ("loner", 1, 1)]
    )


def test_centrality_of_star_graph(cells, as_if_huge):
    sets = {"centre": set("abcdefgh"), "loner": {"z"}} | {
        f"leaf {name}": {name} for name in "abcdefgh"
    }
    actual = dict(collect_rows(centrality(build_encoded_vectors(cells(sets)))))
    assert actual == pytest.approx(expected_centrality(sets), rel=0.01)


def test_two_bridged_cliques_form_two_communities(cells, as_if_huge):
    sets = (
        {f"a{n}": set("pq") for n in range(4)}
        | {f"b{n}": set("xy") for n in range(4)}
        | {"loner": {"z"}}
    )
    sets |= {"a3": set("pq-"), "b3": set("xy-")}
    expected = [(wallet, wallet[0] + "0", 4) for wallet in sets if wallet != "loner"]
    assert_same_rows(detect_communities(build_encoded_vectors(cells(sets))), expected)


def test_community_detection_iterates_until_convergence(cells, monkeypatch):
    # Stub a step that improves for 25 iterations and merges the two wallets only in the last of them.
    steps = iter(
        [*((n, "wallet") for n in range(24)), (24, "0L"), (25, "0L"), (25, "0L")]
    )

    def fake_move(links, members, total_weight):
        share, label = next(steps)
        return members.selectExpr(
            "wallet", "strength", f"{label} AS label", f"{share} / 100 AS old_share"
        )

    monkeypatch.setattr(communities, "_move", fake_move)
    actual = detect_communities(build_encoded_vectors(cells({"a": "x", "b": "x"})))
    assert_same_rows(actual, [("a", "a", 2), ("b", "a", 2)])
    assert next(steps, None) is None


@pytest.mark.parametrize("max_moved_share", [0, 1])
def test_large_graph_path_finds_same_communities_without_scanning_links(
    cells, monkeypatch, request, max_moved_share
):
    sets = {
        f"w{n}": {f"c{n // 4}", f"d{n // 7}", f"e{n * n % 23}"} for n in range(48)
    } | {"loner": {"z"}}
    vectors = build_encoded_vectors(cells(sets))
    expected = collect_rows(detect_communities(vectors))
    monkeypatch.setattr("walletkin.operators.joins.ROWS_PER_TASK", 500)
    monkeypatch.setattr("walletkin.graph.pulls.MAX_MOVED_SHARE", max_moved_share)
    plans = request.getfixturevalue("written_plans")
    assert_same_rows(detect_communities(vectors), expected)
    assert not any("wallet_2:bigint" in plan for plan in plans)


def test_bipartite_core_prunes_chain_and_keeps_cycle(table, either_size):
    cycle = [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")]
    chain = [(f"w{n}", f"c{n + step}") for n in range(5) for step in (0, 1)] + [
        ("a", "c0")
    ]
    assert_same_rows(
        bipartite_core(
            table(cycle + chain, "from_address string, to_address string"), 2, 2
        ),
        cycle,
    )


def test_hop_distances_are_empty_for_unknown_sources(table, cells):
    sources = table([("unknown",), (None,)], "address string")
    assert (
        collect_rows(
            shortest_hop_distances(sources, build_encoded_vectors(cells(SETS)), 0.5)
        )
        == []
    )


def test_scripted_groups_require_synchronized_activity_on_shared_contracts(table):
    start = date(2024, 1, 1)
    loaded_at = datetime(2024, 6, 1)

    def make_history(wallet, contracts, delay):
        return [
            (start + timedelta(delay + n), wallet, contract, 2, loaded_at)
            for n, contract in enumerate(contracts)
        ]

    rows = [(None, "daily 0", None, None, loaded_at)]
    for member in range(4):
        rows += make_history(f"daily {member}", "abcde", 0) + make_history(
            f"fan {member}", "abcde", 10 + 10 * member
        )
        rows += make_history(f"live {member}", "vwxyz", 10 * member) + make_history(
            f"couple {member % 2}", "klmno", 0
        )
    calls = [
        (
            f"{member}{contract}",
            loaded_at + timedelta(hours=n, seconds=15 * member),
            f"live {member}",
            contract,
            loaded_at,
        )
        for member in range(3)
        for n, contract in enumerate("vwx")
    ]
    groups = detect_scripted_groups(
        table(rows, SCHEMAS["tx_daily"]),
        table(calls, SCHEMAS["tx_feed"]),
        CleaningRules(),
    )
    expected = [(f"daily {n}", "daily 0", 4) for n in range(4)] + [
        (f"live {n}", "live 0", 3) for n in range(3)
    ]
    assert_same_rows(groups.select("wallet", "group_id", "group_size"), expected)
