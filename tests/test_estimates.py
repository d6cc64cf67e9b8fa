"""Tests that approximate queries match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import connect, collect_rows
from walletkin.queries import estimates
from walletkin.queries.standard import IN_PERIOD, STANDARD_RUN_CTE


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, sql):
    return connect(folder).sql(f"WITH {STANDARD_RUN_CTE} {sql}").fetchall()


def test_approx_thresholds_are_within_rank_error(spark, folder):
    values_by_metric = {
        "weight": sorted(
            value
            for (value,) in run_exact_query(
                folder, "SELECT interactions_num FROM edges"
            )
        ),
        "popularity": sorted(
            value
            for (value,) in run_exact_query(folder, "SELECT n_wallets FROM popularity")
        ),
    }
    rows = collect_rows(estimates.approx_thresholds(spark, folder))
    assert len(rows) == 8
    for metric, pct, estimate in rows:
        sorted_values = values_by_metric[metric]
        target_rank = len(sorted_values) * pct / 100
        tolerance = len(sorted_values) / 1000 + 1
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_values, estimate) + tolerance
        )


def test_popularity_from_daily_sketches_is_within_tolerance(spark, folder):
    counts_sql = "SELECT to_address, count(DISTINCT from_address) AS n FROM tx_daily"
    expected = dict(
        run_exact_query(
            folder,
            f"{counts_sql} WHERE date_ {IN_PERIOD} AND to_address IS NOT NULL GROUP BY 1 HAVING n > 0",
        )
    )
    actual = dict(collect_rows(estimates.approx_contract_popularity(spark, folder)))
    assert actual == pytest.approx(expected, rel=0.05)


def test_approx_pair_count_is_within_tolerance(spark, folder):
    [(n_wallets, n_join_rows, n_pairs)] = run_exact_query(
        folder, "SELECT count(DISTINCT wallet_1), sum(n_common), count(*) FROM pairs"
    )
    assert collect_rows(estimates.approx_pair_count(spark, folder)) == [
        (n_wallets, n_join_rows, pytest.approx(n_pairs, rel=0.02))
    ]


def test_approx_similar_pairs_match_exact_pairs(spark, folder):
    similarity_filter = (
        "wallet_1 < wallet_2 AND 4 * n_common * n_common >= degree_1 * degree_2"
    )
    expected = {
        (u, v): s
        for u, v, s in run_exact_query(
            folder,
            f"SELECT wallet_1, wallet_2, similarity FROM pairs WHERE {similarity_filter}",
        )
    }
    rows = collect_rows(estimates.approx_similar_pairs(spark, folder))
    actual = {(u, v): score for u, v, score in rows}
    assert len(actual) == len(rows) == len(expected)
    assert actual == pytest.approx(expected)


def test_approx_neighbours_with_hubs_match_exact_top_k_scores(spark, folder):
    edges = run_exact_query(
        folder,
        "SELECT from_address, to_address FROM flagged WHERE NOT (blocked OR self_edge)",
    )
    contracts_by_wallet = brute_force.group(edges)
    wallets_by_contract = brute_force.invert_sets(contracts_by_wallet)
    score_ratios = []
    neighbours_by_wallet = brute_force.group(
        (u, (v, s))
        for u, v, s in collect_rows(
            estimates.approx_neighbours_with_hubs(spark, folder)
        )
    )
    for wallet, contracts in contracts_by_wallet.items():
        candidates = set().union(
            *(wallets_by_contract[contract] for contract in contracts)
        ) - {wallet}
        exact_scores = {
            candidate: brute_force.cosine_similarity(
                contracts, contracts_by_wallet[candidate]
            )
            for candidate in candidates
        }
        actual_scores = dict(neighbours_by_wallet.get(wallet, ()))
        assert len(actual_scores) == min(10, len(candidates))
        assert actual_scores == pytest.approx(
            {neighbour: exact_scores[neighbour] for neighbour in actual_scores}
        )
        score_ratios += (
            [sum(actual_scores.values()) / sum(sorted(exact_scores.values())[-10:])]
            if candidates
            else []
        )
    assert np.allclose(score_ratios, 1)
