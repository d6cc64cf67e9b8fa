"""Tests for the similarity operators against brute force, on the code paths for small and for large, skewed data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from walletkin import CleaningRules, screen, similarity_matrix
from walletkin.operators import identical, joins
from walletkin.operators.association import mine_association_rules
from walletkin.operators.lookups import find_lookalikes, score_given_pairs
from walletkin.operators.recommendations import recommend_top_contracts
from walletkin.operators.reports import score_histogram
from walletkin.operators.similarity import pairs_with_shared_contracts
from walletkin.operators.threshold_join import find_similar_pairs
from walletkin.operators.vectors import build_encoded_vectors, build_vectors

RAW_SETS = brute_force.make_skewed_sets()
# Cleaning always removes self-edges.
SETS = {wallet: contracts - {wallet} for wallet, contracts in RAW_SETS.items()}
SCORES = brute_force.scores(SETS)

random_sets = st.dictionaries(
    st.text(max_size=2), st.sets(st.sampled_from("abcdefg"), min_size=1), max_size=12
)


@pytest.fixture
def screening(cells, either_size):
    edges = (
        cells(RAW_SETS)
        .toDF("from_address", "to_address")
        .withColumn("interactions_num", lit(1))
    )
    return screen(edges, CleaningRules())


@given(sets=random_sets)
def test_similarity_matrix_matches_brute_force(cells, sets):
    assert_same_rows(
        similarity_matrix(build_vectors(cells(sets))), brute_force.score_rows(sets)
    )


def test_similarity_matrix_with_hubs_and_high_degree_wallets(screening):
    assert_same_rows(
        similarity_matrix(screening.vectors()), brute_force.score_rows(SETS)
    )


def test_similarity_self_join_reuses_shuffle_exchange(cells, capsys):
    scores = similarity_matrix(build_vectors(cells(SETS), max_popularity=100))
    scores.collect()
    scores.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("hub", "hub_join"),
    [
        ("hub", "BroadcastHashJoin [to_address"),
        ("too long to broadcast" * 20, "SortMergeJoin(skew=true) [to_address"),
    ],
    ids=["dropped in the scan", "split"],
)
def test_hot_keys_use_broadcast_or_skew_joins(
    spark, as_if_huge, configure, monkeypatch, capsys, hub, hub_join
):
    monkeypatch.setattr(joins, "TILE_ROWS", 100)
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    edges = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', concat('w', id)) AS from_address",
        f"if(id % 3 = 1, '{hub}', concat('c', id)) AS to_address",
        "1 AS interactions_num",
    )
    screening = screen(edges, CleaningRules(popularity_percentile=99))
    cleaned = screening.kept()
    scores = similarity_matrix(screening.vectors())
    assert (len(cleaned.collect()), len(scores.collect())) == (20_000, 10_001)
    cleaned.explain()
    assert hub_join in capsys.readouterr().out
    scores.explain()
    assert "SortMergeJoin(skew=true) [wallet" in capsys.readouterr().out


@pytest.mark.parametrize(("threshold", "min_degree"), [(0.5, 1), (0.8, 3), (1, 1)])
def test_prefix_filter_has_no_false_negatives(screening, threshold, min_degree):
    expected = [
        (u, v, len(SETS[u] & SETS[v]), score)
        for (u, v), score in SCORES.items()
        if u < v
        and score >= threshold - 1e-12
        and min(len(SETS[u]), len(SETS[v])) >= min_degree
    ]
    assert_same_rows(
        find_similar_pairs(screening.numbered_vectors(), threshold, min_degree),
        expected,
    )


def test_finds_pairs_overlapping_only_in_suffix_of_long_contract_lists(cells):
    sets = {
        wallet: {f"{owner}{n}" for owner in (wallet, "both") for n in range(40)}
        for wallet in "ab"
    }
    assert_same_rows(
        find_similar_pairs(build_encoded_vectors(cells(sets)), 0.5),
        [("a", "b", 40, 0.5)],
    )


def test_histogram_assigns_boundary_scores_to_lower_bucket(cells):
    sets = {"a": set("xy"), "b": set("yz"), "c": set("klm"), "d": set("klm")}
    histogram = collect_rows(score_histogram(build_vectors(cells(sets))))
    assert [row for row in sorted(histogram) if row[1]] == [(10, 1, 2), (20, 1, 1)]


def test_similar_pairs_list_exactly_their_shared_contracts(screening):
    similar_pairs = [
        (u, v)
        for u, neighbors in brute_force.links(SETS, 0.5).items()
        for v in neighbors
        if u < v
    ]
    expected = [
        (u, v, SCORES[u, v], sorted(SETS[u] & SETS[v])) for u, v in similar_pairs
    ]
    assert_same_rows(pairs_with_shared_contracts(screening.vectors(), 0.5), expected)


def test_given_pairs_score_zero_when_disjoint_and_null_when_unknown(table, screening):
    pairs = list(combinations([*SETS, "unknown"], 2))
    expected = [
        (u, v, None if v == "unknown" else SCORES.get((u, v), 0.0)) for u, v in pairs
    ]
    assert_same_rows(
        score_given_pairs(
            table(pairs, "wallet_1 string, wallet_2 string"), screening.vectors()
        ),
        expected,
    )


def test_lookalikes_sum_similarity_over_seed_wallets(table, screening):
    seeds = ["w01", "giant", ""]
    requests = table(
        [(1, [*seeds, "w01", None], 7)] * 2,
        "request_id bigint, wallets array<string>, top_k int",
    )
    totals = {v: sum(SCORES.get((u, v), 0) for u in seeds) for v in SETS.keys() - seeds}
    assert_same_rows(
        find_lookalikes(requests, screening.vectors()),
        [(1, *row) for row in brute_force.best(totals, 7)],
    )


def expected_recommendations(sets, k):
    totals = {wallet: Counter() for wallet in sets}
    for (u, v), score in brute_force.scores(sets).items():
        totals[u].update(dict.fromkeys(sets[v] - sets[u] - {u}, score))
    return [
        (wallet, *row)
        for wallet, scores in totals.items()
        for row in brute_force.best(scores, k)
    ]


def expected_rules(sets, min_wallets):
    users, rules = brute_force.invert_sets(sets), []
    baskets = [
        sorted(contract for contract in used if len(users[contract]) >= min_wallets)
        for used in sets.values()
    ]
    support = Counter(
        itemset
        for basket in baskets
        for n in (2, 3)
        for itemset in combinations(basket, n)
    )
    for itemset, count in support.items():
        for consequent in itemset if len(itemset) == 3 and count >= min_wallets else ():
            antecedent = tuple(
                contract for contract in itemset if contract != consequent
            )
            if (confidence := count / support[antecedent]) >= 0.5:
                rules.append(
                    (
                        *antecedent,
                        consequent,
                        count,
                        confidence,
                        confidence * len(sets) / len(users[consequent]),
                    )
                )
    return rules


def test_recommendations_sum_similarity_over_contract_users(screening):
    assert_same_rows(
        recommend_top_contracts(screening, k=12), expected_recommendations(SETS, 12)
    )


def test_association_rules_count_every_wallet(screening):
    assert_same_rows(
        mine_association_rules(screening.numbered_vectors(), 4, 0.5),
        expected_rules(SETS, 4),
    )


def test_high_degree_wallets_do_not_cause_quadratic_joins(cells, monkeypatch):
    rng = random.Random(0)
    contracts = sorted(brute_force.invert_sets(SETS))
    sets = SETS | {
        f"bot {n}": {f"{n}/{c}" for c in range(1000)} | set(rng.sample(contracts, 3))
        for n in range(50)
    }
    sets |= {f"bot {n}": sets[f"bot {n}"] | {"only", "among", "bots"} for n in range(5)}
    join_sizes, original_join = [], joins.spread_join

    def counting_join(left, right, on, expected_rows):
        joined = original_join(left, right, on, expected_rows)
        join_sizes.append(joined.count())
        return joined

    monkeypatch.setattr(joins, "spread_join", counting_join)
    edges = (
        cells(sets)
        .toDF("from_address", "to_address")
        .withColumn("interactions_num", lit(1))
    )
    screening = screen(edges, CleaningRules())
    assert_same_rows(
        recommend_top_contracts(screening, k=5), expected_recommendations(sets, 5)
    )
    assert_same_rows(
        mine_association_rules(screening.numbered_vectors(), 4, 0.5),
        expected_rules(sets, 4),
    )
    assert max(join_sizes) < 2 * 50 * 1000


def test_colliding_fingerprints_do_not_merge_different_sets(cells, monkeypatch):
    original_fingerprint = identical._fingerprint
    monkeypatch.setattr(
        identical,
        "_fingerprint",
        lambda attempt: original_fingerprint(attempt) if attempt else lit(0),
    )
    groups = identical.find_identical_groups(
        cells({"a": "xy", "b": "xy", "c": "xz", "d": "x"})
    )
    assert_same_rows(groups, [("a", "a", 2, 2), ("b", "a", 2, 2)])
