"""Tests for roll-up, cleaning and scoring on twenty manually verified rows."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows, collect_rows
from walletkin import (
    CleaningRules,
    Period,
    VersionedTable,
    roll_up,
    run_similarity_job,
    screen,
    wallet_similarity,
)
from walletkin.operators.edges import filter_by_period

EDGES_SCHEMA = "from_address string, to_address string, interactions_num bigint"

# Covers a pair spanning two days, a high-weight edge, a hub, a contract to block, a self-edge, an isolated wallet and nulls.
TRANSACTIONS = """
1 w1 c1 1, 2 w1 c1 2, 1 w1 c2 1, 3 w1 c3 1, 1 w1 hub 1, 2 w2 c1 2, 2 w2 c2 1, 1 w2 hub 1, 3 w3 c2 4, 2 w3 hub 1,
3 w3 spam 1, 2 w4 c1 500, 3 w4 c3 1, 3 w4 hub 1, 1 w5 hub 1, 2 w5 spam 2, 3 w5 w5 1, 3 w6 c4 1, 3 w6 - 7, 3 - c1 9"""


@pytest.fixture
def transactions(table):
    fields = [
        [None if text == "-" else text for text in row.split()]
        for row in TRANSACTIONS.split(",")
    ]
    rows = [
        (date(2024, 1, int(day)), sender, receiver, int(count))
        for day, sender, receiver, count in fields
    ]
    return table(
        rows, "date_ date, from_address string, to_address string, tx_count bigint"
    )


def test_roll_up_sums_across_days_and_drops_null_addresses(transactions):
    edges = collect_rows(roll_up(transactions))
    assert len(edges) == 17
    assert ("w1", "c1", 3) in edges


@pytest.mark.parametrize(
    ("weight", "popularity", "blocked", "n_pairs", "score_sum"),
    [
        (None, None, [], 26, 17.925229),
        (None, None, ["spam"], 26, 19.384753),
        (None, 90, [], 18, 13.496696),
        (None, 90, ["spam"], 15, 11.834900),
        (95, None, [], 26, 17.423888),
        (95, None, ["spam"], 26, 18.993095),
        (95, 90, [], 16, 12.018404),
        (95, 90, ["spam"], 13, 10.356608),
        pytest.param(
            95, 50, [], 9, 9.0, id="the heavy edge still counts towards popularity"
        ),
        pytest.param(100, 100, [], 26, 17.925229, id="100 cuts nothing"),
        pytest.param(0, 0, [], 26, 17.925229, id="0 turns a cut off"),
        pytest.param(
            0,
            0,
            ["w1", " spam", None],
            26,
            17.925229,
            id="only exact receivers are blocked",
        ),
    ],
)
def test_scores_for_each_cleaning_rule_combination(
    transactions, weight, popularity, blocked, n_pairs, score_sum
):
    scores = collect_rows(
        wallet_similarity(
            roll_up(transactions), CleaningRules(weight, popularity, blocked)
        )
    )
    assert len(scores) == n_pairs
    assert sum(score for _, _, score in scores) == pytest.approx(score_sum, abs=1e-6)


def test_job_publishes_exact_scores_and_reports_metrics(
    spark, transactions, root, either_size
):
    target = VersionedTable(spark, root)
    report = run_similarity_job(transactions, target, CleaningRules(95, 90, {"spam"}))
    assert (report.weight_threshold, report.popularity_threshold) == pytest.approx(
        (103.2, 3.8)
    )
    assert report.top_contracts[:4] == [("hub", 5), ("c1", 3), ("c2", 3), ("c3", 2)]
    assert (report.n_wallets, report.n_contracts, report.n_pairs) == (5, 4, 13)
    assert sorted(row for row in collect_rows(target.read()) if row[0] <= row[1]) == [
        ("w1", "w1", 1.0000000000000002),
        ("w1", "w2", 0.8164965809277259),
        ("w1", "w3", 0.5773502691896258),
        ("w1", "w4", 0.5773502691896258),
        ("w2", "w2", 0.9999999999999998),
        ("w2", "w3", 0.7071067811865475),
        ("w3", "w3", 1.0),
        ("w4", "w4", 1.0),
        ("w6", "w6", 1.0),
    ]


def test_job_clears_target_for_empty_period(spark, transactions, root):
    target = VersionedTable(spark, root)
    run_similarity_job(transactions, target)
    report = run_similarity_job(
        transactions, target, CleaningRules(99, 99), Period.ending("01012020", 1)
    )
    assert (report.weight_threshold, report.top_contracts, report.n_pairs) == (
        None,
        [],
        0,
    )
    assert collect_rows(target.read()) == []


def test_duplicate_edges_count_towards_popularity_but_not_vectors(table):
    edges_df = table([("a", "x", 1), ("a", "x", 1), ("b", "x", 900)], EDGES_SCHEMA)
    assert collect_rows(screen(edges_df, CleaningRules()).popularity) == [("x", 3)]
    assert_same_rows(
        wallet_similarity(edges_df), [(u, v, 1.0) for u in "ab" for v in "ab"]
    )


def test_contract_counts_are_lazy_without_popularity_filter(transactions, either_size):
    screening = screen(roll_up(transactions), CleaningRules(blocked=["spam"]))
    assert set(screening.contracts.inputFiles()) == set(screening.edges.inputFiles())
    assert_same_rows(
        screening.allowed_contracts(),
        [("c1", 3), ("c2", 3), ("c3", 2), ("c4", 1), ("hub", 5), ("w5", 1)],
    )
    assert_same_rows(
        screening.kept_contracts(), [("c1",), ("c2",), ("c3",), ("c4",), ("hub",)]
    )
    assert_same_rows(screening.flagged().groupBy("too_popular").count(), [(False, 17)])


def test_weight_filter_applies_to_fractional_weights(table):
    edges_df = table(
        [("a", "x", 0.25), ("b", "x", 0.5), ("c", "x", 0.75)],
        EDGES_SCHEMA.replace("bigint", "double"),
    )
    assert {
        row[0] for row in collect_rows(wallet_similarity(edges_df, CleaningRules(75)))
    } == {"a", "b"}


@pytest.mark.parametrize("rows", [[], [("a", "a", 1)], [(None, "x", 1)]])
def test_returns_empty_result_without_valid_edges(table, rows):
    scores_df = wallet_similarity(table(rows, EDGES_SCHEMA), CleaningRules(99, 99))
    assert scores_df.dtypes == [
        ("wallet_1", "string"),
        ("wallet_2", "string"),
        ("similarity", "double"),
    ]
    assert collect_rows(scores_df) == []


@pytest.mark.parametrize("percent", [-1, 100.5, float("nan")])
def test_rejects_out_of_range_percentiles(percent):
    with pytest.raises(ValueError):
        CleaningRules(weight_percentile=percent)
    with pytest.raises(ValueError):
        CleaningRules(popularity_percentile=percent)


def test_rejects_string_as_blocklist():
    with pytest.raises(TypeError):
        CleaningRules(blocked="spam")


def test_period_includes_end_date(transactions):
    assert Period.ending("12122022", 30) == Period(
        date(2022, 11, 13), date(2022, 12, 12)
    )
    assert filter_by_period(transactions, Period.ending("03012024", 2)).count() == 15


@pytest.mark.parametrize(
    ("last_day", "n_days"),
    [("2022-12-12", 30), ("31112022", 30), ("1122022", 30), ("12122022", 0)],
)
def test_rejects_malformed_periods(last_day, n_days):
    with pytest.raises(ValueError):
        Period.ending(last_day, n_days)
