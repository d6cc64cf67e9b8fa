"""Skew join tests: a hot key with a third of all rows is split across tasks, even before grouping or ranking by it."""

import re

import pytest

from tests.comparison import collect_rows
from walletkin.graph import communities
from walletkin.operators import joins
from walletkin.operators.edges import EDGE_KEY
from walletkin.operators.joins import distinct_keys
from walletkin.operators.reports import describe_overactive_wallets
from walletkin.streaming.edges import HeavyEdgeAlerts
from walletkin.workspace import create_local_table, materialize

N_ROWS = 9000
# Make Spark treat a few thousand rows as a large dataset. None of these settings enables skew join splitting itself.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def numbers(spark, monkeypatch):
    """Return an ``id`` range in an isolated session, with more rows than ``ROWS_PER_TASK``."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", N_ROWS // 10)
    session = spark.newSession()
    for name, value in SCALED_DOWN_CONF.items():
        session.conf.set(name, value)
    return session.range(0, N_ROWS, 1, 4)


@pytest.fixture
def run(capsys):
    """Return a function that collects a DataFrame's rows and the skew flag of each sort-merge join in its final plan."""

    def collect_with_skew_flags(df):
        rows = collect_rows(df)
        df.explain()
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        assert "isFinalPlan=true" in final_plan
        return rows, [
            bool(marker)
            for marker in re.findall(r"SortMergeJoin(\(skew=true\))?", final_plan)
        ]

    return collect_with_skew_flags


def test_overactive_wallet_report_uses_skew_joins(numbers, run):
    edges = numbers.selectExpr(
        "if(id % 3 = 0, 'bot', string(id)) AS from_address",
        "string(id) AS to_address",
        "1L AS interactions_num",
    )
    rows, skew_flags = run(describe_overactive_wallets(edges, 99))
    assert rows == [("bot", N_ROWS // 3, N_ROWS // 3, "0", 1)]
    assert skew_flags and all(skew_flags)


def test_heavy_edge_alerts_use_skew_joins(numbers, run, root):
    job = HeavyEdgeAlerts(
        numbers.sparkSession, root, history=None, weight_percentile=99
    )
    calls = numbers.selectExpr(
        "string(id) AS tx_hash",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS block_time",
        "if(id % 3 = 0, 'bot', string(id)) AS from_address",
        "'x' AS to_address",
    )
    job.ledger.admit(calls, "batch-0")
    schema = "from_address string, to_address string, history_weight long"
    weights = materialize(
        create_local_table(job.spark, [("bot", "x", 0), ("1", "x", 200)], schema)
    )
    rows, skew_flags = run(
        job._crossings(
            distinct_keys(weights.filter("history_weight = 0"), *EDGE_KEY), weights, 100
        )
    )
    assert [(row[0], str(row[-1])) for row in rows] == [("bot", "2024-01-01 00:05:00")]
    assert skew_flags and all(skew_flags)


def test_community_move_uses_skew_joins_for_high_degree_wallet(numbers, run):
    star = numbers.filter("id > 0").selectExpr(
        "stack(2, 0L, id, id, 0L) AS (wallet_1, wallet_2)", "1D AS similarity"
    )
    members = numbers.selectExpr(
        "id AS wallet", f"if(id = 0, {N_ROWS - 1}D, 1D) AS strength", "id AS label"
    )
    rows, skew_flags = run(
        communities._move(materialize(star), materialize(members), 2.0 * (N_ROWS - 1))
    )
    assert {label for wallet, _, label, _ in rows if wallet} == {0}
    assert skew_flags and all(skew_flags)
