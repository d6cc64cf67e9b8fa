"""Tests for streaming jobs with late data, duplicate deliveries, restarts and mid-batch failures."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tests.comparison import assert_same_rows, collect_rows
from walletkin import VersionedTable, similarity_matrix
from walletkin.streaming.activity import ContractPopularity, WalletSessions
from walletkin.streaming.edges import EdgeRollup, HeavyEdgeAlerts, NewEdges
from walletkin.streaming.exports import ExportIngest

HISTORY_SCHEMA = "from_address string, to_address string, tx_count bigint"


def timestamp_at(minutes):
    """Return a timestamp ``minutes`` after the midnight before a DST change in the session time zone."""
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def make_call_row(minutes, sender="a", receiver="x"):
    return (
        f"{minutes}-{sender}-{receiver}",
        timestamp_at(minutes),
        sender,
        receiver,
        timestamp_at(6000),
    )


@pytest.fixture
def deliver(table, tmp_path):
    """Return a helper that writes rows to a new landing file, runs the job and returns its output."""

    def run(job, *rows):
        if rows:
            table(rows, job.schema).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
        job.catch_up(str(tmp_path / "landing"))
        return job.read()

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but inject a failure just before the job writes to the given table."""

    def run(job, failing_table_suffix, *rows):
        write_files = VersionedTable._write_files

        def write_or_fail(table, *args):
            if table.root.endswith(failing_table_suffix):
                raise OSError("lost the machine")
            return write_files(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the machine"
        ):
            patch.setattr(VersionedTable, "_write_files", write_or_fail)
            deliver(job, *rows)

    return run


def test_rollup_counts_each_transaction_once(spark, root, deliver, deliver_and_crash):
    deliver(
        EdgeRollup(spark, root),
        make_call_row(0),
        make_call_row(0),
        make_call_row(5, None),
    )
    deliver_and_crash(
        EdgeRollup(spark, root),
        "/edges",
        make_call_row(0),
        make_call_row(-90000),
        make_call_row(5, None),
        make_call_row(6, None),
    )
    restarted_job = EdgeRollup(spark, root)
    assert collect_rows(deliver(restarted_job)) == [
        ("a", "x", 2, timestamp_at(-90000), timestamp_at(0))
    ]
    assert restarted_job.quarantine.read().count() == 2


def test_single_run_processes_multiple_batches(spark, table, root, tmp_path):
    for minutes in (1, 2, 1):
        table([make_call_row(minutes)], EdgeRollup.schema).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "files"))
    job = EdgeRollup(spark, root)
    job.catch_up(str(tmp_path / "files"), files_per_batch=1)
    assert job.edges.files.has("batch-2")
    assert collect_rows(job.read()) == [("a", "x", 2, timestamp_at(1), timestamp_at(2))]


def test_late_transaction_updates_edge_first_seen(spark, table, root, deliver):
    history = table([("a", "old", 1), ("b", None, 1)], HISTORY_SCHEMA)
    deliver(
        NewEdges(spark, root, history),
        make_call_row(9),
        make_call_row(9, "a", "old"),
        make_call_row(9, "c", "c"),
        make_call_row(9, "c"),
    )
    new_edges = deliver(
        NewEdges(spark, root, history), make_call_row(3), make_call_row(9, "b")
    )
    expected = [
        ("a", timestamp_at(3), "3-a-x", False),
        ("b", timestamp_at(9), "9-b-x", False),
        ("c", timestamp_at(9), "9-c-x", True),
    ]
    assert_same_rows(new_edges.drop("to_address"), expected)


def test_late_transaction_moves_alert_timestamp_earlier(
    spark, table, root, deliver, deliver_and_crash
):
    def make_job():
        return HeavyEdgeAlerts(
            spark,
            root,
            table([("a", "x", 1), ("b", "x", 2), ("c", "x", 9)], HISTORY_SCHEMA),
            50,
        )

    assert collect_rows(
        deliver(
            make_job(),
            make_call_row(10),
            make_call_row(20),
            make_call_row(10, "d"),
            make_call_row(20, "d"),
        )
    ) == [("a", "x", 1, 3, timestamp_at(20))]
    deliver_and_crash(
        make_job(),
        "/alerts",
        make_call_row(5),
        make_call_row(20, "d"),
        make_call_row(40, "c"),
    )
    assert_same_rows(
        deliver(make_job()),
        [("a", "x", 1, 4, timestamp_at(10)), ("c", "x", 9, 10, timestamp_at(40))],
    )


def test_history_is_written_once_when_job_fails_before_saving_threshold(
    spark, table, root, deliver, monkeypatch, written_plans
):
    def make_job():
        return HeavyEdgeAlerts(
            spark,
            root,
            table([("a", "x", 1), ("b", "x", 2), ("c", "x", 9)], HISTORY_SCHEMA),
            50,
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "append", lambda *_, **__: 1 / 0)
        make_job().prepare()
    make_job().prepare()
    assert len([plan for plan in written_plans if "<empty>" not in plan]) == 1
    assert collect_rows(deliver(make_job(), make_call_row(10), make_call_row(20))) == [
        ("a", "x", 1, 3, timestamp_at(20))
    ]


def test_ledger_deduplication_shuffles_batch_once(
    spark, table, root, as_if_huge, written_plans
):
    job = EdgeRollup(spark, root)
    job.ledger.admit(table([make_call_row(1)], job.schema), "batch-0")
    written_plans.clear()
    new_transactions = job.ledger.admit(
        table([make_call_row(1), make_call_row(2), make_call_row(2)], job.schema),
        "batch-1",
    )
    assert_same_rows(new_transactions.drop("day"), [make_call_row(2)])
    # Expect one shuffle for the batch and one for the previously seen keys.
    assert (
        sum(plan.count("Exchange hashpartitioning(tx_hash") for plan in written_plans)
        == 2
    )


def test_empty_history_produces_no_alerts(spark, table, root, deliver):
    assert (
        collect_rows(
            deliver(
                HeavyEdgeAlerts(spark, root, table([], HISTORY_SCHEMA), 99),
                make_call_row(1),
                make_call_row(2),
            )
        )
        == []
    )


def test_wallet_is_counted_once_per_window_across_batches(spark, root, deliver):
    deliver(ContractPopularity(spark, root), make_call_row(0))
    windows = deliver(
        ContractPopularity(spark, root),
        make_call_row(-1),
        make_call_row(0),
        make_call_row(0, "b"),
    )
    expected = [
        (timestamp_at(-24 * 60), 1, 1),
        *[(timestamp_at(-hours * 60), 3, 2) for hours in (18, 12, 6)],
        (timestamp_at(0), 2, 2),
    ]
    assert_same_rows(windows.drop("to_address"), expected)


def test_late_transaction_merges_two_sessions(
    spark, root, deliver, deliver_and_crash, either_size
):
    assert (
        deliver(
            WalletSessions(spark, root),
            make_call_row(-40),
            make_call_row(20, "a", "y"),
            make_call_row(51),
            make_call_row(-3000),
        ).count()
        == 4
    )
    deliver_and_crash(
        WalletSessions(spark, root), "/visits", make_call_row(-10, "a", None)
    )
    expected = [
        (timestamp_at(-3000), timestamp_at(-3000), 1, 1),
        (timestamp_at(-40), timestamp_at(20), 3, 2),
        (timestamp_at(51), timestamp_at(51), 1, 1),
    ]
    assert_same_rows(deliver(WalletSessions(spark, root)).drop("wallet"), expected)


def test_each_object_is_ingested_once(spark, root, deliver, deliver_and_crash):
    def make_lines(path):
        # Synthetic export file whose last line is deliberately malformed.
        texts = ["date_,from_address,to_address,tx_count", ",a,x,4", ",a,x,", "broken"]
        return [(path, line_no, text) for line_no, text in enumerate(texts, start=1)]

    deliver(ExportIngest(spark, root), *make_lines("one"))
    deliver_and_crash(
        ExportIngest(spark, root),
        "/objects",
        *make_lines("one"),
        *make_lines("two"),
        make_lines("bare")[0],
    )
    job = ExportIngest(spark, root)
    assert_same_rows(
        deliver(job), [("one", 2, 1, 4), ("two", 2, 1, 4), ("bare", 0, 0, 0)]
    )
    assert (
        job.ingested.transactions.read().count(),
        job.ingested.quarantine.read().count(),
    ) == (4, 2)
