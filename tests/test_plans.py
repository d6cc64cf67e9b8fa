"""Tests for table upserts, backfills and refreshes, including idempotency and recovery from interrupted writes."""

from datetime import date, datetime

import pytest

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from walletkin import CleaningRules, Period, VersionedTable, roll_up
from walletkin.operators.edges import filter_by_period
from walletkin.operators.encoding import decode
from walletkin.period import distinct_days
from walletkin.plans.configured_runs import run_configured_cleaning
from walletkin.plans.daily_store import DailyStore
from walletkin.plans.dictionaries import MatrixExport, WalletDictionary
from walletkin.plans.edge_store import EdgeStore, EdgeWindow
from walletkin.plans.ingest import IngestedExports, run_dated_files_job
from walletkin.plans.weekly_history import backfill_weeks
from walletkin.queries.maintenance import COMPACT_HOURLY_BATCHES_SQL
from walletkin.sources.dataset import SCHEMAS, load


def day(day_of_month):
    return None if day_of_month is None else date(2024, 1, day_of_month)


def night(day_of_month):
    return datetime(2024, 1, day_of_month, 2)


@pytest.fixture
def transactions(table):
    """Return a factory that builds a ``tx_daily`` DataFrame from (day, sender, receiver, count, load day) tuples."""
    return lambda *rows: table(
        [(day(row[0]), *row[1:4], night(row[4])) for row in rows], SCHEMAS["tx_daily"]
    )


@pytest.fixture
def edges(cells):
    return lambda sets: cells(sets).selectExpr(
        "wallet from_address", "contract to_address", "1 interactions_num"
    )


def test_each_load_is_merged_exactly_once(spark, transactions, root):
    tx_df = transactions(
        (1, "a", "x", 1, 2),
        (2, "a", "x", 2, 3),
        (1, "b", "x", None, 4),
        (3, "a", "x", 4, 5),
    )
    store = EdgeStore(spark, root)
    store.build(tx_df, until=day(3))
    store.merge_load(tx_df, day(4))
    store.merge_load(transactions(), day(5))
    assert store.catch_up(tx_df) == [day(3), day(5)]
    for replayed_day in (2, 5):
        store.merge_load(tx_df, day(replayed_day))
    assert_same_rows(
        store.read(),
        [("a", "x", 7, night(2), night(5)), ("b", "x", 0, night(4), night(4))],
    )


def test_sliding_window_matches_full_recompute_with_late_data(
    spark, transactions, root
):
    initial_rows = [
        (1, "gone", "x", 1, 2),
        (1, "a", "x", 5, 2),
        (2, "a", "x", 0, 3),
        (2, "b", "x", 1, 3),
    ]
    new_rows = [
        (1, "b", "x", 100, 4),
        (2, "late", "x", 7, 4),
        (3, "b", "x", 2, 4),
        (None, "b", "x", 9, 4),
    ]
    window = EdgeWindow(spark, root)
    period = Period(day(2), day(3))
    tx_df = transactions(*initial_rows, *new_rows)
    window.build(transactions(*initial_rows), Period(day(1), day(2)))
    assert_same_rows(
        window.slide(tx_df, period).drop("to_address"),
        [
            ("gone", "delete", 1, None),
            ("a", "update", 5, 0),
            ("b", "update", 1, 3),
            ("late", "insert", None, 7),
        ],
    )
    assert collect_rows(window.slide(tx_df, period)) == []
    assert_same_rows(
        window.read(), collect_rows(roll_up(filter_by_period(tx_df, period)))
    )


def test_backfill_is_idempotent_and_skips_unaffected_partitions(
    spark, transactions, root
):
    store = DailyStore(spark, root)
    late_df = transactions((2, "a", None, 1, 9), (None, "a", "x", 1, 9))
    store.add(transactions((1, "a", "x", 1, 2), (2, "a", "x", 1, 3)), "history")
    first_day_files = store.days.read([day(1)]).inputFiles()
    store.add(late_df, "late")
    store.add(late_df, "late")
    assert store.days.read([day(1)]).inputFiles() == first_day_files
    assert len(store.days.paths()) == 2
    assert (store.days.read().count(), store.without_date.read().count()) == (3, 1)


def test_late_transactions_merge_into_daily_partition_after_failure(
    spark, table, transactions, root, monkeypatch
):
    def make_feed(*calls):
        rows = [
            (tx_hash, night(day_of_month), sender, "x", night(9))
            for tx_hash, day_of_month, sender in calls
        ]
        return table(rows, SCHEMAS["tx_feed"])

    store = DailyStore(spark, root)
    store.compact(
        make_feed(
            ("t1", 1, "a"),
            ("t2", 2, "a"),
            ("t3", 2, None),
            ("t4", 1, None),
            ("t4", 1, None),
        )
    )
    store.add(transactions((1, "late", "x", 5, 9)), "backfill")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.days, "replace_partitions", lambda *args: 1 / 0)
        store.compact(make_feed(("t6", 1, "late")))
    store.compact(make_feed(("t2", 2, "a"), ("t2", 2, "a"), ("t5", 2, "a")))
    expected = [
        (day(1), "a", "x", 1, night(9)),
        (day(1), "late", "x", 6, night(9)),
        (day(2), "a", "x", 2, night(9)),
    ]
    assert_same_rows(store.days.read(), expected)
    assert_same_rows(store.without_address.read().select("tx_hash"), [("t3",), ("t4",)])


def test_incremental_compaction_by_batch_date_loses_no_data(spark, data_dir, root):
    feed = load(spark, data_dir, "tx_feed")
    store = DailyStore(spark, root)
    batch_dates = distinct_days(
        feed.selectExpr("date(batch_hour) AS delivered"), "delivered"
    )
    for batch_date in [*batch_dates, batch_dates[0]]:
        store.compact(feed.filter(f"date(batch_hour) = DATE '{batch_date}'"))
    assert_matches_sql(
        store.days.read().drop("loaded_at"), COMPACT_HOURLY_BATCHES_SQL, data_dir
    )


def test_wallet_ids_are_stable_across_loads(spark, table, root):
    dictionary = WalletDictionary(spark, root)
    for senders in (["m", "k", None], ["z", "a", "k"], ["a", "z"]):
        dictionary.extend(table(zip(senders), "from_address string"))
    assert_same_rows(dictionary.table.read(), [("k", 0), ("m", 1), ("a", 2), ("z", 3)])


def test_exported_matrix_decodes_to_original_edges(spark, edges, root):
    export = MatrixExport(spark, root)
    original = edges(brute_force.make_skewed_sets())
    export.replace(original)
    decoded = decode(export.coordinates.read(), export.wallets(), wallet="index_from")
    decoded = decode(decoded, export.contracts(), contract="index_to")
    assert_same_rows(
        decoded.select("wallet", "contract"),
        collect_rows(original.drop("interactions_num")),
    )


def test_ingest_parses_only_files_in_period_and_quarantines_malformed_lines(
    spark, table, root
):
    # Synthetic export files, each with one deliberately malformed line.
    texts = ["to_address,from_address,tx_count,date_", "x,a,1,1999-01-01", "x,b,many,"]
    rows = [
        (f"net/transactions/2024-01-0{n}/f", line_no, text)
        for n in (1, 2)
        for line_no, text in enumerate(texts, start=1)
    ]
    ingested = IngestedExports(spark, f"{root}/ingested")
    target = VersionedTable(spark, f"{root}/scores")
    lines = table(rows, SCHEMAS["export_lines"])
    run_dated_files_job(
        lines, "net", Period(day(2), day(2)), ingested, target, CleaningRules()
    )
    assert collect_rows(ingested.quarantine.read()) == [
        ("net/transactions/2024-01-02/f", 3, "x,b,many,", "bad_count")
    ]
    assert collect_rows(target.read()) == [("a", "a", 1.0)]


def test_valid_runs_write_separate_partitions_and_invalid_runs_are_reported(
    spark, table, transactions, root
):
    valid_settings = [
        (1, "02012024", "2", "y", "0", "0", "one"),
        (2, "02012024", "1", "", "off", "0", "two"),
    ]
    settings = [*valid_settings, (3, *[None] * 6)]
    tx_df = transactions((1, "a", "x", 1, 2), (2, "a", "y", 2, 3))
    run_configured_cleaning(table(settings, SCHEMAS["run_settings"]), tx_df, root)
    cleaned = VersionedTable(spark, f"{root}/kept_edges", partition_by="run_id")
    assert (collect_rows(cleaned.read([1])), collect_rows(cleaned.read([2]))) == (
        [("a", "x", 1, 1)],
        [("a", "y", 2, 2)],
    )
    assert collect_rows(VersionedTable(spark, f"{root}/rejected_settings").read()) == [
        (3, "start_date")
    ]


def test_write_parallelism_scales_with_run_count(
    spark, table, transactions, root, monkeypatch
):
    monkeypatch.setattr("walletkin.plans.configured_runs.COPIES_PER_TASK", 100)
    settings = [(run_id, "01012024", "1", "", "0", "0", "name") for run_id in range(3)]
    tx_df = transactions(*[(1, f"w{n}", "x", 1, 2) for n in range(400)])
    run_configured_cleaning(table(settings, SCHEMAS["run_settings"]), tx_df, root)
    cleaned = VersionedTable(spark, f"{root}/kept_edges", partition_by="run_id").read(
        [0]
    )
    assert (len(cleaned.inputFiles()), cleaned.count()) == (12, 400)


def test_weekly_backfill_overwrites_only_affected_partitions(transactions, root):
    backfill_weeks(
        transactions(*[(n, wallet, "x", 1, 20) for n in (7, 8) for wallet in "ab"]),
        CleaningRules(),
        root,
    )
    history = backfill_weeks(transactions((9, "a", "x", 1, 20)), CleaningRules(), root)
    assert collect_rows(history.read()) == [(day(1), "a", "b", 1.0)]
