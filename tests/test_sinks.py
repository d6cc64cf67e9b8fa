"""Tests for sinks: written data round-trips unchanged, and failed writes cause no data loss."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.odd_tables import EDGE_CASE_ADDRESSES
from walletkin import (
    CatalogTable,
    Connector,
    DocumentCollection,
    PublishedFolder,
    ScoreLines,
    VersionedTable,
    run_similarity_job,
)
from walletkin.filesystem import FileSystem
from walletkin.plans.exports import export_edges
from walletkin.sinks.folder_store import FolderStore
from walletkin.sinks.folder_tree import write_folder_tree

SCORES_SCHEMA = "wallet_1 string, wallet_2 string, similarity double"
TRANSACTIONS_SCHEMA = "from_address string, to_address string, tx_count bigint"
TARGETS = {
    "parquet": PublishedFolder,
    "versioned": VersionedTable,
    "documents": DocumentCollection.in_folder,
    "lines": ScoreLines,
    "catalog": lambda spark, root: CatalogTable(spark, "published_scores", root),
}


def read_current_lines(folder: PublishedFolder) -> list[str]:
    files = Path(urlparse(folder.root).path).rglob("part-*")
    return [line for file in files for line in file.read_text().splitlines()]


@pytest.mark.parametrize("kind", TARGETS)
def test_target_replace_is_atomic(spark, table, root, kind):
    target = TARGETS[kind](spark, root)
    old_rows = [("a", "b", 0.0005), ("", " c", 1 / 3)]
    new_rows = [("d", "e", 1.0)]
    target.replace(table(old_rows, SCORES_SCHEMA))
    failing_df = spark.range(0, 400, 1, 4).selectExpr(
        "'x'", "'y'", "if(id = 350, raise_error('disk full'), 1D)"
    )
    with pytest.raises(Exception, match="disk full"):
        target.replace(failing_df.toDF("wallet_1", "wallet_2", "similarity"))
    assert sorted(collect_rows(target.read())) == sorted(old_rows)
    target.replace(table(new_rows, SCORES_SCHEMA))
    assert collect_rows(target.read()) == new_rows
    target.replace(table([], SCORES_SCHEMA))
    assert collect_rows(target.read()) == []


def test_external_readers_see_only_latest_run_at_target_path(spark, table, root):
    for wallet in ("old", "new"):
        scores = table([(wallet, "b", 0.5), ("a,b", wallet, 1.0)], SCORES_SCHEMA)
        DocumentCollection.in_folder(spark, f"{root}/json").replace(scores)
        ScoreLines(spark, f"{root}/text").replace(scores)
        export = export_edges(
            table([(wallet, "x", 1)], TRANSACTIONS_SCHEMA), f"{root}/csv"
        )
    reader = spark.read.option("recursiveFileLookup", "true")
    assert_same_rows(
        reader.json(f"{root}/json"), [("0.5", "new", "b"), ("1.0", "a,b", "new")]
    )
    assert collect_rows(reader.text(f"{root}/text")) == [("new,b,0.5",)]
    assert collect_rows(reader.csv(f"{root}/csv", header=True)) == [("new", "x", "1")]
    assert collect_rows(reader.csv(export.replaced_folders(), header=True)) == [
        ("old", "x", "1")
    ]


def test_failed_staging_rename_rolls_back_to_previous_files(spark, root, monkeypatch):
    folder = PublishedFolder(spark, root)
    original_rename = FileSystem.rename
    folder.replace(spark.range(2))

    def failing_rename(fs, source, target):
        if ".staging-" in source:
            raise OSError("no more quota")
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", failing_rename)
    with pytest.raises(OSError, match="quota"):
        folder.replace(spark.range(5))
    assert folder.read().count() == 2


@pytest.mark.parametrize(
    "layout",
    [
        "json",
        "orc",
        "parquet PARTITIONED BY (similarity)",
        "parquet CLUSTERED BY (wallet_1) INTO 2 BUCKETS",
    ],
)
def test_catalog_table_with_unsupported_layout_is_rejected_and_unchanged(
    spark, table, root, layout
):
    spark.sql(
        f"CREATE TABLE existing_scores ({SCORES_SCHEMA}) USING {layout} LOCATION '{root}/old'"
    )
    try:
        table([("a", "b", 0.5)], SCORES_SCHEMA).write.insertInto("existing_scores")
        target = CatalogTable(spark, "existing_scores", f"{root}/new")
        with pytest.raises(ValueError, match="cannot replace"):
            target.replace(table([("c", "d", 1.0)], SCORES_SCHEMA))
        assert collect_rows(target.read()) == [("a", "b", 0.5)]
    finally:
        spark.sql("DROP TABLE existing_scores")


def test_connector_overwrites_only_target_collection(spark, table, tmp_path):
    spark.dataSource.register(FolderStore)

    def get_collection(name, store=tmp_path):
        return DocumentCollection.in_store(
            spark, FolderStore.name(), {"store": str(store)}, name
        )

    for name in ("kept", "emptied"):
        get_collection(name).replace(table([("", " é", 0.5)], SCORES_SCHEMA))
    get_collection("emptied").replace(table([], SCORES_SCHEMA))
    assert (
        collect_rows(get_collection("kept").read()),
        collect_rows(get_collection("emptied").read()),
    ) == ([("", " é", 0.5)], [])
    with pytest.raises(Exception, match="cannot be reached"):
        get_collection("kept", tmp_path / "missing").replace(table([], SCORES_SCHEMA))


def test_documents_have_three_string_fields(spark, table, root):
    collection = DocumentCollection.in_folder(spark, root)
    collection.replace(table([("a", "b", 0.8164965809277259)], SCORES_SCHEMA))
    [document] = map(json.loads, read_current_lines(collection.store))
    assert document == {
        "wallet_1": "a",
        "wallet_2": "b",
        "similarity": "0.8164965809277259",
    }


def test_pairs_containing_delimiters_are_quarantined(spark, table, root):
    invalid_rows = [("a,b", "c", 0.5), ("c", "a\nb", 0.5), ("a\rb", "c", 0.5)]
    sink = ScoreLines(spark, root)
    sink.replace(table([('"a"', " b", 0.25), *invalid_rows], SCORES_SCHEMA))
    assert '"a", b,0.25' in read_current_lines(sink.files)
    assert_same_rows(sink.quarantined(), invalid_rows)


@given(addresses=st.sets(st.text(min_size=1), min_size=30, max_size=60))
@example(addresses={*EDGE_CASE_ADDRESSES, "\x00", "a\x00", "﻿mark", "\n", "\r", '""'})
def test_csv_export_round_trips_arbitrary_addresses(table, root, addresses):
    rows = [(address, address, -1) for address in addresses]
    assert_same_rows(
        export_edges(table(rows, TRANSACTIONS_SCHEMA), root).read(),
        [row for row in rows if row[0]],
    )


def test_csv_export_has_header_and_no_index(table, root):
    export = export_edges(table([("a", "b", 2)], TRANSACTIONS_SCHEMA), root)
    assert read_current_lines(export) == [
        "from_address,to_address,interactions_num",
        "a,b,2",
    ]


def test_job_publishes_through_connector(spark, table):
    report = run_similarity_job(
        table([("a", "x", 1), ("b", "x", 1)], TRANSACTIONS_SCHEMA),
        Connector(spark, "noop", {}),
    )
    assert report.n_pairs == 4
    with pytest.raises(ValueError):
        Connector(spark, "json", {"path": "anywhere"})


def test_append_is_idempotent_per_token(spark, root):
    target = VersionedTable(spark, root)
    for token in ("batch-1", "batch-1", "1", "batch-11"):
        target.append(spark.range(2), token)
    assert target.read().count() == 6
    assert target.read_added("batch-1").count() == 2


@pytest.mark.parametrize(("partition_by", "n_files"), [(None, 1), ("side", 2)])
def test_compaction_preserves_rows_and_idempotency_tokens(
    spark, root, partition_by, n_files
):
    target = VersionedTable(spark, root, partition_by=partition_by)
    df = spark.range(4).selectExpr("id", "id % 2 AS side")
    target.append(df, "first")
    target.append(df, "second")
    target.compact()
    target.append(df, "second")
    assert (target.read().count(), len(target.read().inputFiles())) == (8, n_files)


def test_schema_change_requires_full_overwrite(spark, root):
    target = VersionedTable(spark, root)
    target.replace(spark.range(2))
    with pytest.raises(ValueError, match="other columns"):
        target.append(spark.range(2).toDF("renamed"))
    target.replace(spark.range(2).toDF("renamed"))
    assert target.read().columns == ["renamed"]


def test_replaced_files_stay_readable_and_are_listed_as_unused(spark, root):
    target = VersionedTable(spark, root)
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(spark.range(2))
    first_snapshot = target.read()
    first_paths = target.paths()
    target.replace(spark.range(5))
    assert (first_snapshot.count(), target.read().count()) == (2, 5)
    assert target.unused_folders() == first_paths


def test_concurrent_write_conflict_fails_slower_writer(spark, root, monkeypatch):
    slow_writer = VersionedTable(spark, root)
    original_write_files = slow_writer._write_files

    def write_after_concurrent_commit(*args):
        VersionedTable(spark, root).append(spark.range(1))
        return original_write_files(*args)

    monkeypatch.setattr(slow_writer, "_write_files", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        slow_writer.append(spark.range(7))
    assert slow_writer.read().count() == 1


def test_folder_tree_rejects_path_traversal_and_existing_root(table, root):
    with pytest.raises(Exception, match="leaves the root"):
        write_folder_tree(
            table([("../outside/a.csv", "text")], "path string, line string"), root
        )
    lines = table([("a/b/c.csv", "text")], "path string, line string")
    write_folder_tree(lines, root)
    assert [file.read_text() for file in Path(root).glob("a/b/part-*")] == ["text\n"]
    assert list(Path(root).parent.iterdir()) == [Path(root)]
    with pytest.raises(FileExistsError):
        write_folder_tree(lines, root)


@pytest.mark.parametrize("n_commits", [1, 2, 3, 1023, 1024, 1500])
def test_latest_commit_lookup_is_logarithmic_in_history_length(
    spark, root, monkeypatch, n_commits
):
    VersionedTable(spark, root).append(spark.range(1))
    # Simulate later commits by copying the first commit file.
    [first_commit] = Path(root, "_commits").glob("*.json")
    for version in range(2, n_commits + 1):
        first_commit.with_stem(f"{version:010}").write_text(
            json.dumps(json.loads(first_commit.read_text()) | {"number": version})
        )
    probes, original_exists = [], FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: probes.append(path) or original_exists(fs, path),
    )

    reopened = VersionedTable(spark, root)
    assert reopened.commit().number == n_commits
    assert len(probes) <= 2 * n_commits.bit_length() + 1
    probes.clear()
    assert not reopened.has("unknown")
    assert len(probes) == 2


@pytest.mark.parametrize("failing_folder", ["_tokens", "_commits"])
def test_retry_after_failed_commit_is_applied_exactly_once(
    spark, root, monkeypatch, failing_folder
):
    versioned_table = VersionedTable(spark, root)
    original_rename = FileSystem.rename
    versioned_table.append(spark.range(0, 1), "load-0")

    def failing_rename(fs, source, target):
        if f"/{failing_folder}/" in target:
            raise OSError("no more quota")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="quota"):
        patch.setattr(FileSystem, "rename", failing_rename)
        versioned_table.append(spark.range(1, 2), "load-1")
    assert versioned_table.has("load-0") and not versioned_table.has("load-1")

    for load_id in (2, 1, 0, 1, 2):
        VersionedTable(spark, root).append(
            spark.range(load_id, load_id + 1), f"load-{load_id}"
        )
    assert sorted(collect_rows(versioned_table.read())) == [(0,), (1,), (2,)]
    assert [
        collect_rows(versioned_table.read_added(f"load-{load_id}"))
        for load_id in range(3)
    ] == [[(0,)], [(1,)], [(2,)]]
