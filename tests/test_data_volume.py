"""Tests that large jobs minimize shuffle and storage volume without changing their results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests import brute_force
from tests.comparison import assert_same_rows
from walletkin import CleaningRules, screen, similarity_matrix
from walletkin.functions.addresses import AddressPacking
from walletkin.graph import centrality, scripted_groups
from walletkin.operators import overlap_counts
from walletkin.operators.edges import roll_up
from walletkin.operators.encoding import decode_scores
from walletkin.operators.joins import distinct_keys, filter_by_keys
from walletkin.operators.recommendations import recommend_top_contracts
from walletkin.operators.sensitivity import measure_neighbour_sensitivity
from walletkin.operators.similarity import compute_overlaps, wallet_similarity
from walletkin.operators.vectors import build_encoded_vectors, build_vectors
from walletkin.plans.daily_store import DailyStore
from walletkin.plans.similarity_job import run_similarity_job
from walletkin.plans.weekly_history import find_recurring_pairs
from walletkin.sinks import targets
from walletkin.sinks.folder import PublishedFolder

SETS = {"a": set("xyz"), "b": set("xy"), "c": set("yz"), "d": set("w")}
# Synthetic addresses: a well-formed one, and variants that must remain distinct from it.
ADDRESS = "0x" + "6a" * 20
ADDRESS_VARIANTS = [
    ADDRESS,
    ADDRESS.upper(),
    "0x" + "6A" * 20,
    ADDRESS + "\n",
    ADDRESS[:-1],
    "j" * 20,
    "",
    "\x00",
    "é",
]
TRANSACTIONS_SCHEMA = "from_address string, to_address string, tx_count long"
SCORES_SCHEMA = "wallet_1 string, wallet_2 string, similarity double"


@pytest.fixture
def codecs(monkeypatch):
    """Record the compression codec of each intermediate table written during the test."""
    recorded_codecs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, compression=None):
        recorded_codecs.append(compression)
        original_write(writer, path, compression=compression)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_codecs


def shuffles_pairs(plans) -> bool:
    return any(
        re.search(r"hashpartitioning\([^)]*wallet_1#\w+, wallet_2#", plan)
        for plan in plans
    )


def test_sensitivity_ranks_encoded_ids_without_shuffling_pairs(
    cells, as_if_huge, written_plans
):
    edges_df = (
        cells(SETS)
        .toDF("from_address", "to_address")
        .withColumn("interactions_num", lit(1))
    )
    trials_df = measure_neighbour_sensitivity(
        edges_df, CleaningRules(blocked=["z"]), [(1000, 500)], k=2
    )
    assert_same_rows(trials_df, [(1000, 500, 2, 1, 0, 1 / 3)])
    ranking_plans = [plan for plan in written_plans if "WindowGroupLimit" in plan]
    assert len(ranking_plans) == 2 and not shuffles_pairs(ranking_plans)
    assert not any(":string" in plan for plan in ranking_plans)


def test_hash_collisions_do_not_merge_contracts(cells, as_if_huge, monkeypatch):
    monkeypatch.setattr(
        overlap_counts, "_hashed", lambda contract: xxhash64(contract) % 2
    )
    assert_same_rows(
        similarity_matrix(build_vectors(cells(SETS))), brute_force.score_rows(SETS)
    )


def test_roll_up_packs_addresses_losslessly_before_shuffle(table, written_plans, root):
    transactions_df = table(
        [(address, ADDRESS, 1) for address in [*ADDRESS_VARIANTS, None]] * 2,
        TRANSACTIONS_SCHEMA,
    )
    assert (
        len(
            AddressPacking.of(transactions_df, "to_address")
            .pack(transactions_df, "to_address")
            .first()
            .to_address
        )
        == 21
    )
    assert_same_rows(
        roll_up(transactions_df),
        [(address, ADDRESS, 2) for address in ADDRESS_VARIANTS],
    )
    roll_up(transactions_df.repartition(2)).write.parquet(root)
    assert "unhex" in written_plans[-1].partition("Exchange hashpartitioning")[2]


def test_large_key_lookup_prefilters_rows_before_shuffle(spark, as_if_huge, capsys):
    wallets_df = spark.range(5000).selectExpr("string(nullif(id, 0)) AS wallet")
    matched_df = filter_by_keys(
        wallets_df,
        distinct_keys(
            wallets_df.filter("wallet IS NULL OR wallet LIKE '%7'"), "wallet"
        ),
    )
    matched_df.explain()
    assert (
        "BroadcastHashJoin"
        in capsys.readouterr().out.partition("Exchange hashpartitioning(wallet")[2]
    )
    assert_same_rows(matched_df, [(str(n),) for n in range(7, 5000, 10)])


def test_job_keeps_addresses_packed_until_publishing(spark, table, written_plans, root):
    transactions_df = table(
        [(wallet, contract, 1) for wallet in ADDRESS_VARIANTS for contract in "xy"],
        TRANSACTIONS_SCHEMA,
    )
    target = PublishedFolder(spark, root)
    report = run_similarity_job(transactions_df, target, CleaningRules(blocked=["y"]))
    assert "contract:binary" in written_plans[-1]
    assert report.top_contracts == [
        ("x", len(ADDRESS_VARIANTS)),
        ("y", len(ADDRESS_VARIANTS)),
    ]
    assert_same_rows(
        target.read(),
        [
            (wallet_1, wallet_2, 1.0)
            for wallet_1 in ADDRESS_VARIANTS
            for wallet_2 in ADDRESS_VARIANTS
        ],
    )


def test_daily_store_shuffles_packed_addresses_and_compresses_output(
    spark, table, written_plans, root
):
    store = DailyStore(spark, root)
    rows = [(address, None, 1) for address in ADDRESS_VARIANTS]
    store.add(
        table(rows, TRANSACTIONS_SCHEMA).selectExpr("*", "DATE '2024-01-01' AS date_"),
        "history",
    )
    assert "hex(" in written_plans[-1].partition("Exchange")[0]
    assert all(
        name.endswith(".zstd.parquet") for name in store.days.read().inputFiles()
    )
    assert_same_rows(store.days.read().drop("date_"), rows)


def test_encoding_uses_packed_addresses_and_preserves_string_order(
    cells, written_plans
):
    vectors = build_encoded_vectors(
        cells({address: {"x"} for address in ADDRESS_VARIANTS})
    )
    assert "unhex" in written_plans[-1]
    assert [
        row.address for row in vectors.wallets().orderBy("wallet").collect()
    ] == sorted(ADDRESS_VARIANTS)
    assert vectors.n_rows == len(ADDRESS_VARIANTS)


def test_connector_compresses_staged_rows(spark, codecs):
    targets.Connector(spark, "noop", {}).replace(spark.range(3))
    assert codecs == ["zstd"]


def test_document_collection_supports_compression(spark, table, root):
    collection = targets.DocumentCollection.in_folder(spark, root, compression="gzip")
    collection.replace(table([("a", "b", 0.5)], SCORES_SCHEMA))
    assert all(name.endswith(".json.gz") for name in collection.read().inputFiles())
    assert_same_rows(collection.read(), [("a", "b", 0.5)])


def test_score_lines_sink_compresses_staged_scores(spark, table, codecs, root):
    targets.ScoreLines(spark, root).replace(table([("a", "b", 0.5)], SCORES_SCHEMA))
    assert codecs == ["zstd"]


def test_only_candidate_wallet_transactions_are_shuffled(
    spark, as_if_huge, written_plans
):
    transactions_df = spark.range(900).selectExpr(
        "string(id) AS from_address", "'x' AS to_address", "DATE '2024-01-01' AS date_"
    )
    candidate_vectors = build_vectors(
        spark.range(300).selectExpr("string(id) AS wallet", "'x' AS contract")
    )
    assert (
        scripted_groups._build_day_vectors(transactions_df, candidate_vectors).n_rows
        == 300
    )
    assert any("bit_or" in plan for plan in written_plans)


def test_large_job_publishes_pairs_without_shuffling_them(
    spark, cells, as_if_huge, written_plans, root
):
    target = PublishedFolder(spark, root)
    run_similarity_job(
        cells(SETS).selectExpr(
            "wallet from_address", "contract to_address", "1 tx_count"
        ),
        target,
    )
    assert not shuffles_pairs(written_plans)
    assert_same_rows(target.read(), brute_force.score_rows(SETS))


def test_overlaps_pass_through_wallet_columns_without_shuffling_pairs(
    cells, as_if_huge, capsys
):
    vectors = build_vectors(
        cells(SETS).withColumn("index", F.ascii("wallet") - ord("a"))
    )
    pairs_df = compute_overlaps(vectors, carried=["index"]).select(
        "index_1", "index_2", "n_common"
    )
    pairs_df.explain()
    assert not shuffles_pairs([capsys.readouterr().out])
    assert_same_rows(pairs_df, [(0, 1, 2), (0, 2, 2), (1, 2, 1)])


def test_centrality_materializes_one_value_per_wallet(cells, monkeypatch):
    original_materialize = centrality.materialize_measured
    value_counts = []

    def materialize_and_count(df, **metric_exprs):
        materialized_df, metrics = original_materialize(
            df, n_values="count(value)", **metric_exprs
        )
        value_counts.append(metrics["n_values"])
        return materialized_df, metrics

    monkeypatch.setattr(centrality, "materialize_measured", materialize_and_count)
    centrality_df = centrality.centrality(
        build_encoded_vectors(cells({"a": "xyz", "b": "xyz"}))
    )
    assert_same_rows(centrality_df, [("a", 1.0), ("b", 1.0)])
    assert set(value_counts) == {2}


def test_recurring_pairs_are_grouped_by_packed_addresses(table, capsys):
    pairs_df = find_recurring_pairs(
        table(
            [(ADDRESS, "b", week / 4, week) for week in (1, 3)],
            f"{SCORES_SCHEMA}, week int",
        )
    )
    pairs_df.explain()
    assert "hex(" in capsys.readouterr().out.partition("Exchange")[0]
    assert_same_rows(pairs_df, [(ADDRESS, "b", 2, 1, 3, 0.5)])


def test_interactions_are_materialized_with_packed_addresses(table, written_plans):
    edges_df = table([(ADDRESS, "x", 1)] * 2, TRANSACTIONS_SCHEMA).withColumnRenamed(
        "tx_count", "interactions_num"
    )
    assert_same_rows(wallet_similarity(edges_df), [(ADDRESS, ADDRESS, 1.0)])
    assert "contract:binary" in written_plans[-1]


def test_decode_scores_restores_full_matrix_from_upper_triangle(table):
    wallets_df = table([(ADDRESS, 0), ("b", 1)], "address string, entity_id long")
    upper_triangle_df = table(
        [(0, 0, 1.0), (0, 1, 0.5)], "wallet_1 long, wallet_2 long, similarity double"
    )
    assert_same_rows(
        decode_scores(upper_triangle_df, wallets_df),
        [(ADDRESS, ADDRESS, 1.0), (ADDRESS, "b", 0.5), ("b", ADDRESS, 0.5)],
    )


def test_recommendations_avoid_per_vote_shuffle_and_exclude_existing_high_weight_edges(
    spark, table, written_plans, root
):
    rows = [
        (wallet, contract, 1)
        for wallet, contracts in SETS.items()
        for contract in contracts
    ] + [("c", "x", 99)]
    recommend_top_contracts(
        screen(
            roll_up(table(rows, TRANSACTIONS_SCHEMA)),
            CleaningRules(weight_percentile=50),
        ),
        k=2,
    ).write.parquet(root)
    assert_same_rows(spark.read.parquet(root), [("b", "z", 1, 2 / 6**0.5 + 1 / 2)])
    vote_shuffle_pattern = (
        r"hashpartitioning\((wallet#\w+, contract#|contract_1#\w+, contract_2#)"
    )
    assert not any(re.search(vote_shuffle_pattern, plan) for plan in written_plans)
