"""Tests for the trained models, evaluated on held-out data or with independently computed metrics."""

import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparison import assert_same_rows, connect, collect_rows
from walletkin import CleaningRules, VersionedTable
from walletkin.learning.bots import BotModel, build_activity_features, classify_bots
from walletkin.learning.segments import segment_wallets
from walletkin.learning.tastes import fit_preference_model, train_and_recommend
from walletkin.operators.vectors import build_encoded_vectors
from walletkin.queries import models
from walletkin.queries.standard import FIRST_TEST_DAY, build_run_cte, standard_rules
from walletkin.sources.dataset import SCHEMAS, load

LOADED_AT = datetime(2022, 11, 2)
DAY = date(2022, 11, 1)


def test_bot_classifier_meets_auc_threshold_on_held_out_wallets(spark, data_dir):
    test_labels = connect(data_dir).sql(
        f"""
        SELECT address, bool_or(is_bot) FROM wallet_labels SEMI JOIN tx_daily ON address = from_address
        WHERE is_bot IS NOT NULL GROUP BY address HAVING min(labelled_at) >= DATE '{FIRST_TEST_DAY}'"""
    )
    held_out = dict(test_labels.fetchall())
    rows = collect_rows(models.bot_classifier(spark, data_dir))
    scores = {wallet: score for wallet, split, score in rows if split == "test"}
    assert scores.keys() == held_out.keys()
    assert all(0 <= score <= 1 for _, _, score in rows)
    bot_scores = np.array(
        [score for wallet, score in scores.items() if held_out[wallet]]
    )
    non_bot_scores = np.array(
        [score for wallet, score in scores.items() if not held_out[wallet]]
    )
    assert np.mean(np.sign(bot_scores[:, None] - non_bot_scores) + 1) / 2 >= 0.85


def test_held_out_labels_do_not_leak_into_saved_model(spark, data_dir, root):
    transactions = load(spark, data_dir, "tx_daily")
    labels = load(spark, data_dir, "wallet_labels")
    scores, metrics = classify_bots(
        transactions, labels, FIRST_TEST_DAY, f"{root}/first"
    )
    held_out = [row.wallet for row in scores.filter("split = 'test'").collect()]
    flipped_labels = labels.withColumn(
        "is_bot", col("is_bot") != col("address").isin(held_out)
    )
    _, flipped_metrics = classify_bots(
        transactions, flipped_labels, FIRST_TEST_DAY, f"{root}/second"
    )
    assert flipped_metrics.auc == pytest.approx(1 - metrics.auc)
    saved_model = BotModel.load(spark, f"{root}/second/model")
    assert_same_rows(
        build_activity_features(transactions).select("wallet", saved_model.score()),
        collect_rows(scores.drop("split")),
    )


def test_single_class_labels_produce_constant_scores(table, root):
    transactions = table(
        [(None, "a", None, None, LOADED_AT), (DAY, "b", "x", -3, LOADED_AT)],
        SCHEMAS["tx_daily"],
    )
    labels = table([("a", True, LOADED_AT)], SCHEMAS["wallet_labels"])
    scores, metrics = classify_bots(transactions, labels, FIRST_TEST_DAY, root)
    assert_same_rows(scores, [("a", "train", 0.5), ("b", "unlabelled", 0.5)])
    assert metrics.auc is None


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    activity = (
        connect(folder)
        .sql(
            """
        SELECT from_address, count(DISTINCT to_address), greatest(sum(tx_count), 0), count(DISTINCT date_)
        FROM tx_daily WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    segments = dict(collect_rows(models.wallet_segments(spark, folder)))
    assert len(segments) == len(activity)
    labels, points = np.array([segments[row[0]] for row in activity]), np.log1p(
        [row[1:] for row in activity]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.2 * (points**2).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )


def test_identical_wallets_form_one_saved_segment(spark, table, root):
    transactions = table(
        [(DAY, wallet, "x", 3, LOADED_AT) for wallet in "abc"], SCHEMAS["tx_daily"]
    )
    assert_same_rows(
        segment_wallets(transactions, root), [(wallet, 0) for wallet in "abc"]
    )
    assert_same_rows(
        VersionedTable(spark, root).read().drop("standardised"), [(0, 1.0, 3.0, 1.0)]
    )


def test_preference_model_outperforms_popularity_baseline(spark, data_dir, root):
    train_from = f"FROM tx_daily WHERE date_ < DATE '{FIRST_TEST_DAY}'"
    select_pairs = "SELECT from_address, to_address"
    sets = brute_force.load_filtered_sets(data_dir, build_run_cte(train_from))
    users = brute_force.invert_sets(sets)
    known_pairs = set(
        connect(data_dir).sql(f"{select_pairs} {train_from}").fetchall()
    ) | {(wallet, wallet) for wallet in sets}
    test_pairs = set(
        connect(data_dir)
        .sql(f"{select_pairs} {train_from.replace('<', '>=')}")
        .fetchall()
    )
    targets = {
        (wallet, contract)
        for wallet, contract in test_pairs - known_pairs
        if wallet in sets and contract in users
    }
    ranking = sorted(users, key=lambda contract: (-len(users[contract]), contract))
    baseline_pairs = {
        (u, c)
        for u in sets
        for c in [c for c in ranking[:100] if (u, c) not in known_pairs][:10]
    }

    transactions = load(spark, data_dir, "tx_daily")
    rules = standard_rules(spark, data_dir)
    recommendations, metrics = train_and_recommend(
        transactions, rules, FIRST_TEST_DAY, root
    )
    recommended_pairs = {
        (wallet, contract) for wallet, _, contract, _ in collect_rows(recommendations)
    }
    assert len(recommended_pairs) == 10 * len(sets)
    assert not recommended_pairs & known_pairs
    expected_counts = (
        len(targets),
        len(recommended_pairs & targets),
        len(baseline_pairs & targets),
    )
    assert (
        metrics.n_targets,
        metrics.model_hits,
        metrics.popularity_hits,
    ) == expected_counts
    assert metrics.model_hits >= 5 * metrics.popularity_hits
    assert VersionedTable(spark, f"{root}/mixtures").read().select(
        "wallet"
    ).distinct().count() == len(sets)


def test_preference_model_keeps_all_topics_and_contracts_and_predicts_exact_top_k(
    cells,
):
    # Four groups of sixty contracts, each built around one popular contract, plus a wallet active in all four.
    sets = {
        f"{group} fan {n}": {group, f"{group}{n}", f"{group}{n // 2}"}
        for group in "abcd"
        for n in range(60)
    }
    sets["everywhere"] = {*"abcd", *(f"a{n}" for n in range(45))}
    vectors = build_encoded_vectors(cells(sets))
    model = fit_preference_model(vectors)
    known_pairs = vectors.rows.select("wallet", "contract")
    topics = collect_rows(model.tastes)
    used = brute_force.group(collect_rows(known_pairs))
    mixtures = brute_force.group(
        (wallet, (topic, weight))
        for wallet, topic, weight in collect_rows(model.mixtures)
    )
    assert (
        len(topics),
        len({row[0] for row in topics}),
        max(map(len, mixtures.values())),
    ) == (4 * 61, 4, 4)
    predictions = brute_force.group(
        (wallet, (c, score))
        for wallet, c, score in collect_rows(model.predict(known_pairs, 10))
    )
    for wallet, weights in (
        (wallet, dict(mixture)) for wallet, mixture in mixtures.items()
    ):
        scores = {
            c: weights[topic] * prob
            for topic, c, prob in topics
            if topic in weights and c not in used[wallet]
        }
        assert brute_force.best(dict(predictions[wallet]), 10) == brute_force.best(
            scores, 10
        )


def test_recommends_fewer_than_k_only_when_candidates_are_exhausted(table, root):
    pairs = [("a", "x"), ("a", "y"), ("b", "x"), ("y", "z")]
    transactions = table(
        [(DAY, *pair, 1, LOADED_AT) for pair in pairs], SCHEMAS["tx_daily"]
    )
    recommendations, _ = train_and_recommend(
        transactions, CleaningRules(), FIRST_TEST_DAY, root
    )
    assert_same_rows(
        recommendations,
        [
            ("a", 1, "z", False),
            ("b", 1, "y", True),
            ("b", 2, "z", False),
            ("y", 1, "x", False),
        ],
    )


def test_candidates_are_filtered_and_ranked_in_one_shuffle(
    table, root, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(DAY, *pair, 1, LOADED_AT) for pair in ("ax", "ay", "bx")] + [
        (FIRST_TEST_DAY, "b", "y", 1, LOADED_AT)
    ] * 2
    recommendations, metrics = train_and_recommend(
        table(rows, SCHEMAS["tx_daily"]), CleaningRules(), FIRST_TEST_DAY, root
    )
    assert_same_rows(recommendations, [("b", 1, "y", True)])
    assert (metrics.n_targets, metrics.model_hits, metrics.popularity_hits) == (1, 1, 1)
    ranking_plans = [plan for plan in written_plans if "WindowGroupLimit" in plan]
    assert len(ranking_plans) == 2
    assert not any(
        re.search(r"hashpartitioning\((place#|wallet#\w+, contract#)", plan)
        for plan in ranking_plans
    )


def test_embedding_dot_products_correlate_with_similarity(spark, data_dir):
    sets = brute_force.load_filtered_sets(data_dir)
    embeddings = dict(collect_rows(models.wallet_embeddings(spark, data_dir)))
    vectors = np.array([embeddings[wallet] for wallet in sets])
    row_index = {wallet: n for n, wallet in enumerate(sets)}
    assert vectors.shape == (len(embeddings), 32)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    dot_products = vectors @ vectors.T
    scores = np.zeros((len(sets), len(sets)))
    for (u, v), score in brute_force.scores(sets).items():
        scores[row_index[u], row_index[v]] = score if u != v else np.nan
    masks = scores >= 0.5, (scores > 0) & (scores < 0.5), scores == 0
    strong_mean, weak_mean, unrelated_mean = (
        dot_products[mask].mean() for mask in masks
    )
    assert strong_mean >= 0.7
    assert strong_mean > weak_mean > 0.1 > unrelated_mean
