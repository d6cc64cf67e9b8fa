import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm import queries, simhash


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return plain.connected_components(fingerprints, edges)


@settings(max_examples=200)
@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40), st.integers(1, 5))
def test_fingerprint_matches_reference(text, shingle_words):
    assert simhash.fingerprint(text.encode(), shingle_words) == plain.simhash(
        text, shingle_words
    )


def test_long_text_is_not_truncated():
    text = "a " * 70_000 + "b " * 80_000
    assert simhash.fingerprint(text.encode(), 4) == plain.simhash("b b b b")


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**11])
@pytest.mark.parametrize("max_distance", range(8))
def test_segment_plan_covers_max_hamming_distance(n_fingerprints, max_distance):
    segments = simhash.plan_segments(n_fingerprints, max_distance)
    assert [bit for bits, _ in segments for bit in bits] == list(range(64))
    assert sum(radius + 1 for _, radius in segments) == max_distance + 1


@pytest.mark.parametrize("planned_for", [100, 10**11])
def test_finds_all_near_duplicates_across_tiles(table, monkeypatch, planned_for):
    plan = simhash.plan_segments(planned_for, 4)
    monkeypatch.setattr(simhash, "plan_segments", lambda *_: plan)
    monkeypatch.setattr(simhash, "TILE_ROWS", 5)
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values = (
        centres
        + [flip_random_bits(centre, rng.choice([4, 4, 5])) for centre in centres]
        + [2**63 | 2**42 | 3]
    )
    values += [flip_random_bits(centres[2], rng.randint(0, 5)) for _ in range(200)]
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    result = simhash.group_fingerprints(
        table(signed_rows, "doc_id long, fingerprint long"), 4
    )
    assert_same_rows(
        result.drop("fingerprint"), brute_force_groups(fingerprints, 4).items()
    )


def test_handles_edge_case_rows(documents):
    blank_rows = [(5, None), (3, ""), (4, " \n")]
    docs = documents(
        [
            *blank_rows,
            (1, "One two"),
            (1, "One two"),
            (2, "one\ttwo"),
            (None, "one two"),
        ]
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), [(3,), (1,), (1,), (None,)])
    assert simhash.group_near_duplicates(documents([])).collect() == []


def test_matches_brute_force_on_standard_documents(spark, data_dir, corpus):
    fingerprints = {doc["doc_id"]: plain.simhash(doc["text"]) for doc in corpus}
    groups = brute_force_groups(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_documents(spark, data_dir), expected)


def test_probes_are_not_broadcast_despite_small_size_estimate(
    table, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    groups = simhash.group_fingerprints(
        table([(1, 0), (2, 7), (3, -1)], "doc_id long, fingerprint long"), 4
    )
    assert_same_rows(groups.drop("fingerprint"), [(1, 1), (2, 1), (3, 3)])
    [search_plan] = [plan for plan in written_plans if "MapInArrow" in plan]
    assert "Broadcast" not in search_plan


def test_assigns_groups_without_broadcast_join(table, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    groups = simhash.group_fingerprints(
        table([(1, 0), (2, 7), (3, -1)], "doc_id long, fingerprint long"), 4
    )
    assert_same_rows(groups, [(1, 0, 1), (2, 7, 1), (3, -1, 3)])
    groups.explain()
    assert "Broadcast" not in capsys.readouterr().out
