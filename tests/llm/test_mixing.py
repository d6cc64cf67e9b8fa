import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm.mixing import (
    MixSettings,
    mix_documents,
    build_mix_schedule,
    solve_exponent,
)

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = [9000, 500, 500, 20]


def weights(exponent):
    return [
        size**exponent / sum(other**exponent for other in SOURCE_SIZES)
        for size in SOURCE_SIZES
    ]


def entropy(exponent):
    return -sum(weight * math.log(weight) for weight in weights(exponent))


@pytest.mark.parametrize("evenness", [0, 0.3, 1])
def test_exponent_achieves_target_entropy(evenness):
    exponent = solve_exponent(
        Counter(SOURCE_SIZES),
        sum(SOURCE_SIZES),
        MixSettings(evenness, max_epochs=math.inf),
    )
    assert entropy(exponent) == pytest.approx(
        entropy(1) + evenness * (math.log(4) - entropy(1))
    )


def test_max_epochs_caps_upsampling():
    exponent = solve_exponent(
        Counter(SOURCE_SIZES), 5000, MixSettings(evenness=1, max_epochs=3)
    )
    assert weights(exponent)[-1] * 5000 / 20 == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot be drawn"):
        solve_exponent(
            Counter(SOURCE_SIZES), 4 * sum(SOURCE_SIZES), MixSettings(max_epochs=3)
        )


def test_samples_each_source_in_permuted_blocks_up_to_token_budget(clashing, configure):
    rng = random.Random(0)
    sources = ["hot"] * 500 + ["small"] * 60 + [None] * 40
    rows = [
        (doc_id, plain.random_text(rng, rng.randint(1, 20)), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = clashing(rows, SCHEMA)
    settings = MixSettings(block_tokens=50)
    schedule = build_mix_schedule(docs, settings).collect()
    token_counts = Counter(source for _, text, source in rows for _ in text.split())
    raw_weights = {
        source: size ** schedule[0].exponent for source, size in token_counts.items()
    }
    for source, raw_weight in raw_weights.items():
        entries = sorted(
            (entry for entry in schedule if entry.source == source),
            key=lambda entry: entry.progress,
        )
        assert entries[0].budget == round(
            raw_weight / sum(raw_weights.values()) * token_counts.total()
        )
        *offsets, end = 0, *accumulate(
            len(rows[entry.doc_id][1].split()) for entry in entries
        )
        assert [entry.token_offset for entry in entries] == offsets and offsets[
            -1
        ] < entries[0].budget <= end
        epochs = [
            list(group) for _, group in groupby(entries, lambda entry: entry.epoch)
        ]
        assert all(
            len({entry.doc_id for entry in epoch}) == sources.count(source)
            for epoch in epochs[:-1]
        )
        orders = [
            tuple(block for block, _ in groupby(entry.block for entry in epoch))
            for epoch in epochs
        ]
        assert all(len(set(order)) == len(order) for order in orders) and len(
            set(orders)
        ) == len(orders)
        assert (len(epochs) == 1) == (source == "hot") and len(epochs) <= 4

    configure("spark.sql.shuffle.partitions", "9")
    mixed = mix_documents(docs, settings)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "epoch"), [(entry.doc_id, "epoch") for entry in schedule]
    )


def test_proportional_mix_handles_edge_case_rows(clashing):
    valid_rows = [
        (None, "a b", "s"),
        (1, "c", None),
        (1, "c", None),
        (2, "word " * 100_000, "s"),
    ]
    docs = clashing([*valid_rows, (3, None, "s"), (4, " ", "t")], SCHEMA)
    assert_same_rows(
        mix_documents(docs, MixSettings(evenness=0)).select("doc_id", "text", "source"),
        valid_rows,
    )


def test_uses_explicit_token_counts_and_budget(table):
    docs = table(
        [(1, "", "a", 10), (2, "", "b", 30), (3, "", "b", None)],
        f"{SCHEMA}, tokens int",
    )
    schedule = build_mix_schedule(
        docs, MixSettings(evenness=1, token_budget=60, token_column="tokens")
    )
    assert_same_rows(
        schedule.select("doc_id", "epoch"), [(1, 0), (1, 1), (1, 2), (2, 0)]
    )


def test_handles_empty_input(clashing):
    assert build_mix_schedule(clashing([], SCHEMA)).collect() == []
