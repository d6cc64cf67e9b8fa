import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm import queries
from walletkin.llm.arrays import counts_to_offsets
from walletkin.llm.substrings import dedup
from walletkin.llm.substrings.loser_tree import merge_runs
from walletkin.llm.substrings.suffixes import common_prefix_lengths

KEYS = st.lists(st.sampled_from([0, 1, 2**32 - 1]), min_size=4, max_size=4)


def run_merge(runs, corrupt_prefixes=False):
    runs = [np.array(sorted(run), np.uint32) for run in runs]
    words = np.vstack(runs)
    prefix_lengths = np.concatenate([common_prefix_lengths(run) for run in runs])
    input_words = (
        np.where(np.arange(4) < prefix_lengths[:, None], np.uint32(7), words)
        if corrupt_prefixes
        else words
    )
    order, merged_prefix_lengths = merge_runs(
        input_words, prefix_lengths, counts_to_offsets([len(run) for run in runs])
    )
    return words[order], merged_prefix_lengths


@settings(max_examples=150)
@given(
    st.lists(st.lists(KEYS, min_size=1, max_size=8), min_size=1, max_size=7),
    st.booleans(),
)
def test_merge_sorts_runs_without_reading_known_prefixes(runs, corrupt_prefixes):
    words, prefix_lengths = run_merge(runs, corrupt_prefixes)
    assert words.tolist() == sorted(key for run in runs for key in run)
    assert prefix_lengths.tolist() == common_prefix_lengths(words).tolist()


def make_synthetic_corpus(window):
    """Build a corpus of roughly window-sized passages in varying contexts, duplicate documents and repetitive texts."""
    rng = random.Random(window)
    passages = [
        plain.random_text(rng, window, "abcdefgh")[: window + extra]
        for extra in (-3, -1, 0, 1, 40)
    ]
    texts = [
        plain.random_text(rng, 9) + rng.choice(passages) + plain.random_text(rng, 9)
        for _ in range(150)
    ]
    texts += (
        [texts[0]] * 60
        + [plain.apply_random_edits(rng, texts[1] * 2, 2) for _ in range(20)]
        + passages
    )
    texts += [
        None,
        "",
        "é" * 3 * window,
        "ab" * 40_000,
        "\0" * (window + 1),
        "\0" * (window - 1),
        "😀" * window,
    ]
    texts += [
        plain.random_text(rng, 15_000) + passages[-1],
        passages[2][:5],
        passages[2][5:],
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def assert_matches_brute_force(result_df, texts, window):
    actual = {
        row.doc_id: ([tuple(span) for span in row.removed_spans], row.kept_bytes)
        for row in result_df.collect()
    }
    assert actual == plain.remove_duplicate_substrings(texts, window)


@pytest.mark.parametrize("window", [9, 100])
def test_removes_exactly_the_duplicate_bytes(documents, window):
    texts = make_synthetic_corpus(window)
    assert_matches_brute_force(
        dedup.remove_repeats(documents(texts.items()), window), texts, window
    )


def test_dedup_handles_skewed_anchors_and_multilevel_merges(documents, monkeypatch):
    monkeypatch.setattr(dedup, "RUN_BYTES", 4000)
    monkeypatch.setattr(dedup, "MAX_FAN_OUT", 6)
    captured_anchors = []
    find_skewed_anchors = dedup._crowded_anchors
    monkeypatch.setattr(
        dedup,
        "_crowded_anchors",
        lambda *args: captured_anchors.append(find_skewed_anchors(*args))
        or captured_anchors[0],
    )
    texts = {
        doc_id: text
        for doc_id, text in make_synthetic_corpus(50).items()
        if len(text or "") < 5000
    }
    assert_matches_brute_force(
        dedup.remove_repeats(documents(texts.items()), 50), texts, 50
    )
    assert len(captured_anchors[0]) > 0


def test_handles_edge_case_rows_and_preserves_extra_columns(documents):
    text = "0123456789é"
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, f"<{text}>"),
        (3, "<"),
        (4, "23456789è"),
    ]
    docs_df = documents(rows)
    result_df = dedup.remove_repeats(docs_df, 8)
    expected = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, "<>"),
        (3, "<"),
        (4, "\N{REPLACEMENT CHARACTER}"),
    ]
    assert result_df.columns == [*docs_df.columns, "kept_bytes", "removed_spans"]
    assert_same_rows(
        result_df.select("doc_id", "text", "cuts"), [(*row, "cuts") for row in expected]
    )
    assert dedup.remove_repeats(documents([])).collect() == []


def test_report_matches_brute_force_on_standard_corpus(spark, data_dir, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    expected = []
    for doc_id, (spans, kept_bytes) in plain.remove_duplicate_substrings(
        texts, 100
    ).items():
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
