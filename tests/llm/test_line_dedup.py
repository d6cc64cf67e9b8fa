import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm import line_dedup
from walletkin.llm.edit_distance import bounded_edit_distance
from walletkin.llm.line_dedup import remove_duplicate_lines


@settings(max_examples=400)
@given(st.text("abé", max_size=30), st.integers(0, 6), st.integers(0, 5), st.integers())
def test_bounded_edit_distance_matches_levenshtein(source, n_edits, limit, seed):
    target = plain.apply_random_edits(random.Random(seed), source, n_edits)
    distance = plain.levenshtein(source, target)
    assert bounded_edit_distance(source, target, limit) == (
        distance if distance <= limit else None
    )


def brute_force_dedup_lines(texts, max_edits):
    seen, rows = set(), []
    for doc_id in sorted(texts):
        kept_lines = []
        removed_line_nos = []
        near_dup_line_nos = []
        for line_no, line in enumerate(texts[doc_id].split("\n")):
            limit = min(max_edits, len(line) // 5)
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= limit
            )
            if line not in seen and any(
                plain.levenshtein(line, other) <= limit for other in candidates
            ):
                near_dup_line_nos.append(line_no)
            if line in seen or line_no in near_dup_line_nos:
                removed_line_nos.append(line_no)
            else:
                kept_lines.append(line)
            seen |= {line} if line.strip() else set()
        rows.append(
            (doc_id, "\n".join(kept_lines), removed_line_nos, near_dup_line_nos)
        )
    return rows


@pytest.mark.parametrize(
    "max_edits, tile_characters", [(2, line_dedup.TILE_CHARACTERS), (3, 1500)]
)
def test_line_dedup_matches_brute_force(
    documents, monkeypatch, max_edits, tile_characters
):
    monkeypatch.setattr(line_dedup, "TILE_CHARACTERS", tile_characters)
    rng = random.Random(max_edits)
    # Synthetic lines of varying length with edited variants, plus many lines with a common prefix.
    originals = [plain.random_text(rng, 40)[:length] for length in range(1, 52, 2)]
    lines = [
        plain.apply_random_edits(rng, line, rng.randint(0, 5))
        for line in originals
        for _ in range(8)
    ]
    lines += [f"posted in news by {plain.random_text(rng, 1)}" for _ in range(40)] + [
        "",
        " \t",
    ] * 5
    rng.shuffle(lines)
    texts = {
        rng.randint(-(2**50), 2**50): "\n".join(lines[start : start + 4])
        for start in range(0, len(lines), 4)
    }
    expected = brute_force_dedup_lines(texts, max_edits)
    result = remove_duplicate_lines(documents(texts.items()), max_edits)
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines", "near_lines"), expected
    )
    assert sum(len(near_dup_line_nos) for *_, near_dup_line_nos in expected) > 50


def test_handles_edge_case_rows_and_long_lines(documents):
    long_line = plain.random_text(random.Random(0), 30_000)
    rows = [(1, "a\na"), (1, "a\na"), (None, "a\na"), (2, None), (3, "")]
    rows += [(4, long_line), (5, f"X{long_line}X\n"), (6, f"{long_line}YYY")]
    expected = [
        *[(1, "a", [1], [])] * 2,
        (None, "a\na", [], []),
        (2, None, [], []),
        (3, "", [], []),
        (4, long_line, [], []),
        (5, "", [0], [0]),
        (6, f"{long_line}YYY", [], []),
    ]
    result = remove_duplicate_lines(documents(rows)).select(
        "doc_id", "text", "removed_lines", "near_lines", "near"
    )
    assert_same_rows(result, [(*row, "near") for row in expected])


def test_handles_empty_input(documents):
    assert remove_duplicate_lines(documents([])).collect() == []
