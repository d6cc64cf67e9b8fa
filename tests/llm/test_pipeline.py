import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from walletkin.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)

# Synthetic rows: an all-null row, empty and very long texts, a duplicate row, and two ids with the same text.
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (1, None, "x", "s", 0),
    (2, "", "x", "s", 0),
    *[(3, "abc dea bcd", "x", None, 11)] * 2,
    (4, "klm nok lmn", "y", "s", None),
    (5, "klm nok lmn", None, "s", 11),
    (6, plain.random_text(random.Random(1), 50_000, "abcde"), "x", "s", 0),
]
# Names of the stages' output and internal columns.
RESERVED_COLUMNS = "score lang_pred fingerprint component_id origin turn block weight budget n_tokens length start ids".split()


@pytest.fixture
def odd_docs(clashing):
    return clashing(EDGE_CASE_ROWS, SCHEMA).selectExpr(
        "*", *[f"'mine' AS {name}" for name in RESERVED_COLUMNS]
    )


def test_each_stage_processes_previous_stage_output(spark, clashing):
    rng = random.Random(0)
    # Two synthetic languages, with most documents coming from a single source.
    clean_rows = [
        (
            n,
            plain.random_text(rng, 80, ["abcde", "klmno"][n % 2]),
            "xy"[n % 2],
            "hot" if n > 9 else None,
            None,
        )
        for n in range(60)
    ]
    long_text = plain.random_text(rng, 20_000, "abcde")
    edge_cases = [
        (60, None),
        (61, ""),
        (62, "1234 !!"),
        (63, clean_rows[20][1]),
        (64, long_text),
        (65, long_text + " ab"),
        (None, "abc dea"),
    ]
    docs = clashing(
        [
            *clean_rows,
            clean_rows[30],
            *[(doc_id, text, None, "hot", 0) for doc_id, text in edge_cases],
        ],
        SCHEMA,
    )

    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 30, 63, 64, 65, None])
    assert id_counts["exact_dedup"] == id_counts["language_id"] - Counter([20, 30])
    assert id_counts["simhash_near_dedup"] == id_counts["exact_dedup"] - Counter([65])
    assert id_counts["source_mixing"].keys() <= id_counts["simhash_near_dedup"].keys()
    assert all(id_counts["source_mixing"][n] > 1 for n in range(10))
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, 5, 6]),
        ("exact_dedup", [2, 3, 5, 6]),
        ("simhash_near_dedup", [None, 1, 3, 3, 4, 6]),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, odd_docs, name, kept):
    result = STAGES[name](spark, odd_docs, "")
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    assert result.dtypes == odd_docs.dtypes and set(rows) <= set(odd_docs.collect())


def test_mixing_handles_edge_cases_in_isolation(spark, odd_docs):
    result = corpus_pipeline.mix_sources(spark, odd_docs, "")
    rows = result.collect()
    id_counts = Counter(row.doc_id for row in rows)
    # The null source has only two rows, so it is upsampled to the maximum number of epochs.
    assert (
        id_counts.pop(3) == 2 * 4
        and id_counts[6] == 1
        and id_counts <= Counter([4, 5, 6])
    )
    assert result.dtypes == odd_docs.dtypes and set(rows) <= set(odd_docs.collect())


def test_packing_handles_edge_cases_in_isolation(spark, odd_docs):
    pieces = (
        corpus_pipeline.pack_sequences(spark, odd_docs, "")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {piece.doc_id for piece in first_pieces if piece.doc_tokens == 1} == {
        None,
        1,
        2,
    }
    seq_lengths = Counter()
    for piece in pieces:
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 4096 and seq_lengths.total() == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_run_handles_empty_input(spark, table, tmp_path):
    table([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and {"sequence_id", "offset", "ids"} <= set(
        packed.columns
    )


def test_near_dedup_does_not_broadcast_search_keys(spark, documents, written_plans):
    docs = documents([(1, "one two"), (2, "One two"), (3, "three")])
    assert sorted(
        row.doc_id for row in STAGES["simhash_near_dedup"](spark, docs, "").collect()
    ) == [1, 3]
    assert any("SortMergeJoin [key" in plan for plan in written_plans)
    assert not any("BroadcastHashJoin [key" in plan for plan in written_plans)
