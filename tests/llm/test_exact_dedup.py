import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm import exact_dedup, queries
from walletkin.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    ignoring_case_and_spacing,
)


@pytest.fixture
def hot_rows(monkeypatch, configure):
    """Configure 16 range partitions and return skewed synthetic rows, over a third of which share one text."""
    monkeypatch.setattr(exact_dedup, "MIN_RANGE_ROWS", 1)
    configure("spark.sql.shuffle.partitions", "16")
    rng = random.Random(0)
    texts = [
        "the same long beginning " + plain.random_text(rng, 1, "ab") for _ in range(300)
    ] + ["hot"] * 200
    texts += [
        None,
        "",
        "",
        "x" * 300_000,
        "x" * 300_000,
        "x" * 300_000 + "y",
        "hot ",
        "Hot",
        "\0",
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize("keep_largest", [False, True])
def test_groups_duplicates_across_range_partitions(documents, hot_rows, keep_largest):
    groups = defaultdict(list)
    for doc_id, text in hot_rows:
        groups[text or ""].append(doc_id)
    select_id = max if keep_largest else min
    expected = [
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    docs = documents(hot_rows)
    assert_same_rows(group_exact_duplicates(docs, keep_largest=keep_largest), expected)
    deduplicated = drop_exact_duplicates(docs, keep_largest=keep_largest)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "content"),
        [(select_id(ids), "content") for ids in groups.values()],
    )


def test_single_shuffle_distributes_hot_key_evenly(documents, hot_rows):
    sorted_docs = exact_dedup._range_sort_rows(
        documents(hot_rows), exact_dedup.unchanged, False
    )
    plan = sorted_docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert (
        max(
            Counter(row.range for row in sorted_docs.select("range").collect()).values()
        )
        < len(hot_rows) / 10
    )


def test_normalization_with_duplicate_rows_and_null_ids(documents):
    docs = documents(
        [
            (2, " A\u00a0 b\n"),
            (2, " A\u00a0 b\n"),
            (None, "a b"),
            (3, "a B"),
            (None, "c"),
            (None, "c"),
        ]
    )
    expected = [
        (2, 2, 4, True),
        (2, 2, 4, False),
        (None, 2, 4, False),
        (3, 2, 4, False),
    ]
    expected += [(None, None, 2, True), (None, None, 2, False)]
    assert_same_rows(
        group_exact_duplicates(docs, ignoring_case_and_spacing).drop("text_sha256"),
        expected,
    )


def test_handles_empty_input(documents):
    assert (
        group_exact_duplicates(documents([])).collect()
        == drop_exact_duplicates(documents([])).collect()
        == []
    )


def test_matches_sql_on_standard_documents(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        queries.exact_copies(spark, data_dir),
        connection.sql(queries.EXACT_COPIES_SQL).fetchall(),
    )
