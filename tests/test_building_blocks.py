"""Tests for percentiles, tiled joins, ranking and the shared workspace."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparison import assert_same_rows, collect_rows
from tests.odd_tables import EDGE_CASE_ADDRESSES
from walletkin.operators import joins
from walletkin.operators.percentiles import (
    SMALL_VALUES,
    materialize_with_percentile,
    compute_percentile,
    compute_quantiles,
)
from walletkin.operators.ranking import number_rows, top_k_per_group
from walletkin.workspace import (
    materialize,
    release,
    get_row_count,
    scratch_scope,
    get_shared_folder,
)


@given(
    values=st.lists(st.integers(-(10**12), 10**12), min_size=1),
    percent=st.floats(0, 100),
)
def test_percentile_interpolates_linearly(table, values, percent):
    df = table([(value,) for value in [*values, None]], "v bigint")
    _, actual = materialize_with_percentile(df, "v", percent)
    assert actual == pytest.approx(np.percentile(values, percent), abs=1e-3)


@pytest.mark.parametrize("percent", [10, 25, 50, 75, 90])
def test_clamping_does_not_affect_percentile(table, percent):
    values = [-SMALL_VALUES * 3, -SMALL_VALUES, 1, SMALL_VALUES, SMALL_VALUES * 3]
    _, actual = materialize_with_percentile(
        table(zip(values), "v bigint"), "v", percent
    )
    assert actual == pytest.approx(np.percentile(values, percent))


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_percentile_splits_buckets_to_distinguish_close_values(table, kind):
    values = [10**12 + offset for offset in [*range(3000), 10**8]]
    random.Random(0).shuffle(values)
    actual = compute_percentile(table(zip(values), f"v {kind}"), "v", 37.31)
    assert actual == pytest.approx(np.percentile(values, 37.31), abs=1e-3)


def test_computes_requested_quantile_per_group(table):
    rows = (
        [("a", value, 0.5) for value in range(4)]
        + [(None, value, 1.0) for value in range(9)]
        + [("c", 1, None)]
    )
    df = table(rows, "name string, value bigint, quantile double")
    assert_same_rows(compute_quantiles(df, ["name"]), [("a", 1.5), (None, 8.0)])


def test_tiled_join_matches_inner_join(table, as_if_huge):
    sizes = {
        "hot": (20, 14),
        "left": (30, 1),
        "right": (2, 25),
        "cold": (2, 2),
        "alone": (9, 0),
        None: (7, 7),
    }
    left_df = table(
        [(key, n) for key, (size, _) in sizes.items() for n in range(size)],
        "key string, a int",
    )
    right_df = table(
        [(key, n) for key, (_, size) in sizes.items() for n in range(size)],
        "key string, b int",
    )
    assert_same_rows(
        joins.tiled_join(left_df, right_df, ["key"]),
        collect_rows(left_df.join(right_df, "key")),
    )


def test_self_join_distributes_hot_key_across_tasks(spark, as_if_huge):
    df = spark.range(90).withColumn("key", lit("hot"))
    partition_sizes = [
        count
        for _, count in collect_rows(
            joins.self_join(df, ["key"]).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 90 * 90
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / joins.MAX_TASKS


def test_rows_are_numbered_across_partitions_in_byte_order(table, as_if_huge):
    numbered_df = number_rows(
        table(zip(EDGE_CASE_ADDRESSES), "address string"),
        ["address"],
        "number",
        start=5,
    )
    assert_same_rows(
        numbered_df,
        [
            (address, n)
            for n, address in enumerate(
                sorted(EDGE_CASE_ADDRESSES, key=str.encode), start=5
            )
        ],
    )


def test_top_k_supports_per_group_limits(spark):
    df = spark.range(3000).selectExpr("id", "int(id % 3) AS wanted")
    assert_same_rows(
        top_k_per_group(df, ["wanted"], ["id"], col("wanted")),
        [(1, 1, 1), (2, 2, 1), (5, 2, 2)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_per_group(
        spark.range(9).selectExpr("id", "id % 2 AS side"), ["side"], ["id"], 3
    ).explain()
    assert "Partial" in capsys.readouterr().out


def test_failed_task_attempt_does_not_affect_output_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise OSError("lost the executor")

    flaky_df = spark.range(0, 101, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    materialized_df, median = materialize_with_percentile(flaky_df, "id", 50)
    assert (materialized_df.count(), get_row_count(materialized_df), median) == (
        101,
        101,
        50,
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
        assert inner_path.exists()
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_materialize_enables_skew_join_optimization_unless_disabled(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    default_session = spark.newSession()
    opted_out_session = spark.newSession()
    opted_out_session.conf.set(config_key, "false")
    for session in (default_session, opted_out_session):
        materialize(session.range(1))
    assert (
        default_session.conf.get(config_key),
        opted_out_session.conf.get(config_key),
    ) == ("true", "false")


def test_release_deletes_only_files_of_released_table(spark):
    released_df, retained_df = (materialize(spark.range(3)) for _ in range(2))
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (released_df, retained_df)
    ]
    release(released_df)
    assert [path.exists() for path in paths] == [False, True]
