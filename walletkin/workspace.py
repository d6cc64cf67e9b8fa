"""Materialization of intermediate tables in the cluster's shared folder.

A result that several steps read is written once as Parquet under ``spark.checkpoint.dir``. This
truncates its lineage, protects it from executor loss and gives the optimiser accurate size statistics,
so Spark broadcasts it only when it is small and otherwise uses a shuffle join that AQE can split for skew.
"""

import tempfile
import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walletkin.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Halves the size of tables of hex addresses, which the default codec cannot compress.
ADDRESS_CODEC = "zstd"

_WRITE_OPTIONS = {
    # Keeps the file size, which Spark uses to choose a broadcast join, close to the in-memory size.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Splits skewed join partitions even if that requires an extra shuffle downstream.
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Deletes a step's shuffle files as soon as its result is written.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_scratch: dict[str, tuple[FileSystem, str]] = {}
_scoped_scratch: ContextVar[tuple[FileSystem, str] | None] = ContextVar(
    "scoped_scratch", default=None
)
_row_counts: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, tuple[FileSystem, str]] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, defaulting to the temp directory only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_scratch_folder(spark: SparkSession) -> tuple[FileSystem, str]:
    folder = f"{get_shared_folder(spark)}/walletkin-{uuid.uuid4().hex}"
    fs = FileSystem(spark, folder)
    fs.create_scratch(folder)
    return fs, folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is valid until the enclosing ``scratch_scope`` or the application ends."""
    return f"{_get_scratch_folder(spark)[1]}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> tuple[FileSystem, str]:
    if (scoped_scratch := _scoped_scratch.get()) is not None:
        return scoped_scratch
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        _application_scratch.setdefault(app_id, _create_scratch_folder(spark))
    return _application_scratch[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Use this for work that persists its output elsewhere, such as a job or a streaming micro-batch.
    """
    fs, folder = _create_scratch_folder(spark)
    reset_token = _scoped_scratch.set((fs, folder))
    try:
        yield
    finally:
        _scoped_scratch.reset(reset_token)
        fs.discard_scratch()


def materialize(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and return a scan of it, or return it unchanged if already materialized."""
    return frame if frame in _row_counts else materialize_measured(frame, codec)[0]


def materialize_measured(
    frame: DataFrame, codec: str | None = None, /, **measures: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute aggregate metrics, given as columns or SQL, in the same pass."""
    spark = frame.sparkSession
    observation = Observation()
    # Callers' downstream plans also rely on this setting, so leave it enabled unless the user explicitly disabled it.
    _enable_if_unset(spark, _FORCE_SKEW_JOIN_SETTING)
    metric_exprs = [
        (expr(measure) if isinstance(measure, str) else measure).alias(name)
        for name, measure in {"rows": "count(*)", **measures}.items()
    ]
    path = new_scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(spark):
        frame.observe(observation, *metric_exprs).write.options(
            **_WRITE_OPTIONS
        ).parquet(path, compression=codec)
    materialized = spark.read.schema(frame.schema).parquet(path)
    metrics = observation.get
    _row_counts[materialized] = metrics["rows"]
    _materialized_paths[materialized] = _get_scratch_folder(spark)[0], path
    return materialized, metrics


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed, such as results of earlier loop iterations."""
    for table in tables:
        fs, path = _materialized_paths.pop(table)
        fs.discard_from_scratch(path)


def _enable_if_unset(spark: SparkSession, setting: str) -> bool:
    """Enable ``setting`` if it is unset, and return whether it was changed."""
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, "true")
    return is_unset


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    was_unset = _enable_if_unset(spark, _SHUFFLE_CLEANUP_SETTING)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def get_row_count(materialized: DataFrame) -> int:
    """Return the row count of a materialized table without triggering a Spark job."""
    return _row_counts[materialized]


def select_materialized_columns(materialized: DataFrame, *columns: str) -> DataFrame:
    """Select columns from a materialized table and mark the result as materialized without rewriting it."""
    projection = materialized.select(*columns)
    _row_counts[projection] = get_row_count(materialized)
    return projection


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows that has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
