"""List bucket objects and filter them by path or by the date in their path."""

import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    url_decode,
    when,
)

from walletkin.filesystem import FileSystem
from walletkin.functions.parsing import iso_date
from walletkin.operators.joins import MAX_TASKS
from walletkin.period import Period
from walletkin.workspace import create_local_table, materialize_measured

# Date-partitioned folders, with one subfolder per day.
LAYOUTS = ("transactions", "action_receipt_actions")

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, updated_at timestamp_ntz"
)
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 64


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files with their ``path`` (relative to ``root``), ``size_bytes`` and ``updated_at``.

    Unlike a Spark scan, this includes empty files and names starting with ``_`` or ``.``. Folders at
    each depth are listed in parallel through Arrow, which uses the executors' own credentials.
    """
    uri = FileSystem(spark, root).uri_for_tasks(root)
    columns = {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "updated_at": pa.timestamp("us"),
    }
    schema = pa.schema(columns)

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        entries = (
            (
                folder + entry.base_name,
                entry.type == fs.FileType.Directory,
                entry.size,
                entry.mtime,
            )
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}")
            )
        )
        for rows in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    folders = create_local_table(spark, [("",)], "folder string")
    n_folders = 1
    level_dfs = []
    while n_folders:
        n_tasks = min(math.ceil(n_folders / _FOLDERS_PER_TASK), MAX_TASKS)
        entries_df = folders.repartition(n_tasks, "folder").mapInArrow(
            list_folders, _ENTRY_SCHEMA
        )
        level_df, metrics = materialize_measured(
            entries_df, n_folders=count_if("is_folder")
        )
        folders = level_df.filter("is_folder").selectExpr("path || '/' AS folder")
        n_folders = metrics["n_folders"]
        level_dfs.append(level_df)
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")


def get_relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Convert a file URI to a URL-decoded path relative to ``root``."""
    prefix = FileSystem(spark, root).absolute_path(root).rstrip("/") + "/"
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(prefix) + 1))


def get_parent_folder(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if it has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def compute_folder_sizes(objects: DataFrame) -> DataFrame:
    """Sum object sizes in bytes per ``folder``, excluding subfolders."""
    return objects.groupBy(get_parent_folder(col("path")).alias("folder")).agg(
        F.sum("size_bytes").alias("size_bytes")
    )


def filter_by_path_substring(objects: DataFrame, substring: str) -> DataFrame:
    """Return the objects whose path contains ``substring`` (literal, case-sensitive match)."""
    return objects.filter(col("path").contains(substring))


def with_file_date(
    objects: DataFrame, layouts: Sequence[str], dates: Period | Collection[date]
) -> DataFrame:
    """Add ``file_date``: the first ``<layout>/<day>`` date in the path that is in ``dates``, or null if none is."""
    for layout in layouts:
        _validate_layout(layout)
    date_strings = regexp_extract_all(
        "path", lit(f"(?<![^/])(?:{'|'.join(layouts)})/([0-9-]{{10}})(?=/)")
    )
    date_filter = (
        dates.holds if isinstance(dates, Period) else lambda day: day.isin(list(dates))
    )
    return objects.withColumn(
        "file_date", get(F.filter(transform(date_strings, iso_date), date_filter), 0)
    )


def filter_by_date(
    objects: DataFrame, layout: str, dates: Period | Collection[date]
) -> DataFrame:
    """Return the objects under ``<layout>/<day>`` for any day in ``dates``, adding that day as ``file_date``."""
    dated_df = with_file_date(
        filter_by_path_substring(objects, f"{layout}/"), [layout], dates
    )
    return dated_df.filter(col("file_date").isNotNull())


def extract_folder_date(path: Column, prefix: str, layout: str) -> Column:
    """Extract the date from a path starting with ``<prefix>/<layout>/<day>/``; return null for other paths."""
    _validate_layout(layout)
    layout_prefix = f"{prefix}/{layout}/" if prefix else f"{layout}/"
    is_dated_folder = path.startswith(layout_prefix) & (
        path.substr(len(layout_prefix) + 11, 1) == "/"
    )
    return when(is_dated_folder, iso_date(path.substr(len(layout_prefix) + 1, 10)))


def compute_daily_coverage(
    objects: DataFrame, prefix: str, period: Period, layouts: Sequence[str] = LAYOUTS
) -> DataFrame:
    """Aggregate object statistics per layout and day in ``period``, including days with no objects."""
    path = col("path")
    date_by_layout = {
        layout: extract_folder_date(path, prefix, layout) for layout in layouts
    }
    dated_df = objects.withColumns(
        {
            "layout": coalesce(
                *[
                    when(day.isNotNull(), layout)
                    for layout, day in date_by_layout.items()
                ]
            ),
            "file_date": coalesce(*date_by_layout.values()),
        }
    )
    daily_stats = dated_df.groupBy("layout", "file_date").agg(
        count("*").alias("n_objects"),
        count_if(col("size_bytes") == 0).alias("n_empty"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("updated_at").alias("last_updated"),
    )
    expected_partitions = [(layout, day) for layout in layouts for day in period.days()]
    date_spine = create_local_table(
        objects.sparkSession, expected_partitions, "layout string, file_date date"
    )
    return date_spine.join(daily_stats, ["layout", "file_date"], "left").fillna(0)


def _validate_layout(layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; the known ones are {LAYOUTS}")
