"""Write directory trees with file paths derived from the data, which Spark's built-in writers do not support."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    ceil,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    raise_error,
    split,
    when,
    xxhash64,
)

from walletkin.filesystem import FileSystem
from walletkin.sources.listing import get_parent_folder
from walletkin.workspace import materialize, scratch_scope

TARGET_FILE_BYTES = 128 << 20


def write_files(chunks: DataFrame, root: str) -> None:
    """Write one file per ``path`` under a new ``root``, concatenating its rows' ``content`` in arbitrary order.

    Tasks write directly to the final paths in parallel, and a retried task overwrites the same files.
    A path that escapes the root raises an error before anything is written.
    """
    filesystem = FileSystem(chunks.sparkSession, root)
    if filesystem.exists(root):
        raise FileExistsError(root)
    uri = filesystem.uri_for_tasks(root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, itemgetter(0)):
            arrow_fs.create_dir(f"{base_path}/{path}".rpartition("/")[0])
            with arrow_fs.open_output_stream(
                f"{base_path}/{path}", compression=None, buffer_size=1 << 16
            ) as file:
                for _, content in file_rows:
                    file.write(content or b"")
        return iter(())

    validated_chunks = chunks.select(
        _validate_relative_path(col("path")).alias("path"),
        col("content").cast("binary"),
    )
    write_plan = (
        validated_chunks.repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(write_partition, "path string")
    )
    write_plan.write.format("noop").mode("append").save()
    filesystem.make_folder(root)


def write_folder_tree(lines: DataFrame, root: str) -> None:
    """Write each ``line`` to a text file in the parent folder of its ``path``, splitting large outputs into part files."""
    rows = lines.select(
        _validate_relative_path(get_parent_folder(col("path"))).alias("folder"),
        concat("line", lit("\n")).alias("content"),
        xxhash64(*lines.columns).alias("hash"),
    )
    with scratch_scope(lines.sparkSession):
        file_counts = rows.groupBy("folder").agg(
            ceil(F.sum(octet_length("content")) / TARGET_FILE_BYTES).alias("n_files")
        )
        path = concat("folder", lit("/part-"), pmod("hash", "n_files"), lit(".txt"))
        write_files(
            rows.dropna()
            .join(materialize(file_counts), "folder")
            .select(path.alias("path"), "content"),
            root,
        )


def _validate_relative_path(path: Column) -> Column:
    segments = array_remove(array_remove(split(path, "/"), ""), ".")
    traversal_error = raise_error(concat(lit("this path leaves the root: "), path))
    return when(array_contains(segments, ".."), traversal_error).otherwise(
        array_join(segments, "/")
    )
