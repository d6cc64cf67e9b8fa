"""Parse potentially malformed CSV objects from a table of ``path``, ``line_no`` and ``line``.

Each object has its own header on line 1, and any line may be malformed. Spark's CSV reader binds
columns by position and cannot report where a bad line came from, so the lines are parsed as a table:
headers are resolved once per object and joined to the data lines. No object has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from walletkin.functions.evaluation import prevent_inlining
from walletkin.functions.parsing import parse_csv_fields, iso_date, parse_integer
from walletkin.sources.listing import get_relative_path
from walletkin.workspace import materialize

TRANSACTION_FIELDS = ["date_", "from_address", "to_address", "tx_count"]
MAX_COLUMNS = 10_000


def read_lines(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """Read all text files under ``root`` as numbered lines, with ``path`` relative to ``root``.

    ``path_filter`` is a predicate on ``path``; non-matching files are not opened. Large files are split:
    lines are numbered within each split, then offset by the line count of the preceding splits.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    lines = lines.select(
        get_relative_path(spark, root, col("_metadata.file_path")).alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    filtered_df = lines if path_filter is None else lines.filter(path_filter)
    indexed_df = materialize(
        filtered_df.withColumn("serial", monotonically_increasing_id())
    )
    split_stats = indexed_df.groupBy("path", "split").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    n_preceding_lines = F.sum("size").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("size")
    offsets = materialize(
        split_stats.select(
            "path", "split", (n_preceding_lines + 1 - col("first")).alias("shift")
        )
    )
    line_no = col("serial") + col("shift")
    return indexed_df.join(offsets, ["path", "split"]).select(
        "path", line_no.alias("line_no"), "line"
    )


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse each data line into a validation ``status`` and, if the status is ``ok``, typed values.

    Invalid lines get the first applicable status of ``bad_header``, ``bad_shape`` (malformed quoting
    or wrong field count), ``bad_date`` and ``bad_count``.
    """
    typed_df = _extract_fields(lines, TRANSACTION_FIELDS).withColumns(
        {"day": iso_date(col("field_0")), "count": parse_integer(col("field_3"))}
    )
    status = coalesce(
        "fault",
        when(col("field_0").isNotNull() & col("day").isNull(), "bad_date"),
        when(col("field_3").isNotNull() & col("count").isNull(), "bad_count"),
        lit("ok"),
    )
    column_mapping = zip(
        TRANSACTION_FIELDS, ["day", "field_1", "field_2", "count"], strict=True
    )
    value_columns = [
        when(col("status") == "ok", col(source)).alias(name)
        for name, source in column_mapping
    ]
    return typed_df.withColumn("status", status).select(
        "path", "line_no", "line", "status", *value_columns
    )


def select_fields(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Select ``path``, ``line_no`` and ``fields`` (as strings) from the lines that conform to their header.

    Objects missing a requested field are skipped; ``skipped_objects`` lists them. If ``fields`` is
    empty, select every field found in any header, with nulls where an object lacks the field.
    """
    names = list(fields) or _collect_header_names(lines)
    valid_df = _extract_fields(lines, names, required=bool(fields)).filter(
        col("fault").isNull()
    )
    return valid_df.select(
        "path",
        "line_no",
        *[col(f"field_{i}").alias(name) for i, name in enumerate(names)],
    )


def skipped_objects(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the objects skipped by ``select_fields``, with their ``header`` (null if missing)."""
    is_valid_header = when(
        col("line_no") == 1, _is_valid_header(parse_csv_fields(col("line")), fields)
    )
    skipped_df = (
        lines.groupBy("path")
        .agg(count_if(is_valid_header).alias("usable"))
        .filter(col("usable") == 0)
    )
    headers = lines.filter(col("line_no") == 1).select(
        "path", col("line").alias("header")
    )
    return skipped_df.select("path").join(headers, "path", "left")


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") == 1).select(
        "path", parse_csv_fields(col("line")).alias("names")
    )


def _collect_header_names(lines: DataFrame) -> list[str]:
    names_df = (
        _extract_headers(lines)
        .select(posexplode("names").alias("place", "name"))
        .filter(col("name") != "")
    )
    rows = (
        names_df.groupBy("name")
        .agg(avg("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_COLUMNS} different fields; choose some"
        )
    return [row.name for row in rows]


def _occurs_once(names: Column, name: str) -> Column:
    return size(names) - size(array_remove(names, name)) == 1


def _is_valid_header(names: Column, fields: Sequence[str]) -> Column:
    is_valid = names.isNotNull()
    for name in fields:
        is_valid &= _occurs_once(names, name)
    return is_valid


def _extract_fields(
    lines: DataFrame, fields: Sequence[str], required: bool = True
) -> DataFrame:
    """Extract ``fields`` from data lines as ``field_0``, ``field_1``, etc., with any parse error in ``fault``."""
    names = col("names")
    positions = [
        when(_occurs_once(names, name), array_position(names, name) - 1).cast("int")
        for name in fields
    ]
    headers = _extract_headers(lines).filter(
        _is_valid_header(names, fields if required else ())
    )
    headers = materialize(
        headers.select(
            "path",
            size(names).alias("width"),
            array(*positions).cast("array<int>").alias("places"),
        )
    )
    data_lines = lines.filter(col("line_no") != 1).join(headers, "path", "left")
    data_lines = data_lines.withColumn(
        "values", prevent_inlining(parse_csv_fields(col("line")))
    )
    is_well_formed = col("values").isNotNull() & (size("values") == col("width"))
    parse_error = when(col("width").isNull(), "bad_header").when(
        ~is_well_formed, "bad_shape"
    )
    raw_values = [get("values", col("places")[i]) for i in range(len(fields))]
    value_columns = [
        when(value != "", value).alias(f"field_{i}")
        for i, value in enumerate(raw_values)
    ]
    return data_lines.select(
        "path", "line_no", "line", parse_error.alias("fault"), *value_columns
    )
