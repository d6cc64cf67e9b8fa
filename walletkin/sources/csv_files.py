"""Read well-formed CSV files with Spark's built-in parser. For malformed files, see ``export_lines``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    length,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from walletkin.sources.tables import ColumnMapping, as_transactions
from walletkin.workspace import materialize

# RFC 4180 with a header: quotes are escaped by doubling, whitespace is preserved and only empty fields are null.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Validate each file's header against the schema and fail fast on type mismatches.
CSV_VALIDATION_OPTIONS = {"enforceSchema": "false", "mode": "FAILFAST"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], fields: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files that share a header, using explicit types instead of schema inference.

    The header must contain every column in ``types``, in any order; extra columns are read as strings.
    ``fields`` selects and orders the output columns (all by default). Uncompressed files are split
    across tasks. Files with quoted line breaks have their lines assembled into records before parsing.
    """
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    missing = [name for name in dict.fromkeys([*types, *fields]) if name not in header]
    if missing:
        raise ValueError(
            f"the CSV header {header} does not name {missing} exactly once"
        )
    # Spark generates names for unnamed columns, such as a row index, but header validation needs the originals.
    raw_header = ["" if name == f"_c{i}" else name for i, name in enumerate(header)]
    schema = StructType(
        [
            StructField(name, DataType.fromDDL(types.get(name, "string")))
            for name in raw_header
        ]
    )
    df = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **CSV_VALIDATION_OPTIONS)
        .csv(path)
    )
    # Safe to collect: these paths are a subset of the file index that Spark already holds on the driver.
    multiline_files = (
        spark.read.text(path)
        .filter(_has_odd_quotes())
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    if multiline_files:
        is_multiline_file = col("_metadata.file_path").isin(
            [row.file_path for row in multiline_files]
        )
        records = _assemble_records(
            spark.read.text(path, lineSep="\n").filter(is_multiline_file)
        )
        df = df.filter(~is_multiline_file).union(_parse_records(records, schema))
    df = df.toDF(*header)
    return df.select(*fields) if fields else df


def read_transactions_csv(
    spark: SparkSession,
    path: str,
    mapping: ColumnMapping = ColumnMapping(),
    count_type: str = "bigint",
) -> DataFrame:
    """Read daily transaction counts from CSV. Empty addresses become null; values such as ``NA`` stay strings.

    Set ``count_type`` to ``double`` if the counts contain a decimal point.
    """
    types = {
        mapping.day: "date",
        mapping.wallet: "string",
        mapping.contract: "string",
        mapping.count: count_type,
    }
    types.pop(None, None)
    return as_transactions(read_csv(spark, path, types), mapping)


def _has_odd_quotes() -> Column:
    line = col("value")
    return line.contains('"') & (
        (length(line) - length(replace(line, lit('"')))) % 2 == 1
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble text lines into complete CSV records, each with its ``file`` and an ``is_header`` flag.

    A line with an odd number of quotes opens or closes a multiline record. The cumulative count of
    such lines in preceding splits determines whether a split starts inside a record.
    """
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    lines = lines.selectExpr(
        *metadata_exprs, "monotonically_increasing_id() AS serial", "value"
    )
    lines = materialize(lines.withColumn("odd", _has_odd_quotes().cast("int")))
    split_stats = lines.groupBy("file", "split").agg(
        F.sum("odd").alias("n_odd"), F.min("serial").alias("first")
    )
    n_odd_before_split = F.sum("n_odd").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("n_odd")
    n_odd_within_split = F.sum("odd").over(
        Window.partitionBy("file", "split").orderBy("serial")
    ) - col("odd")
    annotated_df = lines.join(
        materialize(split_stats.withColumn("n_odd", n_odd_before_split)),
        ["file", "split"],
    ).withColumns(
        {
            "odd_before": col("n_odd") + n_odd_within_split,
            "is_header": expr("split = 0 AND serial = first"),
        }
    )
    record_id = expr(
        "if(odd = 0 AND odd_before % 2 = 0, serial, -1 - odd_before div 2)"
    )
    record_text = array_join(
        sort_array(collect_list(struct("split", "serial", "value")))["value"], "\n"
    )
    return annotated_df.groupBy("file", record_id).agg(
        regexp_replace(record_text, r"\r\z", "").alias("value"),
        bool_or("is_header").alias("is_header"),
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``records`` into typed rows, using the same parser and validation as a CSV file scan."""
    value = col("value")
    options = {**CSV_DIALECT, "mode": "FAILFAST"}
    expected_header = ",".join(schema.names).replace('"', "").lower()
    has_bad_header = col("is_header") & (
        lower(replace(value, lit('"'))) != expected_header
    )
    has_bad_quoting = value.contains("\n") & ~value.rlike(_VALID_RECORD_PATTERN)
    error = raise_error(concat(lit("the header or the quoting is wrong in "), "file"))
    is_data_row = when(has_bad_header | has_bad_quoting, error).otherwise(
        ~col("is_header") & (trim(value) != "")
    )
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
    )
    return (
        records.filter(is_data_row)
        .select(from_csv(value, positional_schema.toDDL(), options).alias("row"))
        .select("row.*")
    )
