"""Read transactions from a DataFrame, catalog table or connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from walletkin.functions.aggregates import alias_columns

_ADDRESS_TYPES = (StringType, IntegralType)
_DAY_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class ColumnMapping:
    """Maps source columns to the standard transaction fields.

    If ``count`` is None, each row counts as one transaction. If ``day`` is None, rows have no date
    and cannot be filtered by period. ``identity`` lists the event ID columns used to deduplicate
    a source with at-least-once delivery.
    """

    wallet: str = "from_address"
    contract: str = "to_address"
    count: str | None = "tx_count"
    day: str | None = "date_"
    identity: Sequence[str] = ()


def as_transactions(
    source: DataFrame, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Validate the source schema and map its columns to the standard transaction schema.

    The result has ``date_`` (if mapped), ``from_address``, ``to_address`` and ``tx_count``, which
    is a ``bigint`` unless the source count has a fractional type.
    """
    columns = {
        "from_address": _get_validated_column(
            source, mapping.wallet, _ADDRESS_TYPES
        ).cast("string"),
        "to_address": _get_validated_column(
            source, mapping.contract, _ADDRESS_TYPES
        ).cast("string"),
        "tx_count": _count(source, mapping.count),
    }
    if mapping.day is not None:
        columns = {
            "date_": _get_validated_column(source, mapping.day, _DAY_TYPES).cast(
                "date"
            ),
            **columns,
        }
    id_columns = {
        f"_id_{i}": _get_validated_column(source, name, DataType)
        for i, name in enumerate(mapping.identity)
    }
    mapped_df = source.select(*alias_columns(columns | id_columns))
    return mapped_df.distinct().drop(*id_columns) if id_columns else mapped_df


def read_table(
    spark: SparkSession, name: str, mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Read transactions from a catalog table or view."""
    return as_transactions(spark.read.table(name), mapping)


def read_connector(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    mapping: ColumnMapping = ColumnMapping(),
) -> DataFrame:
    """Read transactions from any Spark data source, such as ``parquet``, ``jdbc`` or ``bigquery``."""
    return as_transactions(
        spark.read.format(source_format).options(**options).load(), mapping
    )


def _count(source: DataFrame, name: str | None) -> Column:
    if name is None:
        return lit(1).cast("bigint")
    count = _get_validated_column(source, name, NumericType)
    return count.cast(
        "bigint" if isinstance(source.schema[name].dataType, IntegralType) else "double"
    )


def _get_validated_column(
    source: DataFrame, name: str, allowed_types: type | tuple[type, ...]
) -> Column:
    if name not in source.columns:
        raise ValueError(f"the source has no column {name!r}; it has {source.columns}")
    actual_type = source.schema[name].dataType
    if not isinstance(actual_type, allowed_types):
        raise ValueError(
            f"the source's column {name!r} cannot be of type {actual_type.simpleString()}"
        )
    return col("`" + name.replace("`", "``") + "`")
