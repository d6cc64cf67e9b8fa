"""Helpers for aggregations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def sum_by(key_columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``key_columns`` and sums every other column."""
    return lambda df: df.groupBy(*key_columns).agg(
        *[total(name).alias(name) for name in df.columns if name not in key_columns]
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
