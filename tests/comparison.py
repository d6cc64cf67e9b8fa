"""Helpers for comparing Spark results with DuckDB query results."""

import math
import os

import duckdb
from pyspark.sql import DataFrame

from walletkin.sources.dataset import SCHEMAS

_SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str):
    """Return a DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert [_SQL_TYPES[dtype] for _, dtype in df.dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert_same_rows(df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if type(value) is not float]), [
        value for value in row if type(value) is float
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
