"""Predefined queries over a directory containing the standard tables.

Each query is a function that takes ``(spark, data_dir)`` and runs the library with the standard settings.
Queries that can be expressed in SQL are followed by an equivalent DuckDB statement, and the tests
verify that both return the same rows.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "similarity",
    "jobs",
    "edges",
    "matrix",
    "reports",
    "serving",
    "files",
    "maintenance",
    "graph",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
