import os

import pyarrow.parquet as pq
import pytest

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "item",
    "content",
    "range",
    "position",
    "result",
    "cuts",
    "near",
    "epoch",
    "count",
    "node",
]


@pytest.fixture
def clashing(table):
    """Return a DataFrame factory that appends ``CONFLICTING_COLUMNS``, each with its own name as its value."""

    def build(rows, schema):
        return table(rows, schema).selectExpr(
            "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
        )

    return build


@pytest.fixture
def documents(clashing):
    return lambda rows: clashing(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the standard documents, sorted by ``doc_id``."""
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
