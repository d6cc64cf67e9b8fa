import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from tests.odd_tables import write_edge_case_tables
from walletkin.operators import cleaning, joins, percentiles, threshold_join, vectors
from walletkin.session import build_session
from walletkin.workspace import create_local_table

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the standard tables with about 2,000 wallets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory containing the smallest standard tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir
    )
    return str(output_dir)


@pytest.fixture
def table(spark):
    return lambda rows, schema: create_local_table(spark, list(rows), schema)


@pytest.fixture
def cells(table):
    """Return a factory that builds a ``(wallet, contract)`` DataFrame from ``{wallet: contracts}``."""

    def build(sets):
        rows = [
            (wallet, contract)
            for wallet, contracts in sets.items()
            for contract in sorted(contracts)
        ]
        return table(rows, "wallet string, contract string")

    return build


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session configs and restore the original values after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of every DataFrame the test writes, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    configure("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    return plans


@pytest.fixture
def as_if_huge(monkeypatch, configure):
    """Lower all size thresholds so that small inputs exercise the code paths for large and skewed data."""
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(joins, "MAX_TASKS", 5)
    monkeypatch.setattr(vectors, "MAX_SET_SIZE", 5)
    monkeypatch.setattr(percentiles, "SMALL_VALUES", 2)
    monkeypatch.setattr(cleaning, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(cleaning, "MANY_CONTRACTS", 0)
    monkeypatch.setattr(threshold_join, "SMALL_CONTRACT", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
