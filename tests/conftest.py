from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import duck_connection


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quoteflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quoteflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """The small tables with nulls, repeated rows and repeated keys, when present."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="session")
def small_duck(small_tables):
    return duck_connection(small_tables)


@pytest.fixture(scope="session")
def odd_duck(odd_tables):
    return duck_connection(odd_tables)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="quoteflow-case-")
