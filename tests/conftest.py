from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    # A non-UTC session zone: every UTC calendar result must not depend on it.
    scratch = tempfile.mkdtemp(prefix="skymart-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("skymart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return str(Path(data_root()) / "sf0.01")


@pytest.fixture(scope="session")
def small_tables_dir() -> str:
    return str(Path(data_root()) / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables_dir() -> str:
    return str(Path(data_root()) / "odd")
