"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("obsflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="obsflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture
def one_row_group(spark, tmp_path):
    """A topic export of 3000 records in one row group, whose file is read in several parts."""
    path = tmp_path / "one-row-group"
    rows = spark.range(3000).coalesce(1).selectExpr(
        "binary(string(id)) AS key", "binary(concat(id, ',2020,1,1,1,2,3')) AS value", "'weather' AS topic",
        "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp", "0 AS timestampType",
    )
    rows.write.parquet(str(path))
    size = sum(f.stat().st_size for f in path.glob("*.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size // 8))
    yield str(path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
