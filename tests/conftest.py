import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import large_cluster_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession that retries a failed task once, to mimic a cluster.

    Uses a non-UTC time zone to catch results that assume UTC.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.local.dir", str(base_dir / "local"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_cluster(spark):
    return large_cluster_session(spark)


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest sample tables."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of sample tables with enough text for meaningful estimates and models."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and hot keys."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory with an empty version of every table."""
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.ROWS, [])
    )


@pytest.fixture
def losing_executor(spark, tmp_path):
    """Wrap a DataFrame to simulate executor loss: the first task to finish fails and upstream stages must rerun."""
    shuffle_dir = Path(spark.conf.get("spark.local.dir"))
    failure_marker = tmp_path / "lost"

    def fail_once(batches):
        yield from batches
        if not failure_marker.exists():
            failure_marker.touch()
            for file in shuffle_dir.rglob("shuffle_*"):
                file.unlink(missing_ok=True)
            raise RuntimeError("executor lost")

    yield lambda df: df.mapInArrow(fail_once, df.schema)
    assert failure_marker.exists()
