import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("storepulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    candidate = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return candidate if os.path.isdir(candidate) else path


def pytest_configure(config):
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
