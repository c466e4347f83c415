import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lanternway.session import SPARK_CONFIG
from lanternway.storage.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR whose tables the queries are compared on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose unintended dependencies on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, request) -> str:
    return str(data_root / request.config.getoption("--tables"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
