from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gazetile.operators.skew import (
    MAX_BROADCAST_BYTES,
    MIN_BYTES_PER_CORE,
    ROWS_PER_TASK,
)
from tests.support.jts import Jts
from tests.support.session import settings
from tests.support.world import ReferenceModel

# Force small inputs onto the large-scale code paths: no repartitioning for parallelism, and shuffle joins with
# salted hot keys.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_BYTES: "2000",
    ROWS_PER_TASK: "50",
    MIN_BYTES_PER_CORE: "0",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the queries are run on",
    )
    parser.addoption(
        "--as-if-huge",
        action="store_true",
        help="run every test without broadcasts and with salting",
    )


@pytest.fixture(scope="session")
def spark(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> SparkSession:
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a non-UTC zone to verify that dates and hours do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config(
            map=LARGE_SCALE_CONF if request.config.getoption("--as-if-huge") else {}
        )
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def jts(spark: SparkSession) -> Jts:
    return Jts(spark)


@pytest.fixture(scope="session")
def folder(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def world(folder: str, jts: Jts) -> ReferenceModel:
    return ReferenceModel(folder, jts)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test inputs still span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")
