import os
import time
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from dueline import build_session
from dueline.session import temporary_settings
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS

pytest.register_assert_rewrite("tests.comparison")

QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            # Query planning dominates test time, so tune the JVM for startup over throughput.
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes rows as tracker tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)
