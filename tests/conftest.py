"""Shared fixtures for Spark sessions and input directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from taktline import PlantConfig, build_session
from taktline.plans import intake
from tests.messy_plant import generate_messy_tables
from tests.support import write_input_tables
from tests.tiny_plant import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and automatic broadcast joins disabled, to mimic execution at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_factory() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_factory() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def cleaned_config(
    spark: SparkSession, messy_plant: str, tmp_path_factory: pytest.TempPathFactory
) -> PlantConfig:
    """Return a config that reads the messy plant's lots and stops from their cleaned, typed tables."""
    output = str(tmp_path_factory.mktemp("cleaned"))
    intake.clean_lots(spark, messy_plant, output)
    intake.clean_stops(spark, messy_plant, output)
    return PlantConfig(cleaned_in=output)


@pytest.fixture(scope="session")
def tiny_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("tiny"), **TABLES)


@pytest.fixture(scope="session")
def case_runner() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, case_runner
) -> Callable[[Callable], None]:
    """Run all selected cases of a parametrized test concurrently, reporting each result separately.

    Small Spark jobs are dominated by query planning, so running them sequentially would leave cores idle.
    The callback receives each case's parameters as keyword arguments.
    """
    pool, futures = case_runner

    def run_cases(check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run_cases
