"""Shared pytest fixtures for the Spark session and the generated test tables."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyframe.session import build_session

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=os.environ.get("TEST_TABLES", "odd").split())
def tables(request: pytest.FixtureRequest, data_dir: Path) -> str:
    """Return the directory of each dataset selected by ``TEST_TABLES``.

    ``odd`` is sf0.01 with extra nulls and duplicates; plain sf0.01 is used if it is missing.
    """
    dataset_dir = data_dir / request.param
    return str(
        data_dir / "sf0.01"
        if request.param == "odd" and not dataset_dir.exists()
        else dataset_dir
    )


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def executed_steps(spark: SparkSession) -> Iterator[Callable[[], list[str]]]:
    """Yield a function that lists the physical plan operators executed since its last call.

    Operators come from the final plan of every query, including queries run inside jobs.
    """

    def flatten_plan(node: dict) -> list[str]:
        return [
            node["simpleString"],
            *(op for child in node["children"] for op in flatten_plan(child)),
        ]

    def get_executed_operators() -> list[str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        events = [
            json.loads(line)
            for line in event_log.readlines()
            if '"sparkPlanInfo"' in line
        ]
        final_plans = {event["executionId"]: event["sparkPlanInfo"] for event in events}
        return [op for plan in final_plans.values() for op in flatten_plan(plan)]

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    with next(
        Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    ).open() as event_log:
        event_log.seek(0, os.SEEK_END)
        yield get_executed_operators


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_small_tasks(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so small inputs span many tasks, as a large table would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, configure: Callable[[str, str], None]
) -> None:
    """Run a test with and without automatic broadcast joins to simulate small and large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)
