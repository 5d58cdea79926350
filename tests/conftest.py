"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from forecourt import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_OPTIONS,
    OTHER_TIME_ZONE,
    session_options,
    write_sources,
)
from tests.worked_example import WORKED_EXAMPLE


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "2m",
        "spark.log.level": "ERROR",
    }
    return build_session("forecourt tests", options)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_INPUT_OPTIONS):
        yield


@pytest.fixture
def other_time_zone(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, OTHER_TIME_ZONE):
        yield


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("worked_example"), **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))
