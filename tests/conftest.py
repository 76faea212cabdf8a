"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lakeferry.operators.joins import HOT_KEY_ROWS_SETTING
from lakeferry.plans.sandbox import catalog_warehouse, embedded_warehouse
from lakeferry.session import build_local_session
from lakeferry.sources.warehouse import Warehouse
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
            # Whole-stage codegen costs more time than it saves on tiny inputs.
            "spark.sql.codegen.wholeStage": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the smallest sample tables, with edge-case rows added to each."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(
        f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(data_dir)
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to sample tables large enough for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force large-input code paths on small data: salting, shuffle joins and many partitions."""
    configure(HOT_KEY_ROWS_SETTING, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


@pytest.fixture(params=[embedded_warehouse, catalog_warehouse])
def warehouse(request: pytest.FixtureRequest, spark: SparkSession) -> Warehouse:
    """Return an empty warehouse, parametrized over each backend."""
    return request.param(spark)
