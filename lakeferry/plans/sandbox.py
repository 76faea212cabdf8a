"""An empty warehouse for running a job without touching production tables.

The backend depends only on the session config, never on the data. If
``spark.lakeferry.sandbox.url`` is set, the sandbox is a new schema in that JDBC database.
``spark.lakeferry.sandbox.connections`` limits its connections, and other settings with that
prefix, such as ``user`` and ``password``, are passed as JDBC options.
"""

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

from lakeferry.plans.scratch import runs_in_one_process, scratch_dir
from lakeferry.session import get_settings_by_prefix
from lakeferry.sources.jdbc import JdbcWarehouse
from lakeferry.sources.warehouse import CatalogWarehouse, Warehouse

SANDBOX_SETTINGS = "spark.lakeferry.sandbox"


def sandbox_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in the configured JDBC database, falling back to the Spark catalog."""
    return _configured_warehouse(spark) or catalog_warehouse(spark)


def jdbc_sandbox(spark: SparkSession) -> JdbcWarehouse:
    """Create a warehouse in the configured JDBC database, falling back to an embedded database."""
    return _configured_warehouse(spark) or embedded_warehouse(spark)


def embedded_warehouse(spark: SparkSession, connections: int = 4) -> JdbcWarehouse:
    """Create a warehouse in a new schema of a process-local Derby database, deleted on exit."""
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SANDBOX_SETTINGS}.url to a database that all executors can reach"
        )
    derby_dir = _derby_home().name
    spark._jvm.System.setProperty("derby.stream.error.file", f"{derby_dir}/derby.log")
    return JdbcWarehouse(
        spark,
        f"jdbc:derby:{derby_dir}/db;create=true",
        _generate_sandbox_name(),
        connections,
    )


def catalog_warehouse(spark: SparkSession) -> CatalogWarehouse:
    """Create a catalog database backed by scratch storage."""
    database = _generate_sandbox_name()
    sql_args = {"location": scratch_dir(spark, "warehouse")}
    spark.sql(f"CREATE DATABASE {database} LOCATION :location", args=sql_args)
    return CatalogWarehouse(spark, database)


def _configured_warehouse(spark: SparkSession) -> JdbcWarehouse | None:
    if not spark.conf.get(f"{SANDBOX_SETTINGS}.url", None):
        return None
    options = get_settings_by_prefix(spark, SANDBOX_SETTINGS)
    url = options.pop("url")
    connections = options.pop("connections", JdbcWarehouse.connections)
    warehouse = JdbcWarehouse(
        spark, url, _generate_sandbox_name(), int(connections), options
    )
    warehouse.execute(f"CREATE SCHEMA {warehouse.schema}")
    return warehouse


def _generate_sandbox_name() -> str:
    return f"sandbox_{uuid.uuid4().hex[:12]}"


@functools.cache
def _derby_home() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="lakeferry-derby-", ignore_cleanup_errors=True
    )
