"""Tests for the catalog and JDBC warehouses. The JDBC tests use the embedded database."""

from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lakeferry.operators.filters import filter_month, month_ranges
from lakeferry.plans import sandbox
from lakeferry.sources.catalog import replace_table, sql_over_views
from lakeferry.sources.warehouse import CatalogWarehouse
from tests.building import table
from tests.comparing import assert_rows_equal, get_physical_plan

SCHEMA = "month string, n int"


@pytest.fixture
def jdbc(spark):
    return sandbox.embedded_warehouse(spark)


def test_overwrite_is_idempotent_and_append_adds_rows(spark, warehouse):
    schema = "t string, amount decimal(19,4), born date, seen timestamp_ntz"
    row = (" é🚕 ", Decimal("-1.2345"), date(1999, 12, 31), datetime(2020, 3, 8, 2, 30))
    rows = [row, ("", None, None, None), (None,) * 4]
    df = table(spark, schema, rows)
    for _ in range(2):
        warehouse.overwrite(df, "things")
    assert_rows_equal(warehouse.read("things"), rows)
    warehouse.append(df.select("SEEN", "born", "amount", "t"), "things")
    assert_rows_equal(warehouse.read("things"), rows * 2)


@pytest.mark.parametrize("announced", ["month", None])
def test_replace_where_preserves_non_matching_rows(spark, warehouse, announced):
    initial_df = table(spark, SCHEMA, [("a_", 1), ("a_", 1), ("ab", 2), ("c'", 3)])
    warehouse.declare("totals", SCHEMA, replaced_by=announced)
    warehouse.append(initial_df, "totals")
    for _ in range(2):
        warehouse.replace_where(
            table(spark, SCHEMA, [("a_", 5)]), "totals", "month", "a_"
        )
    warehouse.replace_where(table(spark, SCHEMA, []), "totals", "month", "c'")
    assert_rows_equal(warehouse.read("totals"), [("a_", 5), ("ab", 2)])


def test_partitioned_read_is_complete_and_balanced_despite_outliers(spark, jdbc):
    keys = (
        [None, -1, 0]
        + [20200101 + offset for offset in range(0, 1200, 10)]
        + [20200601] * 30
    )
    jdbc.create(table(spark, "k int", zip(keys)), "facts")
    facts_df = jdbc.read("facts", split_on="K")
    assert_rows_equal(facts_df, list(zip(keys)))
    partition_counts = dict(facts_df.groupBy(F.spark_partition_id()).count().collect())
    assert len(partition_counts) == jdbc.connections
    assert max(partition_counts.values()) < len(keys) / 2


@pytest.mark.parametrize("guest", [7, None])
def test_partitioned_read_spreads_skewed_key_across_all_connections(spark, jdbc, guest):
    month_rows = [(key, 20200701, 0) for key in range(10, 50)]
    month_rows += [(guest, 20200701, product) for product in [None, *range(79)]]
    other_month_rows = [(key, 20200801, 0) for key in range(1_000, 2_000)]
    jdbc.create(
        table(spark, "buyer int, d int, product int", month_rows + other_month_rows),
        "facts",
    )
    facts_df = jdbc.read(
        "facts", ["buyer", "d", "product"], month_ranges("d", "202007")
    )
    assert_rows_equal(facts_df, month_rows)
    is_skewed_key = F.col("buyer").eqNullSafe(guest)
    partition_counts = (
        facts_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(is_skewed_key))
        .collect()
    )
    assert len(partition_counts) == jdbc.connections
    assert all(
        25 <= total <= 35 and skewed_count >= 15
        for _, total, skewed_count in partition_counts
    )


def test_sandbox_is_selected_only_by_session_config(spark, jdbc, configure):
    assert isinstance(sandbox.sandbox_warehouse(spark), CatalogWarehouse)
    with mock.patch.object(sandbox, "runs_in_one_process", return_value=False):
        with pytest.raises(RuntimeError, match="sandbox.url"):
            sandbox.jdbc_sandbox(spark)
        for name, value in {"url": jdbc.url, "connections": 3, "batchsize": 5}.items():
            configure(f"{sandbox.SANDBOX_SETTINGS}.{name}", value)
        for warehouse in (
            sandbox.sandbox_warehouse(spark),
            sandbox.jdbc_sandbox(spark),
        ):
            assert (warehouse.url, warehouse.connections) == (jdbc.url, 3)
            assert warehouse.options == {"batchsize": "5"}


def test_month_filter_is_pushed_down_to_warehouse(spark, jdbc):
    jdbc.create(table(spark, "k int", zip([20200701, 202007, 20200801, None])), "facts")
    month_df = filter_month(jdbc.read("facts"), "k", "202007")
    assert_rows_equal(month_df, [(20200701,), (202007,)])
    assert "GreaterThanOrEqual(k,20200700)" in get_physical_plan(month_df)
    assert ") Filter" not in get_physical_plan(month_df)


def test_failed_overwrite_preserves_existing_rows(spark, jdbc):
    jdbc.create(table(spark, "n int", [(1,)]), "narrow")
    with pytest.raises(Py4JJavaError, match="range"):
        jdbc.overwrite(table(spark, "n bigint", [(2,), (2**40,)]), "narrow")
    assert_rows_equal(jdbc.read("narrow"), [(1,)])
    tables_df = jdbc.query("SELECT tablename FROM sys.systables")
    assert_rows_equal(tables_df.filter("tablename LIKE 'NARROW%'"), [("NARROW",)])


def test_replace_table_overwrites_orphaned_table_directory(spark):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    table(spark, SCHEMA, [("old", 1)]).write.parquet(f"{warehouse_dir}/forgotten")
    assert_rows_equal(
        replace_table(table(spark, SCHEMA, [("new", 2)]), "forgotten"), [("new", 2)]
    )


def test_sql_over_views_binds_parameters_and_replaces_existing_views(spark):
    statement = "SELECT n FROM named WHERE month = :month"
    sql_injection = "x' OR '1' = '1"
    initial_views = {"named": table(spark, SCHEMA, [("x", 1), (sql_injection, 2)])}
    assert_rows_equal(
        sql_over_views(spark, statement, initial_views, {"month": sql_injection}),
        [(2,)],
    )
    updated_views = {"named": table(spark, SCHEMA, [("x", 3)])}
    assert_rows_equal(
        sql_over_views(spark, statement, updated_views, {"month": "x"}), [(3,)]
    )
