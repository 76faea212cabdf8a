"""Run the dimension jobs on a directory of raw tables against a sandbox warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.dimensions import loads, targets
from lakeferry.dimensions.transforms import dim_product
from lakeferry.plans.sandbox import sandbox_warehouse
from lakeferry.plans.scratch import scratch_dir
from lakeferry.sources.tables import read_table


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer dimension, adding title, full name and salary bucket."""
    return _load_and_read_dimension(spark, data_dir, loads.CUSTOMER)


def dim_employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the employee dimension, adding the full name."""
    return _load_and_read_dimension(spark, data_dir, loads.EMPLOYEE)


def dim_account_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the account dimension."""
    return _load_and_read_dimension(spark, data_dir, loads.ACCOUNT)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product dimension, zero-filling null amounts and casting timestamps to dates."""
    return _load_and_read_dimension(spark, data_dir, loads.PRODUCT)


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four dimensions with a restart halfway, and return statistics for each table."""
    warehouse = sandbox_warehouse(spark)
    tmp_dir = scratch_dir(spark, "dimension-refresh")
    for stop_after in (loads.EMPLOYEE.name, None):
        loads.refresh_dimensions(
            spark, data_dir, warehouse, f"{tmp_dir}/run", tmp_dir, stop_after
        )

    def get_stats(load_order: int, dimension: loads.Dimension) -> DataFrame:
        df = warehouse.read(dimension.table)
        return df.agg(
            F.lit(dimension.name).alias("dimension"),
            F.lit(load_order).alias("load_order"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_distinct(dimension.key).alias("distinct_keys"),
            F.min(dimension.key).alias("min_key"),
            F.max(dimension.key).alias("max_key"),
        )

    return reduce(
        DataFrame.union, (get_stats(*load) for load in enumerate(loads.LOAD_ORDER, 1))
    )


def dimension_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged values that are too long for the warehouse's columns."""
    return loads.find_overlong_values(spark, data_dir)


def product_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast products to the warehouse schema and quarantine nonconforming rows."""
    products = dim_product(read_table(spark, data_dir, "stg_product"))
    tmp_dir = scratch_dir(spark, "conforming-products")
    return loads.publish_conforming(
        products, targets.PRODUCT_SCHEMA, f"{tmp_dir}/products", f"{tmp_dir}/quarantine"
    )


def _load_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: loads.Dimension
) -> DataFrame:
    warehouse = sandbox_warehouse(spark)
    loads.load_dimension(
        spark, dimension, data_dir, warehouse, scratch_dir(spark, "catalog")
    )
    return warehouse.read(dimension.table, split_on=dimension.key)
