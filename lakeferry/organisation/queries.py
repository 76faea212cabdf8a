"""Staff and account reports that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.organisation import accounts, staff
from lakeferry.sources.tables import read_table


def employee_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end headcount and total hourly pay per department for 2019 and 2020."""
    return staff.monthly_headcount(
        read_table(spark, data_dir, "stg_employee"), "201901", "202012"
    )


def employee_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reporting line to its root, and flag orphans and cycles."""
    return staff.reporting_lines(read_table(spark, data_dir, "stg_employee"))


def employee_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, pay and vacation hours to each manager."""
    return staff.org_rollup(read_table(spark, data_dir, "stg_employee"))


def account_hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signed bridge table from each account to all its ancestors."""
    return accounts.account_bridge(read_table(spark, data_dir, "stg_account"))
