"""Headcount and the management hierarchy. Each employee row is one period of employment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key
from lakeferry.functions.numbers import fill_default, money_sum
from lakeferry.operators.hierarchy import subtree_totals, find_roots
from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.months import require_month
from lakeferry.schemas import MONEY_TOTAL


def monthly_headcount(
    employees: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute headcount and total hourly pay per department on the last day of each month.

    Overlapping employment periods are deduplicated per person, keeping the latest start date.
    """
    range_start, range_end = (
        F.lit(datetime.strptime(require_month(month), "%Y%m").date())
        for month in (first_month, last_month)
    )
    month_starts = F.sequence(
        range_start, range_end, F.make_ym_interval(months=F.lit(1))
    )
    national_id = F.col("employeenationalidalternatekey")
    employee_months = employees.select(
        national_id.alias("person"),
        F.when(national_id.isNull(), F.col("employeekey")).alias("unnamed"),
        "employeekey",
        "departmentname",
        "baserate",
        "startdate",
        "enddate",
        F.explode(month_starts).alias("month"),
    )
    month_end = F.last_day("month")
    end_date = F.col("enddate")
    active = employee_months.filter(
        (F.col("startdate") <= month_end) & (end_date.isNull() | (end_date > month_end))
    )
    deduplicated = latest_per_key(
        active, ["month", "person", "unnamed"], ["startdate", "employeekey"]
    )
    return deduplicated.groupBy(
        to_month_key("month").alias("month_key"), "departmentname"
    ).agg(
        F.count("*").alias("headcount"), money_sum("baserate").alias("total_base_rate")
    )


def reporting_lines(employees: DataFrame) -> DataFrame:
    """Return each row's management chain and its status: ``rooted``, ``orphaned`` or ``loop``."""
    edges = employees.select("employeekey", "parentemployeekey").toDF("key", "parent")
    status = F.when(F.col("top").isNull(), "loop").when(F.col("orphaned"), "orphaned")
    return find_roots(edges, with_path=True).select(
        F.col("key").alias("employeekey"),
        F.col("top").alias("top_key"),
        "depth",
        F.col("path").alias("key_path"),
        status.otherwise("rooted").alias("line_status"),
    )


def org_rollup(employees: DataFrame) -> DataFrame:
    """Roll up report counts, levels, pay and vacation hours over each employee row's subtree."""
    edges = employees.select(
        F.col("employeekey").alias("key"),
        F.col("parentemployeekey").alias("parent"),
        F.lit(1).cast("long").alias("members"),
        fill_default("baserate", 0).cast(MONEY_TOTAL).alias("org_base_rate"),
        fill_default("vacationhours", 0).cast("long").alias("org_vacation_hours"),
    )
    totals = subtree_totals(edges, ["members", "org_base_rate", "org_vacation_hours"])
    direct_reports = (
        edges.filter("key != parent").groupBy(F.col("parent").alias("key")).count()
    )
    return totals.join(direct_reports, "key", "left").select(
        F.col("key").alias("employeekey"),
        fill_default("count", 0).alias("direct_reports"),
        (F.col("members") - 1).alias("all_reports"),
        F.col("height").alias("levels_below"),
        "org_base_rate",
        "org_vacation_hours",
    )
