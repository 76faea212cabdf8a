"""Test that physical plans avoid unnecessary reads, repeated parsing and extra shuffles."""

import re

from lakeferry.cases.queries import case_default_audit, case_outcomes_by_age
from lakeferry.examples import shaping, transforms
from lakeferry.sales import queries as sales
from lakeferry.sales.facts import customer_qualifies
from lakeferry.sales.monthly import totals_by_person
from lakeferry.sources.tables import read_table
from lakeferry.trips.queries import trip_stage_counts, trip_zone_hour_demand
from tests.comparing import get_physical_plan


def get_plan_operators(df):
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_monthly_totals_use_column_pruning_pushdown_and_preaggregation(
    spark, small_tables
):
    customers_df = read_table(spark, small_tables, "stg_customer").filter(
        customer_qualifies()
    )
    totals_df = totals_by_person(
        read_table(spark, small_tables, "fact_internet_sales"), customers_df
    )
    plan = get_physical_plan(totals_df)
    assert (
        "struct<customerkey:bigint,orderdatekey:int,salesamount:decimal(19,4)>" in plan
    )
    assert (
        "In(gender, [F,M])" in plan and "GreaterThanOrEqual(yearlyincome,7999.5" in plan
    )
    assert get_plan_operators(totals_df).index("HashAggregate") < get_plan_operators(
        totals_df
    ).index("Exchange")


def test_month_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = get_physical_plan(shaping.sales_of_month(spark, small_tables))
    assert "GreaterThanOrEqual(orderdatekey,20200700)" in plan


def test_row_transforms_do_not_shuffle(spark, small_tables):
    queries = (
        transforms.customer_dimension,
        transforms.curated_records,
        transforms.usable_trips,
    )
    for query in queries:
        assert "Exchange" not in get_plan_operators(query(spark, small_tables))


def test_reports_scan_once_and_parse_each_value_once(spark, small_tables):
    for query in (case_default_audit, case_outcomes_by_age, trip_stage_counts):
        assert get_plan_operators(query(spark, small_tables)).count("Scan") == 1
    assert (
        get_physical_plan(trip_zone_hour_demand(spark, small_tables)).count("RLIKE")
        == 3
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, small_tables):
    assert "TakeOrderedAndProject" in get_plan_operators(
        sales.sales_preview(spark, small_tables)
    )
    operators = get_plan_operators(sales.top_customers_per_month(spark, small_tables))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
