"""Sales reports. Each aggregates the fact table before any dimension join or window function."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key
from lakeferry.functions.numbers import money_sum
from lakeferry.functions.people import gender_label, marital_label, salary_bucket
from lakeferry.functions.text import ascii_lower
from lakeferry.operators.joins import join_covered_dates
from lakeferry.operators.latest import top_per_key
from lakeferry.plans.scratch import materialize
from lakeferry.sales.facts import customer_sales, dated_sales

ALL = "All"


def demographic_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate rows, exact distinct buyers and sales by year, gender, marital status and salary.

    Every subtotal is included, with ``All`` in its rolled-up columns. A customer has one value
    per demographic attribute, so buyer counts are additive across those. Only the years need a
    distinct count, which avoids the 16x expansion of the fact table caused by a plain cube.
    """
    periods = F.array(F.year("order_date").cast("string"), F.lit(ALL))
    buyer_totals = (
        customer_sales(sales)
        .withColumn("order_year", F.explode(periods))
        .groupBy("customerkey", "order_year")
        .agg(F.count("*").alias("row_count"), F.sum("salesamount").alias("total_sales"))
        .withColumn("buyers", F.lit(1))
    )
    demographics = customers.select(
        "customerkey",
        gender_label("gender").alias("gender"),
        marital_label("maritalstatus").alias("marital_status"),
        salary_bucket("yearlyincome").alias("salary_bucket"),
    )
    dims = ["order_year", "gender", "marital_status", "salary_bucket"]
    measures = [
        F.sum("row_count").alias("row_count"),
        F.sum("buyers").alias("buyers"),
        money_sum("total_sales").alias("total_sales"),
    ]
    cells = (
        buyer_totals.join(demographics.distinct(), "customerkey")
        .groupBy(*dims)
        .agg(*measures)
    )
    return (
        cells.cube(*dims)
        .agg(*measures)
        .filter("order_year IS NOT NULL")
        .fillna(ALL, dims)
    )


def top_customers(sales: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's top customers by sales and compute their share of the monthly total.

    Both the ranking and the total include only customers present in the dimension.
    """
    totals = (
        customer_sales(sales.filter("salesamount IS NOT NULL"))
        .groupBy("order_month", "customerkey")
        .agg(money_sum("salesamount").alias("total_sales"))
    )
    emails = customers.select(
        "customerkey", F.col("emailaddress").alias("email_address")
    )
    matched = materialize(totals.join(emails.distinct(), "customerkey"))
    monthly_totals = matched.groupBy("order_month").agg(
        F.sum("total_sales").alias("month_sales")
    )
    order_by = [F.desc("total_sales"), "customerkey"]
    ranked = top_per_key(matched, ["order_month"], order_by, top_n, "sales_rank")
    return ranked.join(monthly_totals, "order_month").select(
        to_month_key("order_month").alias("month_key"),
        "sales_rank",
        "customerkey",
        "email_address",
        "total_sales",
        F.try_divide(F.col("total_sales").cast("double"), "month_sales").alias(
            "sales_share"
        ),
    )


def sales_per_seller(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Return total sales, active seller count and sales per seller by territory and month."""
    totals = materialize(
        dated_sales(sales.filter("salesterritorykey IS NOT NULL"))
        .groupBy("salesterritorykey", "order_month")
        .agg(money_sum("salesamount").alias("total_sales"))
    )

    def overlaps_month(month_start: Column) -> Column:
        start, end = F.col("startdate"), F.col("enddate")
        has_started = start <= F.last_day(month_start)
        return has_started & (end.isNull() | (end > F.greatest(start, month_start)))

    sellers = employees.filter(ascii_lower("salespersonflag") == "true")
    active = join_covered_dates(
        sellers, totals, "salesterritorykey", "order_month", overlaps_month
    )
    seller_counts = active.groupBy("salesterritorykey", "order_month").agg(
        F.count_distinct("employeenationalidalternatekey").alias("sellers")
    )
    return totals.join(
        seller_counts, ["salesterritorykey", "order_month"], "left"
    ).select(
        "salesterritorykey",
        to_month_key("order_month").alias("month_key"),
        "total_sales",
        F.coalesce("sellers", F.lit(0)).alias("sellers"),
        F.try_divide(F.col("total_sales").cast("double"), "sellers").alias(
            "sales_per_seller"
        ),
    )
