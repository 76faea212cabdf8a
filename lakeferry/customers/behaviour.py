"""Customer purchase behaviour over time.

Window functions run on monthly aggregates, so window partition size is bounded by the number of
months, regardless of how many sales a customer has.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_index, to_month_key
from lakeferry.functions.numbers import fill_default, money_sum
from lakeferry.operators.quantiles import exact_quantiles
from lakeferry.plans.scratch import materialize
from lakeferry.sales.facts import customer_sales
from lakeferry.schemas import MONEY_TOTAL


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Return monthly sales per customer with prior-month, year-ago and year-to-date totals."""
    monthly_sales = _aggregate_monthly_sales(sales).withColumns(
        {
            "total_sales": fill_default("total_sales", 0),
            "month_no": to_month_index("order_month"),
        }
    )
    customer_window = Window.partitionBy("customerkey").orderBy("month_no")
    windows = {
        "previous_month_sales": customer_window.rangeBetween(-1, -1),
        "previous_year_sales": customer_window.rangeBetween(-12, -12),
        "year_to_date_sales": customer_window.partitionBy(
            "customerkey", F.year("order_month")
        ),
    }
    return monthly_sales.select(
        "customerkey",
        to_month_key("order_month").alias("month_key"),
        "total_sales",
        *(
            fill_default(F.sum("total_sales").over(window), 0)
            .cast(MONEY_TOTAL)
            .alias(name)
            for name, window in windows.items()
        ),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and sales for each first-order cohort."""
    first_month = F.min("order_month").over(Window.partitionBy("customerkey"))
    months_since = to_month_index("order_month") - to_month_index("cohort")
    cohort_activity = (
        _aggregate_monthly_sales(sales)
        .withColumn("cohort", first_month)
        .groupBy(
            to_month_key("cohort").alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("total_sales").alias("total_sales"),
        )
    )
    # Every customer is active in their first month, so the peak active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def compute_rfm_scores(sales: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and monetary value (RFM).

    A score is ``1 + floor(levels * p)``, where ``p`` is the fraction of customers who rank strictly
    lower. This equals 1 plus the number of exact quantiles the customer exceeds, so a few cut
    points replace three global rankings.
    """
    customer_metrics = materialize(
        customer_sales(sales)
        .filter(F.col("order_date") < as_of)
        .groupBy("customerkey")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("salesordernumber").alias("order_count"),
            money_sum(fill_default("salesamount", 0)).alias("total_sales"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_sales"),
    }
    unpivoted = customer_metrics.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    fractions = {f"cut_{level}": Fraction(level, levels) for level in range(1, levels)}
    quantiles = exact_quantiles(unpivoted, ["score"], "merit", fractions)
    cut_points = {
        name: points
        for name, *points in quantiles.select("score", *fractions).collect()
    }

    def score_metric(name: str, metric: Column) -> Column:
        exceeded_flags = (
            (metric > F.lit(cut)).cast("int") for cut in cut_points.get(name, ())
        )
        return sum(exceeded_flags, F.lit(1)).alias(name)

    return customer_metrics.select(
        "*", *(score_metric(name, metric) for name, metric in metrics.items())
    )


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    grouped_sales = customer_sales(sales).groupBy("customerkey", "order_month")
    return grouped_sales.agg(money_sum("salesamount").alias("total_sales"))
