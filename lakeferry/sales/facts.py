"""Shared filters and derived columns for the sales fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import key_to_date
from lakeferry.operators.columns import with_columns_once
from lakeferry.operators.filters import rounded_at_least

# Lake totals only include customers with one of these gender codes and at least this income.
QUALIFYING_GENDERS = ("M", "F")
QUALIFYING_INCOME = 8000


def dated_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a valid date key, adding ``order_date`` and ``order_month``.

    ``order_month`` is the first day of the month.
    """
    dated = with_columns_once(sales, {"order_date": key_to_date("orderdatekey")})
    return dated.filter("order_date IS NOT NULL").withColumn(
        "order_month", F.trunc("order_date", "month")
    )


def customer_sales(sales: DataFrame) -> DataFrame:
    """Return the `dated_sales` rows with a non-null customer key."""
    return dated_sales(sales.filter("customerkey IS NOT NULL"))


def customer_qualifies(min_income: int = QUALIFYING_INCOME) -> Column:
    """Return a predicate that matches the customers included in the lake totals."""
    return F.col("gender").isin(*QUALIFYING_GENDERS) & rounded_at_least(
        "yearlyincome", min_income
    )
