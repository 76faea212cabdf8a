"""Monthly sales totals per customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import month_key
from lakeferry.functions.numbers import money_sum
from lakeferry.functions.people import full_name, gender_label, marital_label


def totals_by_key(sales: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``total_sales`` per ``month_key`` and ``customerkey``.

    Jobs use this to pre-aggregate the fact table before joining, which reduces even the heavily
    skewed guest customer to a single row per month.
    """
    return sales.groupBy(
        *extra_keys, month_key("orderdatekey").alias("month_key"), "customerkey"
    ).agg(
        F.count("*").alias("row_count"), money_sum("salesamount").alias("total_sales")
    )


def totals_by_person(
    sales: DataFrame, customers: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the published sales totals per month, name, email, gender and marital status.

    Rows are grouped by customer attributes rather than by key, so keys with identical attributes
    are merged. Grouping uses the raw codes, so ``m`` and ``M`` yield separate rows with the same
    label. Sales with no matching customer are dropped, and duplicate customer rows multiply that
    customer's sales.
    """
    attributes = {
        "first_name": F.col("firstname"),
        "last_name": F.col("lastname"),
        "full_name": full_name(),
        "email_address": F.col("emailaddress"),
        "gender": F.col("gender"),
        "marital_status": F.col("maritalstatus"),
    }
    grouped_customers = customers.withColumns(attributes).groupBy(
        "customerkey", *attributes
    )
    totals = (
        totals_by_key(sales, extra_keys)
        .join(grouped_customers.agg(F.count("*").alias("copies")), "customerkey")
        .groupBy(*extra_keys, "month_key", *attributes)
        .agg(money_sum(F.col("total_sales") * F.col("copies")).alias("total_sales"))
    )
    return totals.withColumns(
        {
            "gender": gender_label("gender"),
            "marital_status": marital_label("marital_status"),
        }
    )
