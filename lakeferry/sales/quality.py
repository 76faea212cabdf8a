"""Data quality checks for sales that the monthly jobs drop, double-count or misattribute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.dates import as_date, key_to_date, to_month_key
from lakeferry.functions.numbers import fill_default, money_sum
from lakeferry.functions.text import empty_to_null, concat_matching_names
from lakeferry.operators.joins import join_dimensions
from lakeferry.sales.facts import customer_qualifies, dated_sales
from lakeferry.sales.monthly import totals_by_key
from lakeferry.sources.parquet import partitioned_writer, scan_parquet


def with_validation_errors(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``faults``, a comma-separated list of each row's failed checks, or null if all pass."""
    dimensions = {
        "customerkey": customers.select(
            "customerkey", F.lit(True).alias("known_customer")
        ),
        "productkey": products.select("productkey", F.lit(True).alias("known_product")),
    }
    order_date = key_to_date("orderdatekey")
    errors = concat_matching_names(
        {
            "bad_customer": F.col("known_customer").isNull(),
            "bad_product": F.col("known_product").isNull(),
            "bad_date": order_date.isNull(),
            "wrong_file": to_month_key(order_date) != F.col("filemonth"),
            "no_amount": F.col("salesamount").isNull(),
        }
    )
    validated = join_dimensions(sales, dimensions).select(
        *sales.columns, errors.alias("faults")
    )
    return validated.withColumn("faults", empty_to_null("faults"))


def validate_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, output_root: str
) -> DataFrame:
    """Partition sales into ``verdict=accepted`` and ``verdict=quarantined``; return the latter.

    Both partitions are written in one pass, so together they contain exactly the input rows.
    """
    status = F.when(F.col("faults").isNull(), "accepted").otherwise("quarantined")
    validated = with_validation_errors(sales, customers, products).withColumn(
        "verdict", status
    )
    partitioned_writer(validated, "verdict").parquet(output_root)
    written = scan_parquet(sales.sparkSession, output_root, validated.schema)
    return written.filter("verdict = 'quarantined'").drop("verdict")


def month_completeness(sales: DataFrame) -> DataFrame:
    """Compute the cumulative share of each order month's rows loaded by ``days_after_month``.

    Rows loaded within the month count as day 0. Use this to decide how long to wait before
    closing a month, and which closed months are worth reloading.
    """
    days_after = F.greatest(
        F.datediff(as_date("loadedat"), F.last_day("order_month")), F.lit(0)
    )
    arrivals = (
        dated_sales(sales)
        .groupBy("order_month", days_after.alias("days_after_month"))
        .agg(
            F.count("*").alias("row_count"),
            money_sum("salesamount").alias("total_sales"),
        )
    )
    window = Window.partitionBy("order_month")
    row_total = F.sum("row_count")
    return arrivals.select(
        to_month_key("order_month").alias("month_key"),
        "days_after_month",
        "row_count",
        "total_sales",
        (
            row_total.over(window.orderBy("days_after_month")) / row_total.over(window)
        ).alias("share_arrived"),
    )


def reconcile_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile monthly sales totals across the fact table, the warehouse and the lake.

    The warehouse total excludes ``unmatched_sales`` and adds ``duplicated_sales`` from duplicate
    customer rows. The lake total also excludes ``filtered_sales`` from non-qualifying customers
    and ``other_file_sales``, which are published in other months' partitions.
    """
    customer_counts = customers.groupBy("customerkey").agg(
        F.count("*").alias("copies"),
        F.count_if(customer_qualifies()).alias("qualifying"),
    )
    joined = totals_by_key(sales, ["filemonth"]).join(
        customer_counts, "customerkey", "left"
    )
    match_count = fill_default("copies", 0)
    qualifying_count = fill_default("qualifying", 0)
    is_same_month = F.col("filemonth").eqNullSafe(F.col("month_key")).cast("int")
    multipliers = {
        "fact_sales": F.lit(1),
        "unmatched_sales": (match_count == 0).cast("int"),
        "duplicated_sales": F.greatest(match_count - 1, F.lit(0)),
        "warehouse_sales": match_count,
        "filtered_sales": match_count - qualifying_count,
        "lake_sales": qualifying_count * is_same_month,
        "other_file_sales": qualifying_count * (1 - is_same_month),
    }
    amount = fill_default("total_sales", 0)
    return joined.groupBy("month_key").agg(
        *(
            money_sum(amount * multiplier).alias(name)
            for name, multiplier in multipliers.items()
        )
    )
