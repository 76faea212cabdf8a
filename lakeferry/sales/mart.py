"""Denormalized sales mart for reporting tools."""

from pyspark.sql import DataFrame

from lakeferry.functions.dates import key_to_date, to_month_key
from lakeferry.functions.numbers import fill_default
from lakeferry.functions.people import full_name, salary_bucket
from lakeferry.operators.joins import join_dimensions
from lakeferry.sources.parquet import scan_parquet, sink_parquet_partitioned


def denormalize_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exactly one row per fact row, with any matching customer and product attributes."""
    order_date = key_to_date("orderdatekey")
    fact = sales.select(
        "salesordernumber",
        "salesorderlinenumber",
        "customerkey",
        "productkey",
        "orderquantity",
        "salesamount",
        order_date.alias("order_date"),
        to_month_key(order_date).alias("month_key"),
    )
    dimensions = {
        "customerkey": customers.select(
            "customerkey",
            full_name().alias("full_name"),
            salary_bucket("yearlyincome").alias("salary_bucket"),
        ),
        "productkey": products.select(
            "productkey",
            "productalternatekey",
            "englishproductname",
            fill_default("standardcost", 0).alias("standardcost"),
        ),
    }
    return join_dimensions(fact, dimensions)


def publish_mart(
    sales: DataFrame, customers: DataFrame, products: DataFrame, output_root: str
) -> DataFrame:
    """Overwrite and return the `denormalize_sales` dataset, partitioned by order month."""
    denormalized = denormalize_sales(sales, customers, products)
    sink_parquet_partitioned(denormalized, output_root, "month_key")
    return scan_parquet(sales.sparkSession, output_root, denormalized.schema)
