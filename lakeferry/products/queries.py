"""Product reports that run on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.products import baskets, recommendations, versions
from lakeferry.sources.tables import read_table


def product_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions whose effective date ranges overlap, leave gaps or are invalid."""
    return versions.audit_versions(read_table(spark, data_dir, "stg_product"))


def product_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margins per product, using the cost as of each order date."""
    return versions.monthly_margins(*_read_sales_and_products(spark, data_dir))


def product_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, and compute their lift."""
    return baskets.basket_pairs(*_read_sales_and_products(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer, based on all purchases before October 2020."""
    purchases = recommendations.get_purchases(
        *_read_sales_and_products(spark, data_dir)
    )
    return recommendations.recommend(
        purchases.filter(F.col("order_date") < date(2020, 10, 1))
    )


def _read_sales_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales = read_table(spark, data_dir, "fact_internet_sales")
    return sales, read_table(spark, data_dir, "stg_product")
