"""Customer jobs and reports, run on a directory of raw tables. Jobs write to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeferry.customers import behaviour, changes, matching, models
from lakeferry.operators.profile import profile_columns
from lakeferry.plans.scratch import scratch_dir
from lakeferry.sources.tables import read_table


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the customer dimension and merge inserts, updates and deletes into it."""
    dimension = changes.CurrentCustomers(spark, scratch_dir(spark, "current-customers"))
    dimension.start_from(_read_customers(spark, data_dir))
    dimension.merge("updates", read_table(spark, data_dir, "stg_customer_updates"))
    return dimension.read()


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of customer geography, marital status, email and income."""
    updates = read_table(spark, data_dir, "stg_customer_updates")
    path = scratch_dir(spark, "customer-history")
    return changes.publish_history(_read_customers(spark, data_dir), updates, path)


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer extract column for nulls, blanks, cardinality, skew and length."""
    return profile_columns(_read_customers(spark, data_dir))


def customer_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per customer with prior-month, year-ago and year-to-date totals."""
    return behaviour.compute_monthly_trend(_read_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-order cohort."""
    return behaviour.compute_cohort_retention(_read_sales(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value at the end of 2020."""
    return behaviour.compute_rfm_scores(_read_sales(spark, data_dir), date(2021, 1, 1))


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys linked by shared emails or phone numbers."""
    return matching.cluster_by_contact(_read_customers(spark, data_dir))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match customers on name, birth date and address where contact details differ."""
    return matching.find_fuzzy_matches(_read_customers(spark, data_dir))


def customer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each past buyer's probability of ordering in the last quarter of 2020."""
    return models.predict_repurchase_probability(
        _read_sales(spark, data_dir), date(2020, 10, 1)
    )


def customer_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incomes so that missing values can be imputed instead of treated as low income."""
    return models.estimate_incomes(_read_customers(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by income, age, children and cars."""
    return models.segment_customers(_read_customers(spark, data_dir))


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_customer")


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_internet_sales")
