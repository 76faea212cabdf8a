"""Standalone examples of the jobs' transforms, for use with other sources and sinks.

They return the same rows as their jobs, and are checked against those jobs' reference SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.cases.records import extract_case_records, curate
from lakeferry.dimensions.transforms import (
    dim_account,
    dim_customer,
    dim_employee,
    dim_product,
)
from lakeferry.sources.http import FIRST_ERROR_STATUS
from lakeferry.sources.tables import read_table
from lakeferry.trips.cleaning import clean_trips


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension without loading it."""
    return dim_customer(read_table(spark, data_dir, "stg_customer"))


def employee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension without loading it."""
    return dim_employee(read_table(spark, data_dir, "stg_employee"))


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension without loading it."""
    return dim_account(read_table(spark, data_dir, "stg_account"))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension without loading it."""
    return dim_product(read_table(spark, data_dir, "stg_product"))


def curated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate case records directly from a table of JSON bodies."""
    return curate(extract_case_records(read_table(spark, data_dir, "case_dump_files")))


def answered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw case records from successful API responses."""
    responses = read_table(spark, data_dir, "case_api_responses")
    successful_responses = responses.filter(
        F.col("status_code") < FIRST_ERROR_STATUS
    ).select("body")
    return extract_case_records(successful_responses).drop("record_no")


def usable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips from a non-CSV source, where empty strings still need converting to null."""
    return clean_trips(read_table(spark, data_dir, "taxi_trips")).replace("", None)
