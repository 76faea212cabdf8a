"""Examples of the column expressions. Each returns the row key and the computed column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.cases.records import extract_case_records
from lakeferry.cases.sql import DUMP_RECORDS, TIMEKEY
from lakeferry.functions import dates, numbers, people, sql
from lakeferry.sources.tables import read_table

FULL_NAMES = f"SELECT customerkey, {sql.FULL_NAME} AS full_name FROM stg_customer"


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate first, middle and last names, returning null if any is missing."""
    return _select_per_customer(spark, data_dir, people.full_name().alias("full_name"))


GENDER_LABELS = f"SELECT customerkey, {sql.GENDER_LABEL} AS label FROM stg_customer"


def gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map gender codes to labels, ignoring case."""
    return _select_per_customer(
        spark, data_dir, people.gender_label("gender").alias("label")
    )


MARITAL_LABELS = f"SELECT customerkey, {sql.MARITAL_LABEL} AS label FROM stg_customer"


def marital_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marital status codes to labels."""
    return _select_per_customer(
        spark, data_dir, people.marital_label("maritalstatus").alias("label")
    )


TITLES = f"SELECT customerkey, {sql.TITLE} AS title FROM stg_customer"


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a courtesy title from marital status and gender."""
    title = people.derive_title("maritalstatus", "gender")
    return _select_per_customer(spark, data_dir, title.alias("title"))


SALARY_BANDS = f"SELECT customerkey, {sql.SALARY_BUCKET} AS band FROM stg_customer"


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign yearly incomes to salary buckets."""
    return _select_per_customer(
        spark, data_dir, people.salary_bucket("yearlyincome").alias("band")
    )


ROUNDED_INCOMES = """
SELECT customerkey, CAST(round(yearlyincome) AS DECIMAL(16, 0)) AS income FROM stg_customer
"""


def rounded_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round incomes to whole numbers, with ties rounded away from zero."""
    return _select_per_customer(
        spark, data_dir, F.round("yearlyincome").alias("income")
    )


ORDER_MONTHS = (
    f"SELECT salesordernumber, {sql.MONTH_KEY} AS month_key FROM fact_internet_sales"
)


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month key from a date key."""
    sales = read_table(spark, data_dir, "fact_internet_sales")
    return sales.select(
        "salesordernumber", dates.month_key("orderdatekey").alias("month_key")
    )


COSTS_OR_ZERO = "SELECT productkey, coalesce(standardcost, 0) AS cost FROM stg_product"


def costs_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with a default, leaving all other values unchanged."""
    cost = numbers.fill_default("standardcost", 0)
    return read_table(spark, data_dir, "stg_product").select(
        "productkey", cost.alias("cost")
    )


START_DAYS = "SELECT productkey, CAST(startdate AS DATE) AS start_day FROM stg_product"


def start_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast timestamps to dates."""
    day = dates.as_date("startdate")
    return read_table(spark, data_dir, "stg_product").select(
        "productkey", day.alias("start_day")
    )


REPORTED_AGES = (
    f"SELECT entryid, {sql.lenient_int('agebracket')} AS age FROM {DUMP_RECORDS}"
)


def reported_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse integers from inconsistently formatted strings."""
    dumps = read_table(spark, data_dir, "case_dump_files")
    records = extract_case_records(dumps, ["entryid", "agebracket"])
    return records.select("entryid", numbers.lenient_int("agebracket").alias("age"))


ANNOUNCEMENT_DAYS = f"SELECT entryid, {TIMEKEY} AS timekey FROM {DUMP_RECORDS}"


def announcement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse slash-separated dates into date keys."""
    dumps = read_table(spark, data_dir, "case_dump_files")
    records = extract_case_records(dumps, ["entryid", "dateannounced"])
    return records.select(
        "entryid", dates.parse_date_key("dateannounced").alias("timekey")
    )


def _select_per_customer(
    spark: SparkSession, data_dir: str, column: Column
) -> DataFrame:
    return read_table(spark, data_dir, "stg_customer").select("customerkey", column)
