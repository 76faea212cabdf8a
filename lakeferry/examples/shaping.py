"""Examples of projections, filters, joins and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.cases.records import RECORDS_FIELD
from lakeferry.cases.sql import DUMP_RECORDS
from lakeferry.functions.envelopes import parse_record_array
from lakeferry.functions.sql import MONTH_KEY, number
from lakeferry.operators.filters import all_positive, filter_month, rounded_at_least
from lakeferry.operators.joins import skew_join
from lakeferry.operators.latest import preview_rows
from lakeferry.operators.profile import describe_columns, stage_counts
from lakeferry.operators.records import flatten_struct
from lakeferry.sales.facts import QUALIFYING_GENDERS, QUALIFYING_INCOME
from lakeferry.sales.monthly import totals_by_key
from lakeferry.sales.queries import DEFAULT_MONTH
from lakeferry.sales.sql import QUALIFYING_PREDICATE, TOTAL_SALES
from lakeferry.sources.tables import read_table
from lakeferry.trips.cleaning import MEASURES
from lakeferry.trips.sql import build_statistics_sql

MAILING_LIST = (
    "SELECT emailaddress AS email, lastname AS surname, customerkey FROM stg_customer"
)


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, reorder and alias columns. Unused columns are pruned from the scan."""
    return read_table(spark, data_dir, "stg_customer").select(
        F.col("emailaddress").alias("email"),
        F.col("lastname").alias("surname"),
        "customerkey",
    )


REPORTED_PLACES = (
    f"SELECT file_name, detectedcity AS city, statecode AS state FROM {DUMP_RECORDS}"
)


def reported_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record struct in the dump files into top-level columns."""
    records = parse_record_array(
        "body", RECORDS_FIELD, "struct<detectedcity string, statecode string>"
    )
    dumps = read_table(spark, data_dir, "case_dump_files")
    exploded_df = dumps.select("file_name", F.explode(records).alias("record"))
    return flatten_struct(
        exploded_df, "record", {"detectedcity": "city", "statecode": "state"}
    )


DUMPED_ENTRY_IDS = f"SELECT file_name, entryid FROM {DUMP_RECORDS}"


def dumped_entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode an array into one row per element. Null and empty arrays produce no rows."""
    ids = parse_record_array("body", RECORDS_FIELD, "struct<entryid string>")["entryid"]
    dumps = read_table(spark, data_dir, "case_dump_files")
    return dumps.select("file_name", F.explode(ids).alias("entryid"))


RENAMED_TRIPS = (
    "SELECT * RENAME (pulocationid AS origin, dolocationid AS goal) FROM taxi_trips"
)


def renamed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns, matching the existing names case-insensitively."""
    column_mapping = {"PULocationID": "origin", "DOLocationID": "goal"}
    return read_table(spark, data_dir, "taxi_trips").withColumnsRenamed(column_mapping)


TRIPS_WITH_VENDOR = "SELECT * FROM taxi_trips WHERE vendorid IS NOT NULL"


def trips_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows where a column is not null."""
    return read_table(spark, data_dir, "taxi_trips").filter(
        F.col("vendorid").isNotNull()
    )


LOCATED_TRIPS = (
    "SELECT * FROM taxi_trips WHERE pulocationid || dolocationid IS NOT NULL"
)


def located_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null in any of several columns."""
    return read_table(spark, data_dir, "taxi_trips").dropna(
        subset=["pulocationid", "dolocationid"]
    )


TRIPS_THAT_MOVED = f"""
SELECT * FROM taxi_trips WHERE {number("passenger_count")} > 0 AND {number("trip_distance")} > 0
"""


def trips_that_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose string measures parse as positive numbers, including fractions below one."""
    return read_table(spark, data_dir, "taxi_trips").filter(all_positive(*MEASURES))


CUSTOMERS_WITH_INCOME = "SELECT * FROM stg_customer WHERE round(yearlyincome) >= 8000"


def customers_with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose rounded value meets a minimum threshold."""
    customers = read_table(spark, data_dir, "stg_customer")
    return customers.filter(rounded_at_least("yearlyincome", QUALIFYING_INCOME))


CUSTOMERS_WITH_GENDER = "SELECT * FROM stg_customer WHERE gender IN ('M', 'F')"


def customers_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows where a column exactly matches one of the allowed values."""
    customers = read_table(spark, data_dir, "stg_customer")
    return customers.filter(F.col("gender").isin(*QUALIFYING_GENDERS))


SALES_OF_MONTH = (
    f"SELECT * FROM fact_internet_sales WHERE {MONTH_KEY} = '{DEFAULT_MONTH}'"
)


def sales_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to one month on an integer date key, using predicate pushdown."""
    sales = read_table(spark, data_dir, "fact_internet_sales")
    return filter_month(sales, "orderdatekey", DEFAULT_MONTH)


SALES_WITH_EMAIL = """
SELECT customerkey, salesordernumber, salesamount, emailaddress
FROM fact_internet_sales JOIN stg_customer USING (customerkey)
"""


def sales_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join a fact to a dimension, handling key skew. Duplicate dimension rows fan out."""
    sales = read_table(spark, data_dir, "fact_internet_sales")
    emails = read_table(spark, data_dir, "stg_customer").select(
        "customerkey", "emailaddress"
    )
    joined = skew_join(sales, emails, ["customerkey"])
    return joined.select(
        "customerkey", "salesordernumber", "salesamount", "emailaddress"
    )


CUSTOMER_MONTH_TOTALS = f"""
SELECT {MONTH_KEY} AS month_key, customerkey, count(*) AS row_count, {TOTAL_SALES}
FROM fact_internet_sales GROUP BY ALL
"""


def customer_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales grouped by a column and an expression. Null keys form their own group."""
    return totals_by_key(read_table(spark, data_dir, "fact_internet_sales"))


CUSTOMER_FUNNEL = f"""
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped_rows
FROM (
    SELECT unnest([1, 2, 3]) AS stage_no, unnest(['all', 'gender', 'income']) AS stage,
           unnest([count(*), count(*) FILTER (gender IN ('M', 'F')), count(*) FILTER {QUALIFYING_PREDICATE}])
               AS row_count
    FROM stg_customer
)
"""


def customer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers remaining after each filter used for the lake's totals, in one scan."""
    stages = {
        "all": F.lit(True),
        "gender": F.col("gender").isin(*QUALIFYING_GENDERS),
        "income": rounded_at_least("yearlyincome", QUALIFYING_INCOME),
    }
    return stage_counts(read_table(spark, data_dir, "stg_customer"), stages)


AMOUNTS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")
AMOUNT_STATISTICS = build_statistics_sql("taxi_trips", AMOUNTS)


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both numeric and text summary statistics for string columns."""
    return describe_columns(read_table(spark, data_dir, "taxi_trips"), AMOUNTS)


DEAREST_PRODUCTS = """
SELECT CAST(row_number() OVER (ORDER BY dealerprice DESC, productkey) AS INT) AS row_no, *
FROM stg_product QUALIFY row_no <= 10
"""


def dearest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top products by descending dealer price."""
    products = read_table(spark, data_dir, "stg_product")
    return preview_rows(products, [F.desc("dealerprice"), "productkey"])
