"""Examples of each write pattern. Each reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.dimensions.sql import PRODUCT_DIMENSION
from lakeferry.dimensions.transforms import dim_product
from lakeferry.functions.sql import MONTH_KEY
from lakeferry.operators.conform import conform_to_schema
from lakeferry.operators.filters import filter_month
from lakeferry.plans.sandbox import jdbc_sandbox
from lakeferry.plans.scratch import scratch_dir
from lakeferry.sales.monthly import totals_by_key
from lakeferry.sales.queries import DEFAULT_MONTH
from lakeferry.sales.sql import TOTAL_SALES
from lakeferry.sources import parquet
from lakeferry.sources.catalog import replace_table
from lakeferry.sources.csv_files import scan_csv, sink_csv
from lakeferry.sources.tables import read_table

PRODUCT_COPY = "SELECT * FROM stg_product"


def product_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet dataset."""
    path = scratch_dir(spark, "products")
    parquet.sink_parquet(read_table(spark, data_dir, "stg_product"), path)
    return parquet.scan_parquet(spark, path)


EVENLY_FILED_CUSTOMERS = "SELECT * FROM stg_customer"


def evenly_filed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition rows evenly and write one file per cluster core."""
    path = scratch_dir(spark, "customers")
    num_cores = spark.sparkContext.defaultParallelism
    parquet.sink_parquet(
        read_table(spark, data_dir, "stg_customer"), path, file_count=num_cores
    )
    return parquet.scan_parquet(spark, path)


SALES_IN_TERRITORY_FOLDERS = "SELECT * FROM fact_internet_sales"


def sales_in_territory_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a dataset partitioned by sales territory, including a partition for nulls."""
    sales = read_table(spark, data_dir, "fact_internet_sales")
    path = scratch_dir(spark, "sales")
    parquet.sink_parquet_partitioned(sales, path, "salesterritorykey")
    return parquet.scan_parquet(spark, path, sales.schema)


ONE_MONTH_OUTPUT = f"""
SELECT {MONTH_KEY} AS month_key, customerkey, count(*) AS row_count, {TOTAL_SALES}
FROM fact_internet_sales WHERE month_key = '{DEFAULT_MONTH}' GROUP BY ALL
"""


def one_month_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one month's dataset, leaving other months unchanged."""
    sales = read_table(spark, data_dir, "fact_internet_sales")
    totals = totals_by_key(filter_month(sales, "orderdatekey", DEFAULT_MONTH))
    path_template = f"{scratch_dir(spark, 'totals')}/totals_{{month}}"
    parquet.sink_parquet_period(totals, path_template, DEFAULT_MONTH, file_count=None)
    return parquet.scan_parquet_period(spark, path_template, DEFAULT_MONTH)


HIRE_DATES_AS_CSV = """
SELECT CAST(employeekey AS VARCHAR) AS employeekey, strftime(hiredate, '%d.%m.%Y') AS hiredate
FROM stg_employee
"""


def hire_dates_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV dataset, with headers and a custom date format."""
    hires = read_table(spark, data_dir, "stg_employee").select(
        "employeekey", "hiredate"
    )
    path = scratch_dir(spark, "hires")
    sink_csv(hires, path, date_format="dd.MM.yyyy")
    return scan_csv(spark, path)


DEPARTMENTS_AS_ONE_FILE = """
SELECT departmentname, CAST(count(*) AS VARCHAR) AS stints FROM stg_employee GROUP BY ALL
"""


def departments_as_one_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a small summary as a single CSV file without a header."""
    departments = (
        read_table(spark, data_dir, "stg_employee").groupBy("departmentname").count()
    )
    path = scratch_dir(spark, "departments")
    sink_csv(departments, path, header=False, file_count=1)
    return scan_csv(
        spark, path, ["departmentname", "stints"], multiline=True, keep_empty=True
    )


OPEN_PRODUCT_VERSIONS = "SELECT * FROM stg_product WHERE enddate IS NULL"


def open_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a warehouse table of all product versions with only the current ones."""
    products = read_table(spark, data_dir, "stg_product")
    warehouse = jdbc_sandbox(spark)
    warehouse.create(products, "products")
    warehouse.overwrite(products.filter("enddate IS NULL"), "products")
    return warehouse.read("products", split_on="productkey")


APPENDED_CHANGES = (
    "SELECT changeid, changedat, changetype, customerkey FROM stg_customer_updates"
)


def appended_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a warehouse table twice: first the deletes, then all other changes."""
    changes = read_table(spark, data_dir, "stg_customer_updates").select(
        "changeid", "changedat", "changetype", "customerkey"
    )
    warehouse = jdbc_sandbox(spark)
    is_delete = F.col("changetype") == "D"
    warehouse.append(changes.filter(is_delete), "changes")
    warehouse.append(changes.filter(~is_delete), "changes")
    return warehouse.read("changes", split_on="changeid")


CATALOG_PRODUCTS = PRODUCT_DIMENSION


def catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a catalog table with the result of a query."""
    products = dim_product(read_table(spark, data_dir, "stg_product"))
    return replace_table(products, "catalog_products", scratch_dir(spark, "catalog"))


CONFORMED_PAY = """
SELECT employeekey AS staff_id, CAST(round(baserate) AS DECIMAL(18, 0)) AS hourly_pay,
       CAST(hiredate AS TIMESTAMP) AS hired_at
FROM stg_employee
"""


def conformed_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast columns to a target schema, matching by position."""
    pay = read_table(spark, data_dir, "stg_employee").select(
        "employeekey", "baserate", "hiredate"
    )
    target_schema = "staff_id bigint, hourly_pay decimal(18,0), hired_at timestamp_ntz"
    return conform_to_schema(pay, target_schema)
