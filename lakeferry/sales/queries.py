"""Run the sales jobs and reports on a directory of raw tables. Jobs write to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.dimensions.loads import CUSTOMER
from lakeferry.functions.dates import timestamp_ntz_literal
from lakeferry.operators.latest import preview_rows
from lakeferry.plans.months import require_month
from lakeferry.plans.sandbox import sandbox_warehouse
from lakeferry.plans.scratch import materialize, scratch_dir
from lakeferry.sales import lake_jobs, mart, quality, reports, sketches, warehouse_jobs
from lakeferry.sales.incremental import ORDER_LINE, CurrentOrderLines, OrderMonthTotals
from lakeferry.schemas import MONEY_TOTAL
from lakeferry.sources import parquet
from lakeferry.sources.catalog import sql_over_views
from lakeferry.sources.tables import read_table, table_path
from lakeferry.sources.warehouse import Warehouse

DEFAULT_MONTH = "202007"

LAKE_TOTALS_SCHEMA = f"""
    month_key string, first_name string, last_name string, full_name string,
    email_address string, gender string, marital_status string, total_sales {MONEY_TOTAL}
"""

SALES_BY_OCCUPATION = f"""
WITH bought AS (
    SELECT customerkey, productkey, count(*) AS lines, sum(salesamount) AS amount
    FROM sales WHERE orderdatekey BETWEEN :first_key AND :last_key
    GROUP BY ALL
), buyers AS (
    SELECT customerkey, englishoccupation, count(*) AS copies
    FROM customers WHERE englisheducation = :education
    GROUP BY ALL
), by_occupation AS (
    SELECT englishoccupation, productkey, sum(lines * copies) AS lines,
           sum(amount * copies) AS amount
    FROM bought JOIN buyers USING (customerkey)
    GROUP BY ALL
)
SELECT englishoccupation, productsubcategorykey, sum(lines) AS row_count,
       CAST(sum(amount) AS {MONEY_TOTAL}) AS total_sales
FROM by_occupation JOIN products USING (productkey)
GROUP BY ALL
"""


def monthly_sales_lake(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Publish one monthly file's totals per qualifying customer to the lake."""
    output = f"{scratch_dir(spark, 'lake-totals')}/totals_{{month}}"
    sales_template = month_files(spark, data_dir, require_month(month))
    lake_jobs.publish_month(
        spark, month, sales_template, table_path(data_dir, "stg_customer"), output
    )
    return parquet.scan_parquet_period(spark, output, month, LAKE_TOTALS_SCHEMA)


def monthly_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals for all monthly files, with a restart after the first pass."""
    work_dir = scratch_dir(spark, "backfill")
    sales_template = month_files(spark, data_dir)
    customers_path = table_path(data_dir, "stg_customer")
    output = f"{work_dir}/totals"
    for max_passes in (1, None):
        lake_jobs.backfill_months(
            spark,
            sales_template,
            customers_path,
            output,
            f"{work_dir}/run",
            max_passes=max_passes,
        )
    return parquet.scan_if_present(
        spark, output, f"filemonth string, {LAKE_TOTALS_SCHEMA}"
    )


def monthly_sales_warehouse(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Aggregate one order month from the warehouse tables and append it to the totals table."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    warehouse.create(_read_customers(spark, data_dir), CUSTOMER.table)
    warehouse_jobs.append_month_totals(spark, warehouse, month)
    return warehouse.read(warehouse_jobs.PERSON_TOTALS_TABLE, split_on="totalsales")


def month_end_warehouse_run(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Refresh customers and append monthly totals, with a restart, then summarize both tables."""
    sales = _read_sales(spark, data_dir)
    warehouse = sandbox_warehouse(spark)
    work_dir = scratch_dir(spark, "month-end")
    for stop_after in ("sales", None):
        warehouse_jobs.run_month_end(
            spark,
            warehouse,
            month,
            sales,
            data_dir,
            f"{work_dir}/run",
            work_dir,
            stop_after,
        )
    customer_metrics = warehouse.read(CUSTOMER.table).agg(
        F.lit("customers").alias("step_name"), F.count("*").alias("row_count")
    )
    sales_metrics = warehouse.read(warehouse_jobs.PERSON_TOTALS_TABLE).agg(
        F.lit("sales").alias("step_name"),
        F.count("*").alias("row_count"),
        F.sum("totalsales").cast("decimal(18,0)").alias("total_sales"),
    )
    return customer_metrics.unionByName(sales_metrics, allowMissingColumns=True)


def warehouse_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse fact table to the lake by order month and summarize each partition."""
    warehouse = _warehouse_with_fact(spark, data_dir)
    exported = warehouse_jobs.export_fact(
        spark, warehouse, scratch_dir(spark, "fact-export")
    )
    return exported.groupBy("month_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("salesordernumber").alias("order_count"),
        F.count_if(F.col("customerkey").isNull()).alias("no_customer_rows"),
        F.sum("salesamount").alias("total_sales"),
    )


def late_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier monthly files into stored totals, then rerun the merge with all files."""
    sales = _read_sales(spark, data_dir)
    totals = OrderMonthTotals(spark, scratch_dir(spark, "order-month-totals"))
    totals.merge(sales.filter(F.col("filemonth") < DEFAULT_MONTH))
    totals.merge(sales)
    return totals.read()


def sales_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales in two batches into a fact table with one row per order line."""
    sales = _read_sales(spark, data_dir)
    before_cutoff = F.col("loadedat") < timestamp_ntz_literal("2020-07-01")
    lines = CurrentOrderLines(spark, scratch_dir(spark, "order-lines"))
    lines.upsert("early", sales.filter(before_cutoff))
    lines.upsert("late", sales.filter(~before_cutoff))
    return lines.read()


def sales_fact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales rows that the monthly jobs would drop or misattribute, with reasons."""
    return quality.validate_sales(
        *_read_star_schema(spark, data_dir), scratch_dir(spark, "validated-sales")
    )


def lake_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales totals across the fact table, the warehouse and the lake."""
    return quality.reconcile_totals(
        _read_sales(spark, data_dir), _read_customers(spark, data_dir)
    )


def sales_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each order month's rows loaded, by days after month end."""
    return quality.month_completeness(_read_sales(spark, data_dir))


def sales_star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales mart, denormalized with customer and product attributes."""
    return mart.publish_mart(
        *_read_star_schema(spark, data_dir), scratch_dir(spark, "sales-mart")
    )


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten sales by load time."""
    return preview_rows(_read_sales(spark, data_dir), ["loadedat", *ORDER_LINE])


def sql_over_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run parameterized SQL for half-year sales to graduates by occupation and subcategory."""
    views = dict(
        zip(
            ("sales", "customers", "products"),
            _read_star_schema(spark, data_dir),
            strict=True,
        )
    )
    parameters = {"first_key": 20200101, "last_key": 20200630, "education": "Degree"}
    return sql_over_views(spark, SALES_BY_OCCUPATION, views, parameters)


def sales_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and buyers by year, gender, marital status and salary band, with subtotals."""
    return reports.demographic_cube(
        _read_sales(spark, data_dir), _read_customers(spark, data_dir)
    )


def top_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers per month, with their share of monthly sales."""
    return reports.top_customers(
        _read_sales(spark, data_dir), _read_customers(spark, data_dir)
    )


def territory_sales_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each territory's monthly sales by its sales headcount at the time."""
    employees = read_table(spark, data_dir, "stg_employee")
    return reports.sales_per_seller(_read_sales(spark, data_dir), employees)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by persisting and rolling up sketches per month and territory."""
    buyer_sketches = sketches.buyer_sketches(_read_sales(spark, data_dir))
    return sketches.estimate_buyers(
        materialize(buyer_sketches, scratch_dir(spark, "buyer-sketches"))
    )


def approx_hot_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot customer and product keys: those with at least 1% of all sales rows."""
    return sketches.estimate_hot_keys(
        _read_sales(spark, data_dir), ["customerkey", "productkey"]
    )


def month_files(spark: SparkSession, data_dir: str, *expected_months: str) -> str:
    """Write the fact table partitioned by ``filemonth`` and return the partition path template.

    Each of ``expected_months`` gets a partition even if it has no rows.
    """
    root = scratch_dir(spark, "month-files")
    sales = _read_sales(spark, data_dir)
    parquet.replace_partitions(sales, root, "filemonth", expected_months)
    return parquet.period_template(root, "filemonth")


def _warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = sandbox_warehouse(spark)
    warehouse.create(_read_sales(spark, data_dir), warehouse_jobs.FACT_TABLE)
    return warehouse


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_internet_sales")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_customer")


def _read_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    products = read_table(spark, data_dir, "stg_product")
    return _read_sales(spark, data_dir), _read_customers(spark, data_dir), products
