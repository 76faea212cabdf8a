"""Jobs that load sales aggregates into the warehouse or export its fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeferry.dimensions.loads import CUSTOMER, load_dimension
from lakeferry.functions.dates import key_to_date, to_month_key
from lakeferry.functions.numbers import fill_default
from lakeferry.operators.conform import conform_to_schema
from lakeferry.operators.filters import filter_month, month_ranges
from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.months import require_month
from lakeferry.plans.steps import run_steps
from lakeferry.sales.monthly import totals_by_key, totals_by_person
from lakeferry.sources.parquet import scan_parquet, sink_parquet_partitioned
from lakeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT_TABLE = "fact_internet_sales"
PERSON_TOTALS_TABLE = "fact_internet_sales_agg"
KEY_TOTALS_TABLE = "customer_month_sales"

# Schema of the person totals table, used when the warehouse does not already define it.
PERSON_TOTALS_SCHEMA = """
    monthkey string, firstname string, lastname string, fullname string, emailaddress string,
    gender string, maritalstatus string, totalsales decimal(18,0)
"""


class ExportMismatch(RuntimeError):
    """Raised when the exported row count does not match the warehouse table."""


def append_month_totals(spark: SparkSession, warehouse: Warehouse, month: str) -> None:
    """Aggregate one order month for all warehouse customers and append it to the totals table.

    The month filter is pushed down to the warehouse. Columns are renamed by position and cast
    to the target schema. Unlike `run_month_end`, this is not idempotent: reruns add duplicates.
    """
    month_filter = month_ranges("orderdatekey", month)
    sales = warehouse.read(
        FACT_TABLE, ("customerkey", "orderdatekey", "productkey"), month_filter
    )
    warehouse.append(_totals_for_target(warehouse, sales), PERSON_TOTALS_TABLE)


def run_month_end(
    spark: SparkSession,
    warehouse: Warehouse,
    month: str,
    sales: DataFrame,
    staging_root: str,
    run_dir: str,
    catalog_root: str | None = None,
    stop_after: str | None = None,
) -> str:
    """Refresh the warehouse's ``customers``, then load the month's ``sales`` totals idempotently.

    The totals overwrite any existing rows for the month, so a restart with the same ``run_dir``
    is safe at any point. Returns a status message saying whether the run completed or stopped.
    """
    require_month(month)

    def load_totals() -> None:
        totals = _totals_for_target(
            warehouse, filter_month(sales, "orderdatekey", month)
        )
        warehouse.replace_where(totals, PERSON_TOTALS_TABLE, totals.columns[0], month)

    steps = {
        "customers": lambda: load_dimension(
            spark, CUSTOMER, staging_root, warehouse, catalog_root
        ),
        "sales": load_totals,
    }
    complete = run_steps(
        steps, CompletionLedger(spark, f"{run_dir}/{month}"), stop_after
    )
    message = f"Month end {month} {'is complete' if complete else f'stopped after {stop_after}'}"
    log.info(message)
    return message


def known_customer_totals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return row count and sales per month and customer key, for customers in the dimension."""
    totals = totals_by_key(sales.filter("orderdatekey IS NOT NULL"))
    customer_keys = customers.select("customerkey").distinct()
    return totals.join(customer_keys, "customerkey", "left_semi").select(
        *totals.columns
    )


def reload_month(
    warehouse: Warehouse, month: str, sales: DataFrame, customers: DataFrame
) -> None:
    """Recompute and overwrite one month of `known_customer_totals`, leaving the rest unchanged."""
    totals = known_customer_totals(
        filter_month(sales, "orderdatekey", month), customers
    )
    warehouse.replace_where(totals, KEY_TOTALS_TABLE, "month_key", month)


def export_fact(
    spark: SparkSession, warehouse: Warehouse, output_root: str
) -> DataFrame:
    """Overwrite the lake's copy of the fact table, partitioned by ``month_key``, and return it.

    Rows without a valid order date go to the ``unknown`` partition. The table is read over as many
    connections as the warehouse allows, and the exported row count is validated against it.
    """
    month = fill_default(to_month_key(key_to_date("orderdatekey")), "unknown")
    df = warehouse.read(FACT_TABLE, ("orderdatekey", "productkey")).withColumn(
        "month_key", month
    )
    sink_parquet_partitioned(df, output_root, "month_key")
    exported = scan_parquet(spark, output_root, df.schema)
    count_query = f"SELECT COUNT(*) AS row_count FROM {warehouse.qualified(FACT_TABLE)}"
    expected = warehouse.query(count_query).first()[0]
    written = exported.count()
    if written != expected:
        raise ExportMismatch(
            f"{output_root} holds {written} rows, the warehouse {expected}"
        )
    return exported


def _totals_for_target(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return person totals conformed to the target schema, creating the table if it is missing."""
    warehouse.declare(PERSON_TOTALS_TABLE, PERSON_TOTALS_SCHEMA, replaced_by="monthkey")
    totals = totals_by_person(
        sales, warehouse.read(CUSTOMER.table, split_on=CUSTOMER.key)
    )
    return conform_to_schema(totals, warehouse.read(PERSON_TOTALS_TABLE).schema)
