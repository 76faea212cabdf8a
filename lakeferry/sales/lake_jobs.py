"""Jobs that aggregate the lake's monthly sales files and publish the totals back to the lake."""

import logging
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.months import require_month
from lakeferry.sales.facts import QUALIFYING_INCOME, customer_qualifies
from lakeferry.sales.monthly import totals_by_person
from lakeferry.schemas import CUSTOMER, SALES
from lakeferry.sources import parquet

log = logging.getLogger(__name__)


def publish_month(
    spark: SparkSession,
    month: str,
    sales_template: str,
    customers_path: str,
    output_template: str,
    file_count: int | None = 1,
    min_income: int = QUALIFYING_INCOME,
) -> str:
    """Overwrite one month's totals for qualifying customers and return a completion message.

    The monthly file is processed as is: late-arriving rows appear under their own order month.
    Pass ``file_count=None`` when a month's totals are too large for a single file.
    """
    require_month(month)
    sales = parquet.scan_parquet_period(spark, sales_template, month, SALES)
    totals = totals_by_person(
        sales, _read_qualifying_customers(spark, customers_path, min_income)
    )
    parquet.sink_parquet_period(totals, output_template, month, file_count)
    message = f"Published the lake's sales totals for {month}"
    log.info(message)
    return message


def backfill_months(
    spark: SparkSession,
    sales_template: str,
    customers_path: str,
    output_root: str,
    run_dir: str,
    months_per_pass: int = 12,
    max_passes: int | None = None,
    min_income: int = QUALIFYING_INCOME,
) -> list[str]:
    """Backfill totals to ``output_root/filemonth=<month>`` and return the newly published months.

    Each pass processes several months to avoid rereading the customers for each one. Completed
    months are recorded in ``run_dir`` and skipped when the job is rerun with the same directory.
    """
    ledger = CompletionLedger(spark, run_dir)
    pending = sorted(
        set(parquet.list_stored_periods(spark, sales_template)) - ledger.names()
    )
    customers = _read_qualifying_customers(spark, customers_path, min_income)
    published = []
    for months in list(batched(pending, months_per_pass))[:max_passes]:
        monthly_sales = (
            parquet.scan_parquet_period(spark, sales_template, month, SALES).withColumn(
                "filemonth", F.lit(month)
            )
            for month in months
        )
        totals = totals_by_person(
            reduce(DataFrame.union, monthly_sales), customers, ["filemonth"]
        )
        parquet.replace_partitions(
            totals.hint("rebalance", "filemonth"), output_root, "filemonth", months
        )
        ledger.record(*months)
        published.extend(months)
        log.info("Published the lake's sales totals for %s", ", ".join(months))
    return published


def _read_qualifying_customers(
    spark: SparkSession, path: str, min_income: int
) -> DataFrame:
    return parquet.scan_parquet(spark, path, CUSTOMER).filter(
        customer_qualifies(min_income)
    )
