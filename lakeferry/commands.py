"""Job entry points for schedulers, registered by CLI command name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeferry.cases import api, datasets
from lakeferry.customers import changes
from lakeferry.dimensions.loads import publish_conforming, refresh_dimensions
from lakeferry.sales import incremental, lake_jobs, mart, quality, warehouse_jobs
from lakeferry.sources import http
from lakeferry.sources.compaction import compact
from lakeferry.sources.fetching import fetch_payloads
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.cases import CaseCurationStream, StatusChangeStream
from lakeferry.streaming.customers import SalaryBandStream
from lakeferry.streaming.feed import PageVersionStream
from lakeferry.streaming.sales import MonthlySalesStream, SalesLandingStream
from lakeferry.streaming.trips import ZoneDemandStream
from lakeferry.trips import cleaning, loads


def merge_month_files(spark: SparkSession, sales: DataFrame, table: str) -> list[str]:
    """Merge new monthly files into the stored totals per order month."""
    return incremental.OrderMonthTotals(spark, table).merge(sales)


def upsert_sales(
    spark: SparkSession, batch: str, deliveries: DataFrame, table: str
) -> None:
    """Upsert a named batch of sales records into the fact table."""
    incremental.CurrentOrderLines(spark, table).upsert(batch, deliveries)


def upsert_customers(
    spark: SparkSession, extract: DataFrame, batch: str, updates: DataFrame, table: str
) -> None:
    """Merge a named CDC batch into the customer dimension, initialised from the extract."""
    customers = changes.CurrentCustomers(spark, table)
    customers.start_from(extract)
    customers.merge(batch, updates)


def fetch_cases(
    spark: SparkSession,
    urls_file: str,
    landing_dir: str,
    failures_dir: str,
    strict: bool = False,
    file_count: int | None = 1,
) -> int:
    """Fetch the pages listed in a text file, and land their case records as CSV."""
    pages = fetch_payloads(spark.read.text(urls_file).toDF("url"))
    return api.land_responses(pages, landing_dir, failures_dir, strict, file_count)


def upsert_cases(
    spark: SparkSession, batch: str, dumps_dir: str, table: str, quarantine_dir: str
) -> None:
    """Upsert a named batch of JSON dumps, keeping the latest state of each entry."""
    dumps = datasets.scan_dumps(spark, dumps_dir)
    datasets.CurrentEntries(spark, table, quarantine_dir).merge(batch, dumps)


def refresh_cases(spark: SparkSession, dumps_dir: str, table: str) -> None:
    """Load unprocessed JSON dumps into the table's daily partitions."""
    datasets.DailyRecords(spark, table).refresh(datasets.scan_dumps(spark, dumps_dir))


def compact_dataset(
    spark: SparkSession,
    table: str,
    partition_by: str = "timekey",
    rows_per_file: int = 1_000_000,
) -> int:
    """Compact the small files that refreshes and streams leave in a dataset's partitions."""
    return compact(StoredTable.existing(spark, table, partition_by), rows_per_file)


def stream_sales_totals(
    spark: SparkSession,
    inbox: str,
    customers: DataFrame,
    table: str,
    every: str | None = None,
) -> None:
    """Incrementally update monthly totals from incoming sales files."""
    MonthlySalesStream(spark, table, customers).start(inbox, every).awaitTermination()


def stream_sales(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> None:
    """Ingest incoming sales files, deduplicating redelivered records."""
    SalesLandingStream(spark, table).start(inbox, every).awaitTermination()


def stream_salary_bands(
    spark: SparkSession,
    inbox: str,
    extract: DataFrame,
    table: str,
    every: str | None = None,
) -> None:
    """Incrementally update totals per salary band from incoming customer changes."""
    job = SalaryBandStream(spark, table)
    job.start_from(extract)
    job.start(inbox, every).awaitTermination()


def stream_cases(
    spark: SparkSession,
    inbox: str,
    table: str,
    invalid_dir: str,
    every: str | None = None,
) -> None:
    """Curate incoming JSON dumps into daily partitions."""
    job = CaseCurationStream(spark, table, invalid_dir, json_files=True)
    job.start(inbox, every).awaitTermination()


def stream_statuses(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> None:
    """Track each entry's status changes from incoming JSON dumps."""
    StatusChangeStream(spark, table, json_files=True).start(
        inbox, every
    ).awaitTermination()


def stream_trips(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> None:
    """Aggregate incoming trips into demand per zone over a one-hour sliding window."""
    ZoneDemandStream(spark, table).start(inbox, every).awaitTermination()


def poll_cases(
    spark: SparkSession,
    urls_file: str,
    table: str,
    every: str | None = None,
    requests_per_second: float = 5.0,
) -> None:
    """Poll the pages listed in a text file, and land each new version once."""
    limits = http.FetchLimits(requests_per_second=requests_per_second)
    urls = spark.read.text(urls_file).toDF("url")
    PageVersionStream(spark, table).poll(urls, every, limits=limits).awaitTermination()


JOBS: dict[str, Callable[..., object]] = {
    "refresh-dimensions": refresh_dimensions,
    "conform": publish_conforming,
    "publish-month": lake_jobs.publish_month,
    "backfill-months": lake_jobs.backfill_months,
    "append-month": warehouse_jobs.append_month_totals,
    "month-end": warehouse_jobs.run_month_end,
    "reload-month": warehouse_jobs.reload_month,
    "export-fact": warehouse_jobs.export_fact,
    "merge-month-files": merge_month_files,
    "upsert-sales": upsert_sales,
    "validate-sales": quality.validate_sales,
    "publish-mart": mart.publish_mart,
    "upsert-customers": upsert_customers,
    "publish-customer-history": changes.publish_history,
    "fetch-cases": fetch_cases,
    "land-cases": api.land_responses,
    "publish-case-pages": api.publish_latest_pages,
    "curate-cases": datasets.curate_dump_folder,
    "upsert-cases": upsert_cases,
    "refresh-cases": refresh_cases,
    "compact": compact_dataset,
    "ingest-trips": loads.ingest_trip_files,
    "clean-trips": cleaning.publish_clean_trips,
    "type-trips": loads.publish_typed_trips,
    "stream-sales-totals": stream_sales_totals,
    "stream-sales": stream_sales,
    "stream-salary-bands": stream_salary_bands,
    "stream-cases": stream_cases,
    "stream-statuses": stream_statuses,
    "stream-trips": stream_trips,
    "poll-cases": poll_cases,
}
