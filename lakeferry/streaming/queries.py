"""Queries that run the streaming jobs on raw tables and write to scratch space.

Each input table is split into two batches, and the job is restarted between them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.cases.api import build_replay_requests
from lakeferry.functions.dates import timestamp_ntz_literal
from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.scratch import materialize, scratch_dir
from lakeferry.sources import http
from lakeferry.sources.tables import read_table
from lakeferry.streaming.cases import CaseCurationStream, StatusChangeStream
from lakeferry.streaming.customers import SalaryBandStream
from lakeferry.streaming.feed import PageVersionStream
from lakeferry.streaming.runner import StreamJob
from lakeferry.streaming.sales import MonthlySalesStream, SalesLandingStream
from lakeferry.streaming.trips import ZoneDemandStream

# Requests per second. Replaying recorded responses allows a far higher rate than a live server.
_REPLAY_RATE = 20_000


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly sales totals for qualifying customers."""
    customers = read_table(spark, data_dir, "stg_customer")
    job = MonthlySalesStream(spark, scratch_dir(spark, "monthly-sales"), customers)
    return _run_in_two_batches(
        job, read_table(spark, data_dir, "fact_internet_sales"), _before("loadedat")
    )


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming sales so that each delivery is stored exactly once."""
    job = SalesLandingStream(spark, scratch_dir(spark, "landed-sales"))
    return _run_in_two_batches(
        job, read_table(spark, data_dir, "fact_internet_sales"), _before("loadedat")
    )


def stream_salary_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update customer counts and total income by salary band and geography."""
    job = SalaryBandStream(spark, scratch_dir(spark, "salary-bands"))
    job.start_from(read_table(spark, data_dir, "stg_customer"))
    updates = read_table(spark, data_dir, "stg_customer_updates")
    return _run_in_two_batches(job, updates, _before("changedat", "2021-02-15"))


def stream_case_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each dump as it arrives and append its records to daily partitions."""
    output_dir = scratch_dir(spark, "curated-cases")
    job = CaseCurationStream(spark, f"{output_dir}/cases", f"{output_dir}/invalid")
    return _run_in_two_batches(
        job, read_table(spark, data_dir, "case_dump_files"), _before("dumped_at")
    )


def stream_case_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each entry's status changes, with the earlier dumps arriving last."""
    job = StatusChangeStream(spark, scratch_dir(spark, "status-changes"))
    return _run_in_two_batches(
        job, read_table(spark, data_dir, "case_dump_files"), ~_before("dumped_at")
    )


def stream_trip_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone demand in sliding one-hour windows; store-and-forward trips arrive last."""
    job = ZoneDemandStream(spark, scratch_dir(spark, "zone-demand"))
    return _run_in_two_batches(
        job,
        read_table(spark, data_dir, "taxi_trips"),
        F.col("store_and_fwd_flag") == "N",
    )


def live_case_feed_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the case API's history, then poll it, storing each new or changed page once.

    The latest recorded response for each URL simulates the live API.
    """
    responses = read_table(spark, data_dir, "case_api_responses")
    latest_df = materialize(
        latest_per_key(responses, ["url"], ["fetched_at", "response_id"])
    )
    job = PageVersionStream(spark, scratch_dir(spark, "page-versions"))
    _process_batches(job, responses.join(latest_df, "response_id", "left_anti"))
    limits = http.FetchLimits(backoff_seconds=0, requests_per_second=_REPLAY_RATE)
    requests = build_replay_requests(latest_df, limits.max_attempts)
    job.poll(requests, transport=http.replay, limits=limits).awaitTermination()
    return job.read().select("url", "status_code", "digest", "body")


def _before(timestamp_col: str, cutoff_date: str = "2020-07-01") -> Column:
    return F.col(timestamp_col) < timestamp_ntz_literal(cutoff_date)


def _run_in_two_batches(
    job: StreamJob, df: DataFrame, first_batch_filter: Column
) -> DataFrame:
    in_first_batch = first_batch_filter.eqNullSafe(True)
    _process_batches(job, df.filter(in_first_batch), df.filter(~in_first_batch))
    return job.read()


def _process_batches(job: StreamJob, *batches: DataFrame) -> None:
    input_dir = scratch_dir(job.spark, "inbox")
    for batch_df in batches:
        batch_df.write.parquet(input_dir, mode="append")
        job.start(input_dir).awaitTermination()
