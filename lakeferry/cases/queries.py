"""Run the case jobs and reports on a directory of raw tables. Jobs write to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.cases import api, datasets, forecast, quality, reports
from lakeferry.functions.dates import timestamp_ntz_literal
from lakeferry.plans.scratch import scratch_dir
from lakeferry.schemas import CASE_FIELDS
from lakeferry.sources import http
from lakeferry.sources.csv_files import scan_csv
from lakeferry.sources.documents import sink_documents
from lakeferry.sources.fetching import fetch_payloads
from lakeferry.sources.tables import read_table


def api_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each URL by replaying its recorded responses, with up to three attempts."""
    parallelism = spark.sparkContext.defaultParallelism
    limits = http.FetchLimits(backoff_seconds=0, max_in_flight=parallelism)
    requests = api.build_replay_requests(
        _read_responses(spark, data_dir), limits.max_attempts
    )
    return fetch_payloads(requests, http.replay, limits)


def case_api_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records from valid API responses as headerless CSV, skipping failed responses."""
    work_dir = scratch_dir(spark, "case-landing")
    api.land_responses(
        _read_responses(spark, data_dir), f"{work_dir}/records", f"{work_dir}/failures"
    )
    return scan_csv(
        spark,
        f"{work_dir}/records",
        CASE_FIELDS,
        multiline=True,
        keep_empty=True,
        paired_quotes=True,
    )


def api_to_curated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each URL's latest valid page as a JSON file, and publish the curated records."""
    work_dir = scratch_dir(spark, "api-to-curated")
    return api.publish_latest_pages(
        _read_responses(spark, data_dir), f"{work_dir}/run", f"{work_dir}/cases"
    )


def case_records_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, cast and publish the records from JSON dump files, partitioned by day."""
    curated_dir = scratch_dir(spark, "curated-cases")
    datasets.curate_dump_folder(spark, write_dump_files(spark, data_dir), curated_dir)
    return datasets.read_curated(spark, curated_dir)


def case_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps, in two batches, into a table of each entry's latest record."""
    work_dir = scratch_dir(spark, "current-entries")
    dumps = _read_dumps(spark, data_dir)
    entries = datasets.CurrentEntries(
        spark, f"{work_dir}/entries", f"{work_dir}/quarantine"
    )
    is_early = F.col("dumped_at") < timestamp_ntz_literal("2020-07-01")
    entries.merge("early", dumps.filter(is_early))
    entries.merge("late", dumps.filter(~is_early))
    return entries.read()


def case_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier dumps, refresh incrementally, and report the rows added per partition."""
    dumps = _read_dumps(spark, data_dir)
    records = datasets.DailyRecords(spark, scratch_dir(spark, "daily-records"))
    records.refresh(
        dumps.filter(F.col("dumped_at") < timestamp_ntz_literal("2020-08-15"))
    )
    new_files = records.refresh(dumps).withColumn("added", F.lit(True))
    per_file = records.table.read().groupBy("timekey", "file_name").count()
    added_rows = F.sum(F.when(F.col("added"), F.col("count")).otherwise(0))
    by_day = per_file.join(new_files, "file_name", "left").groupBy("timekey")
    return by_day.agg(
        F.sum("count").alias("row_count"),
        added_rows.alias("added_rows"),
        (added_rows > 0).alias("touched"),
    )


def case_api_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily API responses by outcome: valid, HTTP error, timeout or invalid body."""
    return api.summarize_daily_health(_read_responses(spark, data_dir))


def case_json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in the dumps, and when each first appeared."""
    return quality.profile_fields(_read_dumps(spark, data_dir))


def case_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per state that curation replaces with a default or leaves null."""
    return quality.audit_defaults(_read_dumps(spark, data_dir))


def case_date_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the states that use day-first dates, and parse their dates accordingly."""
    return quality.repair_dates(_read_dumps(spark, data_dir))


def case_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that differ between the API and the dumps."""
    return quality.reconcile_feeds(
        _read_responses(spark, data_dir), _read_dumps(spark, data_dir)
    )


def case_daily_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's daily cases, cumulative cases and seven-day moving average."""
    return reports.build_daily_series(_read_dumps(spark, data_dir))


def case_outcomes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes and mean days to outcome by age band and gender."""
    return reports.summarize_outcomes_by_age(_read_dumps(spark, data_dir))


def case_transmission_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace suspected infections back to their origins."""
    return reports.compute_transmission_generations(_read_dumps(spark, data_dir))


def case_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's daily new cases for two weeks, adjusting for reporting delays."""
    return forecast.forecast_cases(_read_dumps(spark, data_dir))


def write_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Write each dump to its own JSON file, and return the output directory."""
    dumps_dir = scratch_dir(spark, "case-dumps")
    sink_documents(_read_dumps(spark, data_dir), dumps_dir)
    return dumps_dir


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_dump_files")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_api_responses")
