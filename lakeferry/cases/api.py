"""Jobs that ingest case API responses into the data lake."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.cases.datasets import curate_dump_folder, read_curated
from lakeferry.cases.records import RECORDS_FIELD
from lakeferry.functions.dates import as_date
from lakeferry.functions.envelopes import parse_record_array
from lakeferry.functions.numbers import fill_default
from lakeferry.operators.columns import with_columns_once
from lakeferry.operators.latest import latest_per_key, top_per_key
from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.scratch import cached, materialize, materialize_measured
from lakeferry.plans.steps import run_steps
from lakeferry.schemas import CASE_FIELDS, text_schema
from lakeferry.sources.csv_files import sink_csv
from lakeferry.sources.documents import sink_documents
from lakeferry.sources.http import FIRST_ERROR_STATUS, FetchFailed

log = logging.getLogger(__name__)


def land_responses(
    responses: DataFrame,
    landing_dir: str,
    failures_dir: str,
    strict: bool = False,
    file_count: int | None = 1,
) -> int:
    """Overwrite ``landing_dir`` with the records from valid responses, as headerless CSV.

    A response is valid if it has a non-error status and its body contains a record array. Failures
    are written to ``failures_dir``, and their count is returned. In strict mode, any failure raises
    ``FetchFailed`` before ``landing_dir`` is modified. Pass ``file_count=None`` for a large feed.
    """
    parsed = responses.withColumn("records", _parse_valid_records(CASE_FIELDS)).drop(
        "body"
    )
    with cached(parsed):
        failure_count = _write_failure_report(
            parsed.filter("records IS NULL").drop("records"), failures_dir
        )
        if strict and failure_count:
            raise FetchFailed(
                f"{failure_count} answers failed; they are listed in {failures_dir}"
            )
        records = parsed.select(F.explode("records").alias("record")).select("record.*")
        sink_csv(records, landing_dir, header=False, file_count=file_count)
    return failure_count


def stage_latest_pages(
    responses: DataFrame, staging_dir: str, failures_dir: str
) -> None:
    """Write each URL's latest valid response body to a JSON file, and report URLs with none."""
    validated = responses.withColumn(
        "good", _parse_valid_records(["entryid"]).isNotNull()
    )
    pages = materialize(
        latest_per_key(validated, ["url"], ["good", "fetched_at", "response_id"])
    )
    _write_failure_report(pages.filter("NOT good").drop("body", "good"), failures_dir)
    file_name = F.concat(F.sha2("url", 256), F.lit(".json"))
    sink_documents(pages.filter("good").withColumn("file_name", file_name), staging_dir)


def publish_latest_pages(
    responses: DataFrame,
    run_dir: str,
    curated_dir: str,
    stop_after: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run ``stage`` and ``curate`` on the latest valid pages, and return the curated dataset.

    Staged pages and the failure report are stored in ``run_dir``. If restarted with the same
    directory after staging, the job resumes from those files without rereading the responses.
    """
    spark = responses.sparkSession
    pages_dir = f"{run_dir}/pages"
    steps = {
        "stage": lambda: stage_latest_pages(
            responses, pages_dir, f"{run_dir}/failures"
        ),
        "curate": lambda: curate_dump_folder(spark, pages_dir, curated_dir, max_files),
    }
    run_steps(steps, CompletionLedger(spark, run_dir), stop_after)
    return read_curated(spark, curated_dir)


def summarize_daily_health(responses: DataFrame) -> DataFrame:
    """Count API responses, distinct URLs and records by day and ``outcome``."""
    record_count = F.array_size(_parse_valid_records(["entryid"]))
    outcome = F.when(F.col("records").isNotNull(), "good").otherwise(_failure_reason())
    by_day_and_outcome = with_columns_once(
        responses, {"records": record_count}
    ).groupBy(as_date("fetched_at").alias("fetch_day"), outcome.alias("outcome"))
    return by_day_and_outcome.agg(
        F.count("*").alias("answers"),
        F.count_distinct("url").alias("urls"),
        F.sum(fill_default("records", 0)).alias("record_count"),
    )


def build_replay_requests(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Build one ``replay`` transport request per URL, with recorded responses in ``answers``."""
    attempts = top_per_key(
        responses, ["url"], ["fetched_at", "response_id"], max_attempts, "attempt"
    )
    recorded_responses = F.sort_array(
        F.collect_list(F.struct("attempt", "status_code", "body"))
    )
    return attempts.groupBy("url").agg(recorded_responses.alias("answers"))


def _parse_valid_records(fields: Sequence[str]) -> Column:
    records = parse_record_array(
        "body", RECORDS_FIELD, f"struct<{text_schema(fields)}>"
    )
    return F.when(F.col("status_code") < FIRST_ERROR_STATUS, records)


def _failure_reason() -> Column:
    """Return the failure reason for a response that has no valid record array."""
    status = F.col("status_code")
    reason = F.when(status.isNull(), "timeout").when(
        status >= FIRST_ERROR_STATUS, "error_status"
    )
    return reason.otherwise("no_records")


def _write_failure_report(failed_responses: DataFrame, path: str) -> int:
    report = failed_responses.withColumn("problem", _failure_reason())
    _, metrics = materialize_measured(report, path, failures=F.count("*"))
    if metrics["failures"]:
        log.warning("%d failures are listed in %s", metrics["failures"], path)
    return metrics["failures"]
