"""Test that streaming results are independent of arrival order and failure point."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import StreamingQueryException

from lakeferry import schemas
from lakeferry.sources import http
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.cases import CaseCurationStream, StatusChangeStream
from lakeferry.streaming.customers import SalaryBandStream
from lakeferry.streaming.feed import PageVersionStream
from lakeferry.streaming.sales import MonthlySalesStream, SalesLandingStream
from lakeferry.streaming.trips import ZoneDemandStream
from tests.building import customer, dump, make_case_payload, make_sale, table
from tests.comparing import assert_rows_equal
from tests.stopping import stopped_at


def process_batch(job, *rows, crash_after=None):
    """Append rows to the input directory and run the streaming job to completion.

    If `crash_after` names a StoredTable write method, inject a failure after that
    method returns, then restart the job.
    """
    input_dir = f"{job.table.path}-inbox"
    table(job.spark, job.input_schema, rows).write.parquet(input_dir, mode="append")
    if crash_after:
        with stopped_at(
            StoredTable, crash_after, after=True, raises=StreamingQueryException
        ):
            job.start(input_dir).awaitTermination()
    job.start(input_dir).awaitTermination()


def test_monthly_sales_counts_replayed_batch_once(spark, tmp_path):
    customers_df = table(
        spark, schemas.CUSTOMER, [customer(1), customer(1), customer(2, gender="f")]
    )
    job = MonthlySalesStream(spark, f"{tmp_path}/totals", customers_df)
    process_batch(
        job,
        make_sale("a", 20200701, 2),
        make_sale("b", None, None),
        make_sale("c", 20200701, customerkey=2),
    )
    process_batch(job, make_sale("d", 20200702, 3), crash_after="merge")
    assert_rows_equal(
        job.read().drop("full_name"), [("202007", 1, 2, 5), (None, 1, 1, None)]
    )


def test_sales_are_deduplicated_across_restarts(spark, tmp_path):
    job = SalesLandingStream(spark, f"{tmp_path}/sales")
    original, reloaded = (
        make_sale("a", 20190101, loadedat=datetime(year, 1, 1)) for year in (2019, 2020)
    )
    process_batch(job, original, original)
    process_batch(job, reloaded, original, crash_after="append_new")
    assert_rows_equal(
        job.read().select("loadedat"),
        [(original["loadedat"],), (reloaded["loadedat"],)],
    )


def test_empty_salary_bands_are_dropped_and_stale_changes_ignored(spark, tmp_path):
    def make_change(key, day, change_type, income):
        cdc_fields = {
            "changeid": day,
            "changedat": datetime(2021, 1, day),
            "changetype": change_type,
        }
        return customer(key, yearlyincome=income, **cdc_fields)

    job = SalaryBandStream(spark, f"{tmp_path}/bands")
    job.start_from(
        table(spark, schemas.CUSTOMER, [customer(1, yearlyincome=250_000), customer(2)])
    )
    process_batch(
        job,
        make_change(1, 8, "D", None),
        make_change(2, 9, "U", None),
        crash_after="merge",
    )
    process_batch(job, make_change(1, 3, "U", 150_000))
    assert_rows_equal(job.read(), [("Low Salary", None, 1, None)])


def test_curation_appends_once_and_lists_invalid_files(spark, tmp_path):
    job = CaseCurationStream(spark, f"{tmp_path}/cases", f"{tmp_path}/invalid")
    # The second dump intentionally contains truncated JSON.
    dumps = [
        dump("good", "2020-06-01", {}, {}),
        dump("torn", "2020-06-01") | {"body": '{"raw'},
    ]
    process_batch(job, *dumps, dump("empty", "2020-06-01"), crash_after="append_batch")
    assert_rows_equal(
        job.read().select("file_name", "record_no"), [("good", 1), ("good", 2)]
    )
    assert_rows_equal(job.invalid_files().select("file_name"), [("torn",)])


def test_late_dumps_are_merged_into_status_history_by_event_time(spark, tmp_path):
    def make_status_dump(month, status):
        return dump(
            str(month), f"2020-0{month}-01", {"entryid": "1", "currentstatus": status}
        )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    job = StatusChangeStream(spark, f"{tmp_path}/changes")
    process_batch(job, make_status_dump(4, "Ill"), make_status_dump(6, "ill "))
    process_batch(job, make_status_dump(5, "well"), make_status_dump(3, "ILL"))
    expected = [(1, None, "ill", 3), (2, "ill", "well", 5), (3, "well", "ill", 6)]
    changes_df = job.read().selectExpr(
        "change_no", "old_status", "new_status", "month(dumped_at)"
    )
    assert_rows_equal(changes_df, expected)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_json_files_use_modification_time_as_event_time(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, status, hour in (("a.json", "well", 2), ("b.json", "ill", 1)):
        (input_dir / name).write_text(
            make_case_payload({"entryid": "1", "currentstatus": status})
        )
        os.utime(
            input_dir / name, (0, datetime(2020, 3, 8, hour, tzinfo=UTC).timestamp())
        )
    job = StatusChangeStream(spark, f"{tmp_path}/changes", json_files=True)
    job.start(str(input_dir)).awaitTermination()
    expected = [
        (1, "ill", datetime(2020, 3, 8, 1)),
        (2, "well", datetime(2020, 3, 8, 2)),
    ]
    assert_rows_equal(
        job.read().select("change_no", "new_status", "dumped_at"), expected
    )


def test_windows_count_replayed_batch_once(spark, tmp_path):
    def make_trip(pickup_time):
        defaults = dict.fromkeys(schemas.TRIP_COLUMNS, "1")
        return defaults | {"pickup_datetime": f"2020-03-08 {pickup_time}:00"}

    job = ZoneDemandStream(spark, f"{tmp_path}/windows")
    process_batch(job, make_trip("02:30"), crash_after="merge")
    process_batch(job, make_trip("02:29"))
    window_starts = [datetime(2020, 3, 8, *time) for time in ((1, 30), (2, 0), (2, 30))]
    assert_rows_equal(
        job.read().select("window_start", "trip_count"),
        list(zip(window_starts, [1, 2, 1])),
    )


def test_polling_writes_page_only_when_content_changes(spark, tmp_path):
    job = PageVersionStream(spark, f"{tmp_path}/pages")
    requests_df = table(spark, "url string", [("steady",), ("moving",)])
    static_body, body_v1, body_v2 = (
        make_case_payload({"entryid": entry_id}) for entry_id in "012"
    )
    invalid_responses = [(503, body_v1), (200, '{"ok": true}')]
    for response in (
        (200, body_v1),
        (200, body_v2),
        *invalid_responses,
        (200, body_v2),
        (200, body_v1),
    ):

        def fake_transport(request, attempt, timeout, response=response):
            return http.Response(
                *(response if request["url"] == "moving" else (200, static_body))
            )

        limits = http.FetchLimits(max_attempts=1, max_in_flight=1)
        job.poll(
            requests_df, transport=fake_transport, limits=limits
        ).awaitTermination()
    page_versions = [
        ("moving", 0, body_v1),
        ("moving", 1, body_v2),
        ("moving", 5, body_v1),
    ]
    expected = [("steady", 0, static_body), *page_versions]
    assert_rows_equal(job.read().select("url", "response_id", "body"), expected)
