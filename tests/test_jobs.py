"""Tests for batch job reruns, failure recovery and invalid input handling."""

from datetime import datetime
from itertools import permutations
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from lakeferry import schemas
from lakeferry.cases import api, datasets
from lakeferry.customers.changes import CurrentCustomers
from lakeferry.dimensions import loads
from lakeferry.dimensions.loads import publish_conforming, refresh_dimensions
from lakeferry.examples import shaping
from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.steps import StepFailed
from lakeferry.sales import lake_jobs, warehouse_jobs
from lakeferry.sales.incremental import CurrentOrderLines, OrderMonthTotals
from lakeferry.sales.quality import validate_sales
from lakeferry.sources.csv_files import scan_csv
from lakeferry.sources.http import FetchFailed
from lakeferry.sources.parquet import sink_parquet
from lakeferry.sources.stored_table import StoredTable
from lakeferry.trips.cleaning import publish_clean_trips
from lakeferry.trips.loads import ingest_trip_files, publish_typed_trips
from tests.building import (
    customer,
    dump,
    make_case_payload,
    make_response,
    make_sale,
    table,
)
from tests.comparing import assert_rows_equal
from tests.stopping import get_data_file_mtimes, stopped_at


@pytest.fixture
def lake(spark, tmp_path):
    """Write three monthly sales files and one customer. August has no matching customer."""
    for month, key in {"202006": 1, "202007": 1, "202008": 2}.items():
        rows = [make_sale(month, int(f"{month}01"), 5, customerkey=key)]
        sink_parquet(table(spark, schemas.SALES, rows), f"{tmp_path}/sales_{month}")
    sink_parquet(
        table(spark, schemas.CUSTOMER, [customer(1)]),
        f"{tmp_path}/stg_customer.parquet",
    )
    return f"{tmp_path}/sales_{{month}}", f"{tmp_path}/stg_customer.parquet"


def test_monthly_jobs_fail_fast_on_invalid_month():
    for job in (
        lambda: lake_jobs.publish_month(None, "2020-07", None, None, None),
        lambda: warehouse_jobs.append_month_totals(None, None, "2020-07"),
        lambda: warehouse_jobs.run_month_end(None, None, "2020-07", None, None, None),
        lambda: warehouse_jobs.reload_month(None, "2020-07", None, None),
    ):
        with pytest.raises(ValueError, match="yyyyMM"):
            job()


def test_publish_month_overwrites_only_target_month(spark, tmp_path, lake):
    output_template = f"{tmp_path}/totals_{{month}}"
    lake_jobs.publish_month(spark, "202006", *lake, output_template)
    june_mtimes = get_data_file_mtimes(tmp_path / "totals_202006")
    for _ in range(2):
        assert "202007" in lake_jobs.publish_month(
            spark, "202007", *lake, output_template
        )
    assert get_data_file_mtimes(tmp_path / "totals_202006") == june_mtimes
    assert len(get_data_file_mtimes(tmp_path / "totals_202007")) == 1
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/totals_202007").select("total_sales"), [(5,)]
    )


def test_backfill_reprocesses_only_incomplete_months(spark, tmp_path, lake):
    output_dir = tmp_path / "totals"
    run_dir = f"{tmp_path}/run"
    sink_parquet(
        table(spark, "month_key string", [("stale",)]), f"{output_dir}/filemonth=202008"
    )
    with stopped_at(CompletionLedger, "record", call=2):
        lake_jobs.backfill_months(
            spark, *lake, str(output_dir), run_dir, months_per_pass=1
        )
    june_mtimes = get_data_file_mtimes(output_dir / "filemonth=202006")
    assert lake_jobs.backfill_months(spark, *lake, str(output_dir), run_dir) == [
        "202007",
        "202008",
    ]
    assert get_data_file_mtimes(output_dir / "filemonth=202006") == june_mtimes
    assert_rows_equal(
        spark.read.parquet(str(output_dir)).select("month_key"),
        [("202006",), ("202007",)],
    )


def test_refresh_dimensions_reports_and_resumes_from_failed_step(
    spark, tmp_path, small_tables
):
    warehouse = mock.Mock()
    with stopped_at(warehouse, "overwrite", call=3, raises=StepFailed) as exc_info:
        refresh_dimensions(spark, small_tables, warehouse, str(tmp_path))
    assert exc_info.value.step == "account"
    refresh_dimensions(spark, small_tables, warehouse, str(tmp_path))
    loaded_tables = [call.args[1] for call in warehouse.overwrite.call_args_list]
    assert loaded_tables == [
        "dim_customer",
        "dim_employee",
        "dim_account",
        "dim_product",
    ]
    exists_in_catalog = [
        spark.catalog.tableExists(f"{name}_tgt") for name in loaded_tables
    ]
    assert exists_in_catalog == [True, True, False, True]


def test_month_end_retry_after_write_is_idempotent(spark, tmp_path, lake, warehouse):
    sales_df = spark.read.parquet(f"{tmp_path}/sales_*")
    args = (spark, warehouse, "202007", sales_df, str(tmp_path), f"{tmp_path}/run")
    with stopped_at(type(warehouse), "replace_where", after=True, raises=StepFailed):
        warehouse_jobs.run_month_end(*args)
    assert warehouse_jobs.run_month_end(*args) == "Month end 202007 is complete"
    totals_df = warehouse.read(warehouse_jobs.PERSON_TOTALS_TABLE)
    assert_rows_equal(
        totals_df.select("monthkey", "fullname", "totalsales"),
        [("202007", "Ana B Case1", 5)],
    )


def test_appended_totals_conform_to_existing_target_schema(spark, warehouse):
    sales_df = table(spark, schemas.SALES, [make_sale("a", 20200701, 5)])
    warehouse.create(sales_df, warehouse_jobs.FACT_TABLE)
    warehouse.create(table(spark, schemas.CUSTOMER, [customer(1)]), "dim_customer")
    target_schema = f"{schemas.text_schema('ABCDEFG')}, Total int"
    warehouse.create(
        table(spark, target_schema, [{"Total": 1}]), warehouse_jobs.PERSON_TOTALS_TABLE
    )
    for _ in range(2):
        warehouse_jobs.append_month_totals(spark, warehouse, "202007")
    totals_df = warehouse.read(warehouse_jobs.PERSON_TOTALS_TABLE).select("A", "Total")
    assert_rows_equal(totals_df, [(None, 1), ("202007", 5), ("202007", 5)])


@pytest.mark.parametrize("order", list(permutations(["append", "month end"])))
def test_monthly_jobs_share_target_table(spark, tmp_path, lake, warehouse, order):
    sales_df = spark.read.parquet(f"{tmp_path}/sales_*")
    warehouse.create(sales_df, warehouse_jobs.FACT_TABLE)
    loads.load_dimension(spark, loads.CUSTOMER, str(tmp_path), warehouse)
    for job in order:
        if job == "append":
            warehouse_jobs.append_month_totals(spark, warehouse, "202006")
        else:
            paths = str(tmp_path), f"{tmp_path}/run"
            warehouse_jobs.run_month_end(spark, warehouse, "202007", sales_df, *paths)
    totals_df = warehouse.read(warehouse_jobs.PERSON_TOTALS_TABLE)
    assert (
        totals_df.columns
        == schemas.as_schema(warehouse_jobs.PERSON_TOTALS_SCHEMA).names
    )
    assert_rows_equal(
        totals_df.select("monthkey", "totalsales"), [("202006", 5), ("202007", 5)]
    )


@pytest.mark.parametrize("month_type", ["string", "int"])
def test_reload_month_replaces_duplicates_and_preserves_other_months(
    spark, warehouse, month_type
):
    schema = (
        f"month_key {month_type}, customerkey bigint, row_count bigint, total_sales int"
    )
    june, july = ("202006", "202007") if month_type == "string" else (202006, 202007)
    stale_rows = [(june, 1, 9, 9), (july, 1, 1, 1), (july, 1, 1, 1), (july, 2, 1, 1)]
    warehouse.declare(warehouse_jobs.KEY_TOTALS_TABLE, schema, replaced_by="month_key")
    warehouse.append(table(spark, schema, stale_rows), warehouse_jobs.KEY_TOTALS_TABLE)
    sales = [
        make_sale("a", 20200601),
        make_sale("b", 20200701, 2),
        make_sale("c", 20200702, 3),
    ]
    customers_df = table(spark, schemas.CUSTOMER, [customer(1)])
    warehouse_jobs.reload_month(
        warehouse, "202007", table(spark, schemas.SALES, sales), customers_df
    )
    assert_rows_equal(
        warehouse.read(warehouse_jobs.KEY_TOTALS_TABLE),
        [stale_rows[0], (july, 1, 2, 5)],
    )


def test_load_dimension_casts_to_declared_types_and_enforces_varchar_length(
    spark, tmp_path, warehouse
):
    def load_product(**overrides):
        product = {"productkey": 1, "standardcost": 7, **overrides}
        sink_parquet(
            table(spark, schemas.PRODUCT, [product]), f"{tmp_path}/stg_product.parquet"
        )
        loads.load_dimension(
            spark, loads.PRODUCT, str(tmp_path), warehouse, declared_types=True
        )

    load_product(status="fits")
    with pytest.raises(SparkRuntimeException, match="do not fit the target: status"):
        load_product(status="x" * 101)
    with pytest.raises(Exception, match="100"):
        too_long_df = table(spark, schemas.text_schema(["status"]), [("x" * 101,)])
        empty_df = warehouse.read("dim_product").limit(0)
        warehouse.append(
            empty_df.unionByName(too_long_df, allowMissingColumns=True), "dim_product"
        )
    loaded_df = warehouse.read("dim_product").select("standardcost", "status", "class")
    assert loaded_df.dtypes[0] == ("standardcost", "int")
    assert_rows_equal(loaded_df, [(7, "fits", None)])


def test_nonconforming_rows_are_quarantined_unchanged(spark, tmp_path):
    input_df = table(
        spark, "n bigint, t string", [(1, "ok"), (2**40, "ok"), (3, "long")]
    )
    paths = f"{tmp_path}/fitting", f"{tmp_path}/quarantine"
    assert_rows_equal(
        publish_conforming(input_df, "n int, t varchar(2)", *paths), [(1, "ok")]
    )
    assert_rows_equal(
        spark.read.parquet(paths[1]), [(2**40, "ok", "n"), (3, "long", "t")]
    )


@pytest.mark.parametrize("salted", [False, True])
def test_duplicate_dimension_rows_fan_out_fact_rows(spark, tmp_path, request, salted):
    if salted:
        request.getfixturevalue("as_if_large")
    sales = [make_sale("a", 1)] * 9 + [
        make_sale("b", 1, customerkey=key) for key in (2, 3, None)
    ]
    customers = [customer(1), customer(1), customer(2)]
    sink_parquet(
        table(spark, schemas.SALES, sales), f"{tmp_path}/fact_internet_sales.parquet"
    )
    sink_parquet(
        table(spark, schemas.CUSTOMER, customers), f"{tmp_path}/stg_customer.parquet"
    )
    joined_df = shaping.sales_with_email(spark, str(tmp_path))
    assert_rows_equal(joined_df.groupBy("customerkey").count(), [(1, 18), (2, 1)])


def test_export_fails_on_row_count_mismatch(spark, tmp_path):
    warehouse = mock.Mock()
    warehouse.read.return_value = table(
        spark, schemas.SALES, [make_sale("a", 20200701)]
    )
    warehouse.query.return_value = table(spark, "row_count int", [(2,)])
    with pytest.raises(warehouse_jobs.ExportMismatch):
        warehouse_jobs.export_fact(spark, warehouse, str(tmp_path))


def test_late_arriving_row_updates_only_its_order_month_partition(spark, tmp_path):
    totals = OrderMonthTotals(spark, str(tmp_path))
    june_batch = [
        make_sale("a", 20200501, filemonth="202006"),
        make_sale("b", 20200601, filemonth="202006"),
    ]
    totals.merge(table(spark, schemas.SALES, june_batch))
    may_mtimes = get_data_file_mtimes(tmp_path / "month_key=202005")
    assert totals.merge(
        table(spark, schemas.SALES, [*june_batch, make_sale("c", 20200602)])
    ) == ["202007"]
    assert get_data_file_mtimes(tmp_path / "month_key=202005") == may_mtimes
    assert_rows_equal(
        totals.read(),
        [("202005", 1, 1, 1, 1, "202006"), ("202006", 1, 2, 2, 1, "202007")],
    )


@pytest.mark.parametrize("months", list(permutations([3, 9])))
def test_upsert_keeps_latest_record_regardless_of_batch_order(spark, tmp_path, months):
    order_lines = CurrentOrderLines(spark, str(tmp_path))
    for month in months:
        sale = make_sale("a", 20200301, month, loadedat=datetime(2020, month, 1))
        order_lines.upsert(str(month), table(spark, schemas.SALES, [sale]))
    assert_rows_equal(
        order_lines.read().select("salesamount", "first_loadedat"),
        [(9, datetime(2020, 3, 1))],
    )


@pytest.mark.parametrize("max_layers", [1, 2, 32])
def test_stale_update_does_not_undo_delete_regardless_of_compaction(
    spark, tmp_path, max_layers
):
    customers = CurrentCustomers(spark, str(tmp_path), max_layers)
    customers.start_from(table(spark, schemas.CUSTOMER, [customer(1), customer(2)]))
    for day, change_type in ((9, "D"), (3, "U")):
        change = customer(
            1, changeid=day, changedat=datetime(2021, 1, day), changetype=change_type
        )
        customers.merge(change_type, table(spark, schemas.CUSTOMER_CHANGE, [change]))
    assert_rows_equal(customers.read().select("customerkey"), [(2,)])
    assert len(list(tmp_path.glob("layer=*"))) <= max_layers


def test_small_customer_batch_writes_only_changed_rows(spark, tmp_path):
    customers = CurrentCustomers(spark, str(tmp_path))
    customers.start_from(table(spark, schemas.CUSTOMER, map(customer, range(1_000))))
    base_mtimes = get_data_file_mtimes(tmp_path / "layer=0")
    change_fields = {
        "changeid": 1,
        "changedat": datetime(2021, 1, 1),
        "changetype": "U",
        "phone": "new",
    }
    changes_df = table(
        spark,
        schemas.CUSTOMER_CHANGE,
        [customer(key, **change_fields) for key in range(50)],
    )
    with stopped_at(CompletionLedger, "record"):
        customers.merge("day 1", changes_df)
    customers.merge("day 1", changes_df)
    assert base_mtimes and get_data_file_mtimes(tmp_path / "layer=0") == base_mtimes
    assert spark.read.parquet(str(tmp_path)).count() == 1_050
    assert_rows_equal(
        customers.read().groupBy("phone").count(), [("new", 50), (None, 950)]
    )


def test_validate_sales_accepts_or_quarantines_every_row(spark, tmp_path):
    sales = [
        make_sale("good", 20200701),
        make_sale("bad", 20200601, None, customerkey=None, productkey=7),
    ]
    validate_sales(
        table(spark, schemas.SALES, sales),
        table(spark, schemas.CUSTOMER, [customer(1)] * 2),
        table(spark, schemas.PRODUCT, [{"productkey": 1}]),
        str(tmp_path),
    )
    violations = "bad_customer,bad_product,wrong_file,no_amount"
    expected = [("accepted", None), ("quarantined", violations)]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("verdict", "faults"), expected
    )


def test_strict_landing_reports_failures_and_preserves_previous_output(spark, tmp_path):
    paths = f"{tmp_path}/landed", f"{tmp_path}/failures"
    first_batch = [make_response(1, "a", 200, make_case_payload({"entryid": "kept"}))]
    assert (
        api.land_responses(
            table(spark, schemas.API_RESPONSE, first_batch), *paths, True
        )
        == 0
    )
    body = make_case_payload({"entryid": "new"})
    # The last response body is intentionally truncated.
    responses = [(200, body), (500, body), (None, None), (200, body[:-1])]
    second_batch = [
        make_response(index, f"u{index}", *response)
        for index, response in enumerate(responses)
    ]
    with pytest.raises(FetchFailed, match="3 answers"):
        api.land_responses(
            table(spark, schemas.API_RESPONSE, second_batch), *paths, strict=True
        )
    assert_rows_equal(
        scan_csv(spark, paths[0], schemas.CASE_FIELDS).select("entryid"), [("kept",)]
    )
    failures_df = spark.read.parquet(paths[1]).select("url", "status_code", "problem")
    expected = [
        ("u1", 500, "error_status"),
        ("u2", None, "timeout"),
        ("u3", 200, "no_records"),
    ]
    assert_rows_equal(failures_df, expected)


def test_landing_and_curation_use_original_json_number_text(spark, tmp_path):
    record = (
        '{"agebracket": 1e2, "notes": 28.50, "entryid": 1.10, "numcases": 12345678.5}'
    )
    # The second response body is intentionally malformed.
    bodies = [f'{{"raw_data": [{record}]}}', '{"raw_data":[{"entryid":"x"}]}],"y":[1']
    responses = [
        make_response(index, str(index), 200, body) for index, body in enumerate(bodies)
    ]
    responses_df = table(spark, schemas.API_RESPONSE, responses)
    assert (
        api.land_responses(responses_df, f"{tmp_path}/landed", f"{tmp_path}/failures")
        == 1
    )
    landed_df = scan_csv(spark, f"{tmp_path}/landed", schemas.CASE_FIELDS)
    fields = "agebracket", "notes", "numcases"
    assert_rows_equal(
        landed_df.select("entryid", *fields), [("1.10", "1e2", "28.50", "12345678.5")]
    )
    curated_df = api.publish_latest_pages(
        responses_df, f"{tmp_path}/run", f"{tmp_path}/cases"
    )
    assert_rows_equal(curated_df.select(*fields), [(-1, "28.50", 12345678)])


def test_restart_after_staging_reuses_staged_pages(spark, tmp_path):
    body = make_case_payload({"notes": "latest good"})
    responses = [
        make_response(1, "a", 200, body),
        make_response(2, "a", 500, ""),
        make_response(3, "b", 404, ""),
    ]
    paths = f"{tmp_path}/run", f"{tmp_path}/cases"
    api.publish_latest_pages(
        table(spark, schemas.API_RESPONSE, responses), *paths, "stage"
    )
    assert [page.read_text() for page in tmp_path.glob("run/pages/*.json")] == [body]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/run/failures").select("url"), [("b",)]
    )
    curated_df = api.publish_latest_pages(
        table(spark, schemas.API_RESPONSE, []), *paths
    )
    assert_rows_equal(curated_df.select("notes", "timekey"), [("latest good", None)])


def test_refresh_retry_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    days = ("05/01/2020", "05/02/2020", "05/02/2020")
    dumps = [
        dump(str(index), "2020-06-01", {"dateannounced": day})
        for index, day in enumerate(days)
    ]
    records = datasets.DailyRecords(spark, str(tmp_path))
    records.refresh(table(spark, schemas.CASE_DUMP, dumps[:1]))
    first_day_mtimes = get_data_file_mtimes(tmp_path / "timekey=20200501")
    with stopped_at(StoredTable, "append_batch", after=True):
        records.refresh(table(spark, schemas.CASE_DUMP, dumps[:2]))
    assert_rows_equal(
        records.refresh(table(spark, schemas.CASE_DUMP, dumps)), [("1",), ("2",)]
    )
    assert_rows_equal(records.refresh(table(spark, schemas.CASE_DUMP, dumps)), [])
    assert_rows_equal(
        records.table.read().select("file_name"), [("0",), ("1",), ("2",)]
    )
    assert get_data_file_mtimes(tmp_path / "timekey=20200501") == first_day_mtimes


def test_late_arriving_dump_does_not_overwrite_newer_entry(spark, tmp_path):
    entries = datasets.CurrentEntries(
        spark, f"{tmp_path}/entries", f"{tmp_path}/quarantine"
    )
    for name, day in (
        ("new", "2020-07-01"),
        ("old", "2020-05-01"),
        ("new", "2020-07-01"),
    ):
        dumps = [dump(name, day, {"entryid": "1"}, {"entryid": ""})]
        entries.merge(name, table(spark, schemas.CASE_DUMP, dumps))
    assert_rows_equal(entries.read().select("entryid", "file_name"), [("1", "new")])
    assert_rows_equal(
        entries.quarantined().select("file_name", "record_no"), [("new", 2), ("old", 2)]
    )


def test_trip_cleaning_reports_stats_and_writes_matching_parquet_and_csv(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "trips.csv").write_text(
        "VendorID,passenger_count,trip_distance,PULocationID,DOLocationID\r\n"
        ',9,9,1,1\r\n1,0,1,1,1\r\n1,1,1,,1\r\n1, 2,.5,"a,""b""",N/A\r\n'
    )
    paths = [f"{tmp_path}/{name}" for name in ("in", "parquet", "csv")]
    report = publish_clean_trips(spark, *paths)
    assert [stage.row_count for stage in report.stages] == [4, 3, 2, 1]
    assert report.statistics[0][:7] == ("passenger_count", 3, 3, 1.0, 1.0, 0.0, 2.0)
    for output_df in (spark.read.parquet(paths[1]), scan_csv(spark, paths[2])):
        assert output_df.columns[3:] == ["pickuplocationid", "droplocationid"]
        assert_rows_equal(output_df, [("1", " 2", ".5", 'a,"b"', "N/A")])
    with pytest.raises(ValueError, match="within"):
        publish_clean_trips(spark, paths[0], f"{paths[0]}/clean", paths[2])


def test_malformed_trip_lines_are_quarantined_with_file_name_and_reason(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    # The last line is intentionally malformed.
    (tmp_path / "in" / "trips.csv").write_text("VendorID,tip_amount\n1,2\n1,2,3\n")
    paths = [f"{tmp_path}/{name}" for name in ("in", "trips", "quarantine")]
    assert_rows_equal(
        ingest_trip_files(spark, *paths).select("vendorid", "tip_amount"), [("1", "2")]
    )
    quarantined_df = spark.read.parquet(paths[2]).select("file_name", "line", "problem")
    assert_rows_equal(quarantined_df, [("trips.csv", "1,2,3", "field_count")])


def test_trips_with_cast_failures_are_quarantined_unchanged(spark, tmp_path):
    trips_df = table(
        spark, schemas.TRIP, [{"passenger_count": "1.5", "tip_amount": "$1"}, {}]
    )
    assert (
        publish_typed_trips(
            trips_df, f"{tmp_path}/typed", f"{tmp_path}/rejected"
        ).count()
        == 1
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "tip_amount", "offending_columns"
    )
    assert_rows_equal(rejected_df, [("$1", "passenger_count,tip_amount")])
