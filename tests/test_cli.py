"""Test the command-line interface."""

import json

import pytest

from lakeferry.cli import main
from lakeferry.commands import JOBS
from lakeferry.plans.sandbox import catalog_warehouse
from lakeferry.sales.warehouse_jobs import KEY_TOTALS_TABLE
from lakeferry.sources.tables import table_path
from tests.building import make_case_payload
from tests.comparing import assert_rows_equal
from tests.stopping import get_data_file_mtimes


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert "trip_stage_counts" in capsys.readouterr().out
    main(
        [
            "query",
            "--name=trip_stage_counts",
            f"--tables={small_tables}",
            f"--output={tmp_path}",
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_dump_files_are_ingested_once_and_partition_is_compacted(spark, tmp_path):
    (dumps_dir := tmp_path / "dumps").mkdir()
    for entry_id in "12":
        record = {"entryid": entry_id, "dateannounced": "05/01/2020"}
        (dumps_dir / f"{entry_id}.json").write_text(make_case_payload(record))
        main(["refresh-cases", f"--dumps-dir={dumps_dir}", f"--table={tmp_path}/days"])
    assert len(get_data_file_mtimes(tmp_path / "days/timekey=20200501")) == 2
    main(["compact", f"--table={tmp_path}/days"])
    assert len(get_data_file_mtimes(tmp_path / "days/timekey=20200501")) == 1
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/days").select("entryid"), [("1",), ("2",)]
    )


def test_job_resolves_warehouse_and_tables_from_options(
    spark, small_tables, tmp_path, capsys
):
    warehouse = catalog_warehouse(spark)
    config_path = tmp_path / "warehouse.json"
    config_path.write_text(json.dumps({"database": warehouse.database}))
    command = [
        "reload-month",
        f"--warehouse={config_path}",
        f"--sales={table_path(small_tables, 'fact_internet_sales')}",
        f"--customers={table_path(small_tables, 'stg_customer')}",
    ]
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--month=July"])
    assert "yyyyMM" in capsys.readouterr().err
    main([*command, "--month=202007"])
    assert_rows_equal(
        warehouse.read(KEY_TOTALS_TABLE).select("month_key").distinct(), [("202007",)]
    )
