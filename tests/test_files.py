"""Test that data lake files round-trip and that writes leave other paths untouched."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lakeferry.cases.queries import case_api_landing
from lakeferry.sources import parquet
from lakeferry.sources.csv_files import scan_csv, sink_csv
from lakeferry.sources.documents import (
    arrow_uri,
    document_name,
    scan_documents,
    scan_json_multiline,
    sink_documents,
)
from lakeferry.sources.drifting_csv import scan_drifting_csv
from tests.building import table
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.odd_rows import TEXTS


def test_headerless_csv_round_trips_edge_case_text(spark, tmp_path):
    rows = [(first, second) for first in TEXTS for second in TEXTS]
    sink_csv(
        table(spark, "a string, b string", rows),
        str(tmp_path),
        header=False,
        file_count=1,
    )
    assert len(list(tmp_path.glob("*.csv"))) == 1
    assert_rows_equal(
        scan_csv(spark, str(tmp_path), ["a", "b"], multiline=True, keep_empty=True),
        rows,
    )


@pytest.mark.parametrize(("file_count", "keep_empty"), [(1, True), (3, False)])
def test_csv_round_trips_across_input_splits(
    spark, tmp_path, configure, file_count, keep_empty
):
    # The extra values are synthetic: parser-reserved characters and lines that span several tasks.
    texts = [*TEXTS, "a\0b", "\uffff", "\ufdd0\ufdd1", '"\n"', 'one, "more"\n\n' * 100]
    rows = [(first, second) for first in texts for second in texts]
    path = str(tmp_path)
    sink_csv(
        table(spark, "a string, b string", rows),
        path,
        header=False,
        file_count=file_count,
    )
    configure("spark.sql.files.maxPartitionBytes", 701)
    result_df = scan_csv(spark, path, ["a", "b"], True, keep_empty, paired_quotes=True)
    assert_rows_equal(
        result_df, rows if keep_empty else [(a or None, b or None) for a, b in rows]
    )


def test_single_landing_file_is_read_by_multiple_tasks(
    spark, small_tables, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", 4_096)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("case-landing-*/records/*.csv"))
    landed_df = case_api_landing(spark, small_tables)
    assert (
        len(set(checkpoint_dir.glob("case-landing-*/records/*.csv")) - existing_files)
        == 1
    )
    assert landed_df.select(F.spark_partition_id()).distinct().count() > 2


def test_single_file_is_written_without_shuffle(spark, tmp_path, monkeypatch):
    plans, original_csv = [], DataFrameWriter.csv

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_csv(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", capture_plan_and_write)
    sink_csv(
        spark.range(0, 9, numPartitions=3), str(tmp_path), header=False, file_count=1
    )
    (output_file,) = tmp_path.glob("*.csv")
    assert sorted(output_file.read_text().split()) == list("012345678")
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        scan_csv(spark, str(tmp_path)).collect()


def test_csv_header_applies_to_all_input_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", 64)
    lines = [f"{index},x{index}" for index in range(60)]
    # The last two lines are intentionally malformed.
    (tmp_path / "big.csv").write_text(
        "\n".join(["", "B,A", *lines, '"open,1', "1,2,3"])
    )
    result_df = scan_drifting_csv(spark, str(tmp_path), ["a", "b", "c"])
    valid_df = result_df.filter("problem IS NULL").select("a", "b", "c")
    assert_rows_equal(
        valid_df, [(f"x{index}", str(index), None) for index in range(60)]
    )
    malformed_df = result_df.filter("problem IS NOT NULL").select(
        "file_name", "line", "problem"
    )
    expected = [
        ("big.csv", '"open,1', "broken_quote"),
        ("big.csv", "1,2,3", "field_count"),
    ]
    assert_rows_equal(malformed_df, expected)


def test_document_sink_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    rows = [("a.json", "x\r\ny"), ("../b.gz", "é\n"), ("_c d+%", " ")]
    output_dir = tmp_path / "the 100% folder"
    for _ in range(2):
        sink_documents(
            table(spark, "file_name string, body string", rows), str(output_dir)
        )
    assert list(tmp_path.iterdir()) == [output_dir]
    assert (output_dir / "a.json").read_bytes() == b"x\r\ny"
    assert_rows_equal(
        scan_documents(spark, str(output_dir)).select(
            document_name("file_name"), "body"
        ),
        rows,
    )


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("s3a://lake/raw pages", "s3://lake/raw%20pages?region=eu-west-1"),
        (
            "wasbs://raw@lake.example/pages",
            "abfss://raw@lake.example/pages?region=eu-west-1",
        ),
        ("gs://lake/pages", "gs://lake/pages?region=eu-west-1"),
        ("file:/lake/100%", "file:/lake/100%25"),
    ],
)
def test_hadoop_paths_are_converted_to_arrow_uris(path, uri):
    # These storage locations are fictitious.
    assert arrow_uri(path, {"region": "eu-west-1"}) == uri


def test_file_count_distributes_skewed_rows_evenly(spark, tmp_path):
    skewed_df = spark.range(0, 2_000, numPartitions=2).filter("id <= 1000")
    parquet.sink_parquet(skewed_df, str(tmp_path), file_count=7)
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path)).groupBy("_metadata.file_path").count()
    )
    assert [row_count for _, row_count in rows_per_file_df.collect()] == pytest.approx(
        [143] * 7, abs=1
    )


def test_json_schema_is_inferred_across_files(spark, tmp_path):
    # The third file is intentionally truncated.
    for name, body in {"1": '{\n"a": 1\n}', "2": '{"b": ["x"]}', "3": '{"c": '}.items():
        (tmp_path / name).write_text(body)
    assert_rows_equal(
        scan_json_multiline(spark, str(tmp_path)), [("1", 1, None), ("2", None, ["x"])]
    )
    explicit_schema_df = scan_json_multiline(spark, str(tmp_path), "a int, b int")
    assert_rows_equal(explicit_schema_df, [("1", 1, None), ("2", None, None)])


def test_partitioned_write_overwrites_all_partitions_and_respects_max_files(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    configure("spark.sql.shuffle.partitions", 16)
    path = str(tmp_path)
    schema = "id bigint, day string"
    parquet.sink_parquet_partitioned(table(spark, schema, [(0, "old")]), path, "day")
    df = spark.range(0, 800, numPartitions=8).withColumn(
        "day", F.when(F.col("id") > 0, "007")
    )
    parquet.sink_parquet_partitioned(df, path, "day", max_files=3)
    assert 1 < len(list(tmp_path.glob("day=007/*.parquet"))) <= 3
    daily_counts_df = parquet.scan_parquet(spark, path, schema).groupBy("day").count()
    assert_rows_equal(daily_counts_df, [("007", 799), (None, 1)])


def test_partition_directory_names_match_spark_output(spark, tmp_path):
    values = [None, "High Salary", "a/b=c%", "[x]{y}:'\"#*?^\\"]
    df = table(spark, "n int, p string", enumerate(values))
    parquet.sink_parquet_partitioned(df, str(tmp_path), "p")
    partition_dirs = {path.name for path in tmp_path.glob("p=*")}
    assert partition_dirs == {parquet.partition_folder("p", value) for value in values}


def test_months_are_parsed_from_dataset_names(spark, tmp_path):
    for name in (
        "s_202007.parquet",
        "s_201912.parquet",
        "s_202013.parquet",
        "t_202008.parquet",
    ):
        (tmp_path / name).mkdir()
    assert parquet.list_stored_periods(spark, f"{tmp_path}/s_{{month}}.parquet") == [
        "201912",
        "202007",
    ]
