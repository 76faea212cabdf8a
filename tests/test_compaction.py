"""Test that compaction preserves all rows and shuffles only partitions with an oversized file."""

from collections import Counter
from unittest import mock

import pytest

from lakeferry.sources import parquet
from lakeferry.sources.compaction import compact
from lakeferry.sources.stored_table import StoredTable
from tests.building import table
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.stopping import get_data_file_mtimes, stopped_at

SCHEMA = "k string, n bigint, p string"


def create_fragmented_table(spark, path, rows):
    stored_table = StoredTable(spark, str(path), SCHEMA, "p")
    writer = parquet.partitioned_writer(table(spark, SCHEMA, rows).coalesce(1), "p")
    writer.option("maxRecordsPerFile", 3).parquet(stored_table.path)
    return stored_table


def assert_compacted_to_ten_rows_per_file(stored_table, rows):
    assert_rows_equal(stored_table.read(), rows)
    partition_counts = Counter(value for *_, value in rows).items()
    expected = [
        (value, min(remaining, 10))
        for value, total in partition_counts
        for remaining in range(total, 0, -10)
    ]
    rows_per_file_df = (
        stored_table.read()
        .groupBy("p", "_metadata.file_path")
        .count()
        .drop("file_path")
    )
    assert_rows_equal(rows_per_file_df, expected)


def test_small_files_are_merged_by_multiple_tasks_without_shuffle(spark, tmp_path):
    rows = [("a", index, "hot") for index in range(35)] + [("b", 0, "cold")] * 4
    stored_table = create_fragmented_table(spark, tmp_path, rows)
    with mock.patch.object(
        stored_table, "rewrite", wraps=stored_table.rewrite
    ) as rewrite_spy:
        assert compact(stored_table, rows_per_file=10) == 2
    assert "Exchange" not in get_physical_plan(rewrite_spy.call_args.args[1])
    assert_compacted_to_ten_rows_per_file(stored_table, rows)
    task_ids = {
        file.name.split("-")[1] for file in get_data_file_mtimes(tmp_path / "p=hot")
    }
    assert len(task_ids) == 4


@pytest.mark.parametrize("tasks", [1, 3, 50])
def test_nulls_duplicates_and_special_partition_values_are_preserved(
    spark, tmp_path, configure, tasks
):
    configure("spark.sql.shuffle.partitions", tasks)
    partition_values = [
        None,
        "a",
        "a b",
        "a-b",
        "a/b",
        "a%20b",
        "a=b:c#?",
        "a+[b]*",
        "b",
    ]
    rows = [
        ([None, "", "k"][index % 3], index % 4 or None, value)
        for row_count, value in zip(
            [27, 10, 20, 4, 11, 31, 14, 9, 1], partition_values, strict=True
        )
        for index in range(row_count)
    ]
    stored_table = create_fragmented_table(spark, tmp_path / "with space", rows)
    assert compact(stored_table, rows_per_file=10) == 8
    assert compact(stored_table, rows_per_file=10) == 0
    assert_compacted_to_ten_rows_per_file(stored_table, rows)


def test_oversized_files_are_split_and_small_files_are_merged(
    spark, tmp_path, as_if_large
):
    small_file_rows = [
        ("a", index, value) for value in ("mixed", "small") for index in range(13)
    ]
    large_file_rows = [
        ("b", index, value) for value in ("mixed", None) for index in range(25)
    ]
    stored_table = create_fragmented_table(spark, tmp_path, small_file_rows)
    table(spark, SCHEMA, large_file_rows).coalesce(1).write.parquet(
        stored_table.path, "append", "p"
    )
    assert compact(stored_table, rows_per_file=10) == 3
    assert_compacted_to_ten_rows_per_file(
        stored_table, small_file_rows + large_file_rows
    )


def test_empty_datasets_and_files_are_skipped(spark, tmp_path):
    assert compact(create_fragmented_table(spark, tmp_path / "empty", [])) == 0
    rows = [("a", index, "x") for index in range(4)]
    stored_table = create_fragmented_table(spark, tmp_path / "filled", rows)
    for partition_dir in ("p=x", "p=y"):
        parquet.empty_dataframe(spark, SCHEMA).drop("p").write.parquet(
            f"{stored_table.path}/{partition_dir}", "append"
        )
    assert compact(stored_table, rows_per_file=10) == 1
    assert_compacted_to_ten_rows_per_file(stored_table, rows)


def test_failed_compaction_restores_spark_conf(spark, tmp_path):
    stored_table = create_fragmented_table(spark, tmp_path, [("a", 0, "x")] * 4)
    with stopped_at(stored_table, "rewrite"):
        compact(stored_table)
    assert spark.conf.get("spark.sql.unionOutputPartitioning") == "true"
