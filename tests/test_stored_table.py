"""Test that StoredTable applies each batch exactly once, regardless of where a run fails."""

import pytest
from pyspark.sql import functions as F

from lakeferry.plans.ledger import CompletionLedger
from lakeferry.sources import files, parquet
from lakeferry.sources.compaction import compact
from lakeferry.sources.stored_table import StoredTable
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.stopping import get_data_file_mtimes, stopped_at

SCHEMA = "k string, n bigint, p string"


def add_up(rows):
    return rows.groupBy("k", "p").agg(F.sum("n").alias("n"))


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, "p")


@pytest.mark.parametrize(
    "moment",
    [
        {"owner": files, "name": "create_text"},
        {"owner": files, "name": "move_folders"},
        {"owner": files, "name": "move_folders", "call": 2},
        {"owner": files, "name": "move_folders", "call": 2, "after": True},
        {"owner": files, "name": "touch", "call": 2},
    ],
    ids=[
        "before the plan",
        "before the swap",
        "in mid-swap",
        "after the swap",
        "between records",
    ],
)
def test_interrupted_merge_is_applied_exactly_once(spark, tmp_path, stored, moment):
    initial_df = table(spark, SCHEMA, [("a", 1, "x"), ("b", 1, None), ("c", 1, "y")])
    stored.merge(["1"], initial_df, add_up)
    mtimes_before = get_data_file_mtimes(tmp_path / "p=y")
    changes_df = table(
        spark, SCHEMA, [("a", 2, "x"), ("b", 2, None), ("d", 2, "v"), ("e", 2, "w")]
    )
    with stopped_at(**moment):
        stored.merge(["2", "3"], changes_df, add_up)
    for _ in range(2):
        stored.merge(["2", "3"], changes_df, add_up)
    expected = [
        ("a", 3, "x"),
        ("b", 3, None),
        ("c", 1, "y"),
        ("d", 2, "v"),
        ("e", 2, "w"),
    ]
    assert_rows_equal(stored.read(), expected)
    assert get_data_file_mtimes(tmp_path / "p=y") == mtimes_before
    with pytest.raises(ValueError, match="mix"):
        stored.merge(["3", "4"], changes_df, add_up)


def test_recover_restores_missing_partition_after_interrupted_swap(
    spark, tmp_path, stored
):
    stored.merge(["1"], table(spark, SCHEMA, [("a", 1, "x"), ("b", 1, "x")]), add_up)
    with stopped_at(files, "move_folders", after=True):
        stored.merge(["2"], table(spark, SCHEMA, [("a", 2, "x")]), add_up)
    assert not (tmp_path / "p=x").exists()
    stored.recover()
    assert_rows_equal(stored.read(), [("a", 3, "x"), ("b", 1, "x")])


def test_job_cleans_up_only_its_own_superseded_files(spark, tmp_path, stored):
    batch_df = table(spark, SCHEMA, [("a", 1, "x")])
    stored.merge(["earlier job"], batch_df, add_up)
    earlier_job_files = {file.name for file in get_data_file_mtimes(tmp_path / "p=x")}
    later_job_table = StoredTable(spark, str(tmp_path), SCHEMA, "p")
    for batch_id in "123":
        later_job_table.merge([batch_id], batch_df, add_up)
    assert_rows_equal(later_job_table.read(), [("a", 4, "x")])
    assert {
        file.name for file in (tmp_path / "_journal").rglob("*.parquet")
    } == earlier_job_files


def test_merge_combines_only_rows_with_changed_keys(spark, stored):
    def sum_with_offset(rows):
        return add_up(rows).withColumn("n", F.col("n") + 100)

    stored.merge(
        ["1"], table(spark, SCHEMA, [(key, 1, "x") for key in ("a", "b", None)]), add_up
    )
    changes_df = table(spark, SCHEMA, [("a", 1, "x"), (None, 1, "x")])
    stored.merge(["2"], changes_df, sum_with_offset, ["k"])
    assert_rows_equal(stored.read(), [("a", 102, "x"), ("b", 1, "x"), (None, 102, "x")])


def test_merge_removes_moved_row_from_old_partition(spark, stored):
    def get_latest_records(rows):
        return rows.groupBy("k").agg(
            F.max("n").alias("n"), F.max_by("p", "n").alias("p")
        )

    for version, partition in enumerate(["old place", "new place"]):
        stored.merge(
            [partition],
            table(spark, SCHEMA, [("a", version, partition)]),
            get_latest_records,
            ["k"],
        )
    assert_rows_equal(stored.read(), [("a", 1, "new place")])


def test_append_batch_completes_partial_write_without_duplicates(spark, stored):
    rows = [("a", 1, "x"), ("b", 1, None), ("c", 1, None)]
    for batch_rows in (rows[:2], rows, rows):
        stored.append_batch("1", table(spark, SCHEMA, batch_rows), ["k"])
    assert_rows_equal(stored.read(), rows)


def test_compaction_fills_files_to_row_limit_and_recovers_from_crash(
    spark, tmp_path, stored, as_if_large
):
    null_partition_rows = [("a", i, None) for i in range(7)]
    rows = [("copy", 0, "hot")] * 25 + null_partition_rows + [("b", 0, "one")]
    parquet.partitioned_writer(table(spark, SCHEMA, rows).repartition(5), "p").parquet(
        stored.path
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "p=one")
    with stopped_at(CompletionLedger, "record"):
        compact(stored, rows_per_file=10)
    assert compact(stored, rows_per_file=10) == 0
    assert_rows_equal(stored.read(), rows)
    file_row_counts_df = (
        stored.read().groupBy("p", "_metadata.file_path").count().drop("file_path")
    )
    assert_rows_equal(
        file_row_counts_df,
        [("hot", 10), ("hot", 10), ("hot", 5), (None, 7), ("one", 1)],
    )
    assert get_data_file_mtimes(tmp_path / "p=one") == mtimes_before
