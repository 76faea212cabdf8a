"""Small-file compaction for partitioned datasets."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.operators.joins import skew_join
from lakeferry.plans.scratch import materialize_measured
from lakeferry.sources.stored_table import StoredTable

# Each task adds a scan to the plan, so tasks are made smaller only if cores would be idle.
_MIN_ROWS_PER_TASK = 100_000


def compact(table: StoredTable, rows_per_file: int = 1_000_000) -> int:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

    Partitions that are already compact are skipped. A row's position in its partition is derived
    from its index in its file, so many tasks can compact a large partition in parallel.
    Each writer task reads its input files directly. Only partitions with an oversized file are
    shuffled, since every task would otherwise scan that entire file for its own row range.
    Return the number of partitions rewritten.
    """
    table.recover()
    if not table.folders():
        return 0
    df = table.read().select(
        "*", F.col("_metadata.file_path").alias("_file"), "_metadata.row_index"
    )
    offsets, metrics = materialize_measured(
        _files_to_repack(df, table.partition_by, rows_per_file),
        partitions=F.collect_set(F.struct(table.partition_by, "_split")),
        largest_file=F.max("_rows"),
    )
    partitions = [value for value, _ in metrics["partitions"]]
    if not partitions:
        return 0

    with_offsets = skew_join(
        df.filter(
            table.is_in([value for value, split in metrics["partitions"] if split])
        ),
        offsets.select("_file", "_rows_before"),
        ["_file"],
        largest_group=metrics["largest_file"],
    )
    file_index = F.floor((F.col("_rows_before") + F.col("row_index")) / rows_per_file)
    shuffled = with_offsets.repartition(table.partition_by, file_index).select(
        *df.columns
    )

    file_plan = _plan_merged_files(
        offsets.filter("NOT _split"), table.partition_by, rows_per_file
    )
    merged = [
        df.filter(_file_group_filter(table, group)).coalesce(1)
        for group in _group_files_by_task(file_plan)
    ]
    compacted = _balanced_union([shuffled, *merged]).select(*table.schema.names)
    with _disable_union_partitioning(table.spark):
        table.rewrite(
            [f"compaction-{uuid.uuid4().hex}"], compacted, partitions, rows_per_file
        )
    return len(partitions)


def _files_to_repack(df: DataFrame, partition_by: str, rows_per_file: int) -> DataFrame:
    row_counts = df.groupBy(partition_by, "_file").agg(F.count("*").alias("_rows"))
    window = Window.partitionBy(partition_by)
    too_many_files = F.count("*").over(window) > F.ceil(
        F.sum("_rows").over(window) / rows_per_file
    )
    has_oversized_file = F.max("_rows").over(window) > rows_per_file
    return row_counts.withColumns(
        {
            "_rows_before": F.sum("_rows").over(window.orderBy("_file"))
            - F.col("_rows"),
            "_repack": too_many_files | has_oversized_file,
            "_split": has_oversized_file,
        }
    ).filter("_repack")


def _plan_merged_files(
    offsets: DataFrame, partition_by: str, rows_per_file: int
) -> DataFrame:
    """Return each output file's ``partition``, ``rows`` and ``old_files`` counts, and input range.

    ``start`` (inclusive) and ``end`` (exclusive) are structs of input file and row index.
    """
    offset = F.col("_rows_before")
    size = F.col("_rows")
    first = F.floor(offset / rows_per_file)
    last = F.floor((offset + size - 1) / rows_per_file)
    slices = offsets.withColumn("_number", F.explode(F.sequence(first, last)))
    output_start = F.col("_number") * rows_per_file - offset
    start = F.greatest(output_start, F.lit(0))
    end = F.least(output_start + rows_per_file, size)
    return slices.groupBy(F.col(partition_by).alias("partition"), "_number").agg(
        F.sum(end - start).alias("rows"),
        F.count("*").alias("old_files"),
        F.min(F.struct("_file", start)).alias("start"),
        F.max(F.struct("_file", end)).alias("end"),
    )


def _group_files_by_task(file_plan: DataFrame) -> list[list[Row]]:
    """Assign one or more consecutive output files to each task, balancing rows and input files."""
    spark = file_plan.sparkSession
    files = sorted(file_plan.collect(), key=lambda file: file.start)
    total_rows = sum(f.rows for f in files)
    total_input_files = sum(f.old_files for f in files)
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(
            2 * spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_TASK
        ),
    )
    groups, remaining_capacity = [], 0
    for file in files:
        weight = max(file.rows / total_rows, file.old_files / total_input_files)
        if weight > remaining_capacity:
            groups.append([])
            remaining_capacity = 1 / num_tasks
        groups[-1].append(file)
        remaining_capacity -= weight
    return groups


def _file_group_filter(table: StoredTable, file_group: list[Row]) -> Column:
    """Build a predicate that selects a file group's rows and prunes the scan to its input files."""
    first_file, start = min(file.start for file in file_group)
    last_file, end = max(file.end for file in file_group)
    input_file = F.col("_file")
    row_index = F.col("row_index")
    return (
        table.is_in({file.partition for file in file_group})
        & input_file.between(first_file, last_file)
        & ((input_file != first_file) | (row_index >= start))
        & ((input_file != last_file) | (row_index < end))
    )


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since chaining reanalyses all prior inputs each time."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


@contextmanager
def _disable_union_partitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily stop Spark from combining a union's single-partition inputs into one task."""
    conf_key = "spark.sql.unionOutputPartitioning"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, False)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
