"""Readers and writers for unpartitioned, partitioned and monthly Parquet datasets.

Monthly datasets are addressed by a path template such as ``/lake/sales_{month}.parquet``.
"""

import math
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.plans.months import is_month, require_month
from lakeferry.schemas import as_schema
from lakeferry.sources import files

_MONTH_PLACEHOLDER = "{month}"

# Spark's null placeholder and the characters it escapes in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory.

    An explicit schema also sets the type and position of partition columns, which Spark would
    otherwise infer from the directory names and place last.
    """
    if schema is None:
        return spark.read.parquet(path)
    schema = as_schema(schema)
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def scan_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a dataset, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return scan_parquet(spark, path, schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    )
    return spark.range(0).select(*null_columns).limit(0)


def sink_parquet(df: DataFrame, path: str, file_count: int | None = None) -> None:
    """Overwrite a dataset with ``file_count`` files, or one file per task by default."""
    output_df = df.repartition(file_count) if file_count else df
    output_df.write.parquet(path, mode="overwrite", compression="snappy")


def sink_parquet_partitioned(
    df: DataFrame, path: str, partition_by: str, max_files: int | None = None
) -> None:
    """Overwrite a whole dataset with one partition per ``partition_by`` value, including null.

    Small partitions get one file and large ones are split across tasks. With ``max_files``, each
    partition is salted into that many slices, or fewer if the input is too small to fill them.
    """
    if not max_files:
        partitioned_writer(df.hint("rebalance", partition_by), partition_by).parquet(
            path
        )
        return
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt with the partition ID because, unlike a random number, it is stable across task retries.
    salted_df = df.withColumn(
        "_slice", F.spark_partition_id() % min(max_files, _estimate_input_splits(df))
    )
    partitioned_writer(
        salted_df.repartition(shuffle_partitions, partition_by, "_slice").drop(
            "_slice"
        ),
        partition_by,
    ).parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: str,
    values: Collection[object],
    rows_per_file: int = 0,
) -> None:
    """Overwrite the partitions listed in ``values``, and any others in ``df``, with ``df``.

    Other partitions are untouched. A listed partition that receives no rows is emptied, whereas a
    plain dynamic overwrite would keep its old rows.
    """
    observation = Observation()
    # Wrap the value in a struct so that collect_set keeps nulls.
    observed_df = df.observe(
        observation, F.collect_set(F.struct(partition_by)).alias("values")
    )
    writer = partitioned_writer(observed_df, partition_by)
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    ).parquet(path)
    for value in set(values) - {value for (value,) in observation.get["values"]}:
        sink_parquet(
            df.drop(partition_by).limit(0),
            f"{path}/{partition_folder(partition_by, value)}",
        )


def partition_folder(partition_by: str, value: object) -> str:
    """Return the directory name that Spark uses for a partition value."""
    if value is None or value == "":
        return f"{partition_by}={_NULL_PARTITION}"
    return f"{partition_by}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"


def partitioned_writer(df: DataFrame, partition_by: str) -> DataFrameWriter:
    """Return a writer in static partition overwrite mode, regardless of session defaults."""
    writer = df.write.mode("overwrite").partitionBy(partition_by)
    return writer.options(partitionOverwriteMode="static", compression="snappy")


def period_template(root: str, partition_by: str) -> str:
    """Return the monthly path template for a dataset partitioned by a month column."""
    return f"{root}/{partition_by}={_MONTH_PLACEHOLDER}"


def period_path(template: str, month: str) -> str:
    """Return the path of one month's dataset."""
    if _MONTH_PLACEHOLDER not in template:
        raise ValueError(f"path template {template!r} has no {_MONTH_PLACEHOLDER}")
    return template.replace(_MONTH_PLACEHOLDER, require_month(month))


def list_stored_periods(spark: SparkSession, template: str) -> list[str]:
    """Return the sorted months that have a dataset, ignoring names that are not valid months."""
    parts = files.qualified(spark, template).split(_MONTH_PLACEHOLDER)
    pattern = re.compile("(.{6})".join(map(re.escape, parts)))
    matches = map(pattern.fullmatch, files.glob_paths(spark, "??????".join(parts)))
    return sorted({match[1] for match in matches if match and is_month(match[1])})


def scan_parquet_period(
    spark: SparkSession,
    template: str,
    month: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read one month's dataset without listing the files of other months."""
    return scan_parquet(spark, period_path(template, month), schema)


def sink_parquet_period(
    df: DataFrame, template: str, month: str, file_count: int | None = 1
) -> None:
    """Overwrite one month's dataset, leaving other months untouched."""
    sink_parquet(df, period_path(template, month), file_count)


def _estimate_input_splits(df: DataFrame) -> int:
    """Estimate the number of input splits from plan statistics, without reading any data."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(math.ceil(total_bytes / split_bytes), 1)
