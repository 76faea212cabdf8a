"""Read CSV directories with schema drift, where headers can differ between files.

Spark's CSV reader applies one header to a whole directory and pads or truncates rows with the
wrong field count. This reader scans files line by line, so large files remain splittable, and
joins each line to the header of its own file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import ascii_lower, empty_to_null
from lakeferry.operators.joins import skew_join
from lakeferry.plans.scratch import materialize_measured
from lakeferry.sources.csv_files import FIELD_PATTERN, unquote
from lakeferry.sources.documents import source_file_name


def scan_drifting_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``file_name``, ``line``, ``problem`` and the requested columns for each data line.

    Columns are matched by header name, ignoring case and order. Duplicate names resolve to the
    first occurrence, and missing columns are null. ``problem`` is null for a valid line, otherwise
    ``broken_quote`` or ``field_count``. Empty lines are skipped; multiline fields are unsupported.
    """
    lines = _read_lines(spark, path)
    headers, metrics = materialize_measured(
        _parse_headers(lines, columns), longest=F.max("line_count")
    )
    df = skew_join(lines, headers, ["file_name"], largest_group=metrics["longest"] or 0)
    df = df.filter(F.col("place") != F.col("header_place")).withColumn(
        "fields", _split_fields(F.col("line"))
    )
    parse_error = F.when(F.col("fields").isNull(), "broken_quote").when(
        F.size("fields") != F.col("width"), "field_count"
    )
    values = (
        empty_to_null(F.get("fields", F.col("indexes")[i])).alias(name)
        for i, name in enumerate(columns)
    )
    return df.select("file_name", "line", parse_error.alias("problem"), *values)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # The IDs depend only on the file splits, so they are deterministic across scans.
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("id")
    )
    lines = spark.read.text(path, lineSep="\n").select(
        source_file_name().alias("file_name"),
        position.alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines.filter(F.col("line") != "")


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    first_lines = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.min("place").alias("header_place"),
        F.min_by("line", "place").alias("header"),
    )
    headers = first_lines.withColumn("names", _split_fields(ascii_lower("header")))
    indexes = (
        (F.array_position("names", name.lower()) - 1).cast("int") for name in columns
    )
    return headers.select(
        "file_name",
        "line_count",
        "header_place",
        F.coalesce(F.array_size("names"), F.lit(0)).alias("width"),
        F.array(*indexes).alias("indexes"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(FIELD_PATTERN), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"^(?:{FIELD_PATTERN})++\z"), F.transform(fields, unquote)
    )
