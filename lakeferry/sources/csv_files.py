"""Read and write CSV directories of string columns with lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import empty_to_null
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize, temporary_scratch
from lakeferry.schemas import text_schema

# Matches a field and its trailing comma: either quoted with doubled inner quotes, or unquoted.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a field as null when it equals the null marker, an empty string by default.
# With a marker of Unicode noncharacters, an unquoted empty field is null and a quoted one is empty.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"

_LINES_PER_BLOCK = 1 << 14


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multiline: bool = False,
    keep_empty: bool = False,
    paired_quotes: bool = False,
) -> DataFrame:
    """Read CSV files as string columns. Files are headerless if ``columns`` is given.

    Mismatched headers raise an error instead of misaligning columns. ``multiline`` allows line
    breaks inside values in files with LF line endings, but makes the files non-splittable.
    ``keep_empty`` reads a quoted empty field as an empty string instead of null.

    Set ``paired_quotes`` only if no unquoted field contains a quote, as in all `sink_csv` output.
    Headerless files are then splittable even with ``multiline``.
    """
    if paired_quotes and multiline and columns is not None:
        return _fields(_read_multiline_records(spark, path), columns, keep_empty)
    reader = spark.read.options(**_DIALECT)
    if columns is None:
        reader = reader.options(header=True, enforceSchema=False)
    else:
        reader = reader.schema(text_schema(columns))
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    if keep_empty:
        reader = reader.options(nullValue=_UNUSED_NULL_MARKER)
    return reader.csv(path)


def sink_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    file_count: int | None = None,
    date_format: str | None = None,
    rows_per_file: int = 0,
) -> None:
    """Overwrite a CSV directory with ``file_count`` files, or one file per task by default.

    ``rows_per_file`` splits the files further, so later multiline reads stay parallel.
    A single file is written by one task, so its rows are first materialized to scratch storage
    in parallel. That task then reads compressed columnar data, far smaller than shuffle output.
    """

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.csv(
            path, mode="overwrite", header=header, dateFormat=date_format, **_DIALECT
        )

    if file_count == 1:
        with temporary_scratch(df.sparkSession):
            write(materialize(df).coalesce(1))
    else:
        write(df.repartition(file_count) if file_count else df)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in parallel and reassemble them into one ``value`` per CSV record.

    A line with an odd number of quotes starts a multiline record, and the next such line ends it.
    """
    # Materialize to keep line positions stable, since another scan might use different splits.
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            (F.regexp_count("value", F.lit('"')) % 2).cast("long").alias("edge"),
            "value",
        )
    )
    block = F.struct("split", F.floor(F.col("id") / _LINES_PER_BLOCK).alias("part"))
    lines = with_running_aggregates(
        lines, ["file"], ["split", "id"], {"edges": (F.sum, "edge")}, block
    )
    prior_boundaries = F.coalesce("edges", F.lit(0))
    is_single_line = prior_boundaries % 2 + F.col("edge") == 0
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "id", "value")))
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file", F.floor(prior_boundaries / 2))
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
    )
    single_line_records = lines.filter(is_single_line & (F.col("value") != ""))
    return single_line_records.select("value").union(multiline_records.select("value"))


def _fields(records: DataFrame, columns: Sequence[str], keep_empty: bool) -> DataFrame:
    def parse_field(field: Column) -> Column:
        return (
            F.when(field != "", unquote(field))
            if keep_empty
            else empty_to_null(unquote(field))
        )

    record = F.col("value")
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1
    )
    fields = F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))
    parsed = records.select(F.transform(fields, parse_field).alias("texts"))
    return parsed.select(
        *(F.get("texts", i).alias(name) for i, name in enumerate(columns))
    )
