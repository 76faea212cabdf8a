"""Streaming jobs that process incoming case dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakeferry.cases.datasets import CURATED_SCHEMA, RECORD_KEY
from lakeferry.cases.records import (
    DUMP_ORDER,
    RECORDS_FIELD,
    extract_case_records,
    curate,
)
from lakeferry.functions.dates import to_month_key
from lakeferry.functions.envelopes import is_valid_json, parse_record_array
from lakeferry.functions.numbers import fill_default
from lakeferry.functions.text import ascii_lower
from lakeferry.operators.columns import with_columns_once
from lakeferry.operators.filters import all_filled
from lakeferry.operators.records import explode_records
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import cached
from lakeferry.schemas import CASE_DUMP, CASE_FIELDS, text_schema
from lakeferry.sources import parquet
from lakeferry.sources.documents import stream_documents
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.runner import StreamJob


class DumpStream(StreamJob):
    """Base job that reads dumps as Parquet rows or, with ``json_files``, one JSON file per dump.

    For JSON files, the modification time is used as the dump timestamp.
    """

    input_schema = CASE_DUMP

    def __init__(self, table: StoredTable, json_files: bool) -> None:
        super().__init__(table)
        self._json_files = json_files

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        if self._json_files:
            return stream_documents(reader, input_dir).withColumnRenamed(
                "modified_at", "dumped_at"
            )
        return super().stream(reader, input_dir)


class CaseCurationStream(DumpStream):
    """Appends curated records to daily partitions and tracks dumps that are not valid JSON."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        invalid_path: str,
        json_files: bool = False,
    ) -> None:
        schema = f"file_name string, record_no int, {CURATED_SCHEMA}"
        super().__init__(StoredTable(spark, path, schema, "timekey"), json_files)
        self._invalid_path = invalid_path

    def invalid_files(self) -> DataFrame:
        """Return the dumps that were not valid JSON, with the batch each arrived in."""
        schema = "file_name string, dumped_at timestamp_ntz, batch string"
        return parquet.scan_if_present(self.spark, self._invalid_path, schema)

    def apply(self, batch: str, df: DataFrame) -> None:
        record_array = parse_record_array(
            "body", RECORDS_FIELD, f"struct<{text_schema(CASE_FIELDS)}>"
        )
        is_invalid = F.col("records").isNull() & ~is_valid_json("body")
        parsed_df = with_columns_once(df, {"records": record_array}).withColumn(
            "is_invalid", is_invalid
        )
        with cached(parsed_df.drop("body")) as dumps:
            invalid_df = dumps.filter("is_invalid").select("file_name", "dumped_at")
            parquet.sink_parquet(invalid_df, f"{self._invalid_path}/batch={batch}")
            records = explode_records(dumps, F.col("records"), ["file_name"])
            self.table.append_batch(batch, curate(records, RECORD_KEY), RECORD_KEY)


class StatusChangeStream(DumpStream):
    """Maintains each entry's status change history in event-time order.

    A late dump can alter whether later reports count as changes, so all reports are stored,
    partitioned by the month of their entry's first report. A batch renumbers only its own entries
    and rewrites only the partitions that contain them.
    """

    def __init__(
        self, spark: SparkSession, path: str, json_files: bool = False
    ) -> None:
        schema = """
            entryid string, change_no int, old_status string, new_status string,
            dumped_at timestamp_ntz, file_name string, record_no int, first_month string
        """
        super().__init__(StoredTable(spark, path, schema, "first_month"), json_files)

    def read(self) -> DataFrame:
        changes = self.table.read().filter("change_no IS NOT NULL")
        return changes.drop(*RECORD_KEY, "first_month")

    def apply(self, batch: str, df: DataFrame) -> None:
        reports = extract_case_records(df, ["entryid", "currentstatus"]).select(
            "entryid",
            ascii_lower(F.trim("currentstatus")).alias("new_status"),
            *DUMP_ORDER,
            to_month_key("dumped_at").alias("first_month"),
        )
        valid_df = reports.filter(all_filled("entryid", "new_status"))
        self.table.merge(
            [batch], valid_df, number_changes, moving_keys=["entryid"], cache=True
        )


def number_changes(reports: DataFrame) -> DataFrame:
    """Add ``old_status`` to each report, and a sequential ``change_no`` if the status changed."""
    with_previous_df = with_running_aggregates(
        reports.select("entryid", "new_status", *DUMP_ORDER),
        ["entryid"],
        DUMP_ORDER,
        {
            "previous": (F.max, F.struct(*DUMP_ORDER, "new_status")),
            "first": (F.min, "dumped_at"),
        },
    ).withColumn("old_status", F.col("previous.new_status"))
    is_change = ~F.col("new_status").eqNullSafe(F.col("old_status"))
    with_counts_df = with_running_aggregates(
        with_previous_df.drop("previous"),
        ["entryid"],
        DUMP_ORDER,
        {"earlier": (F.sum, is_change.cast("long"))},
    )
    return with_counts_df.withColumns(
        {
            "change_no": F.when(is_change, fill_default("earlier", 0) + 1).cast("int"),
            "first_month": to_month_key(F.coalesce("first", "dumped_at")),
        }
    )
