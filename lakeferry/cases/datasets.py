"""Case datasets in the data lake, and the jobs that build them from dumps."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.cases.records import (
    DUMP_ORDER,
    CurationRules,
    extract_case_records,
    curate,
)
from lakeferry.functions.dates import parse_date_key, to_month_key
from lakeferry.functions.text import is_filled
from lakeferry.operators.latest import latest_per_key
from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.scratch import cached, materialize
from lakeferry.schemas import CASE_FIELDS, text_schema
from lakeferry.sources import files, parquet
from lakeferry.sources.documents import scan_documents
from lakeferry.sources.stored_table import StoredTable

CURATED_SCHEMA = """
    agebracket int, patientsuspected string, currentstatus string, timekey string,
    detectedcity string, detecteddistrict string, detectedstate string, gender string,
    nationality string, notes string, numcases int, patientnumber string, source1 string,
    source2 string, source3 string, statecode string, statepatientnumber string,
    statuschangedate string, typeoftransmission string
"""

RECORD_KEY = ("file_name", "record_no")

_RECORD_WITH_LINEAGE_SCHEMA = f"""
    {text_schema(CASE_FIELDS)}, file_name string, dumped_at timestamp_ntz, record_no int
"""


def scan_dumps(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Read a directory of JSON dumps, using each file's modification time as ``dumped_at``."""
    return scan_documents(spark, dumps_dir).withColumnRenamed(
        "modified_at", "dumped_at"
    )


def curate_dump_folder(
    spark: SparkSession,
    dumps_dir: str,
    curated_dir: str,
    max_files: int | None = 5,
    rules: CurationRules = CurationRules(),
) -> None:
    """Overwrite the curated dataset, partitioned by day, from a directory of JSON dumps.

    Truncated files and files without records are skipped. With ``max_files=None``, the number
    of files and tasks per partition scales with its size.
    """
    files.require_disjoint_paths(spark, dumps_dir, curated_dir)
    curated = curate(extract_case_records(scan_dumps(spark, dumps_dir)), rules=rules)
    parquet.sink_parquet_partitioned(curated, curated_dir, "timekey", max_files)


def read_curated(spark: SparkSession, curated_dir: str) -> DataFrame:
    """Read the curated dataset. ``timekey`` is a string, or null for undated records."""
    return parquet.scan_if_present(spark, curated_dir, CURATED_SCHEMA)


class DailyRecords:
    """Append-only table of raw case records, partitioned by announcement date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, f"{_RECORD_WITH_LINEAGE_SCHEMA}, timekey string", "timekey"
        )
        self._taken_path = f"{path}/_journal/taken"
        self._refreshes = CompletionLedger(spark, f"{path}/_journal/refreshes")

    def refresh(self, dumps: DataFrame) -> DataFrame:
        """Append the records from unprocessed dumps, and return those dumps' file names.

        Existing files are never rewritten. A dump is marked as processed only after its records
        are written. If the job fails in between, the next refresh skips the existing records, so
        no duplicates are added.
        """
        processed_files = parquet.scan_if_present(
            self.table.spark, self._taken_path, "file_name string"
        )
        new_files = materialize(
            dumps.select("file_name").join(processed_files, "file_name", "left_anti")
        )
        records = extract_records_with_timekey(
            dumps.join(new_files, "file_name", "left_semi")
        )
        batch_id = f"refresh-{len(self._refreshes.names())}"
        self.table.append_batch(batch_id, records, RECORD_KEY)
        new_files.write.parquet(self._taken_path, mode="append")
        self._refreshes.record(batch_id)
        return new_files


class CurrentEntries:
    """Table of the latest record for each case entry, partitioned by that record's dump month."""

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str) -> None:
        schema = f"{_RECORD_WITH_LINEAGE_SCHEMA}, dump_month string"
        self._table = StoredTable(spark, path, schema, "dump_month")
        self._quarantine = StoredTable(spark, quarantine_path, schema, "dump_month")

    def read(self) -> DataFrame:
        """Return the current entries with the file name and timestamp of their source dump."""
        return self._table.read().drop("record_no", "dump_month")

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for a missing ``entryid``."""
        return self._quarantine.read().drop("dump_month")

    def merge(self, batch_id: str, dumps: DataFrame) -> None:
        """Upsert a batch of dumps, unless already merged. Batches can arrive in any order."""
        if batch_id in self._table.merged_batches():
            return
        with cached(
            extract_case_records(dumps).withColumn(
                "dump_month", to_month_key("dumped_at")
            )
        ) as records:
            self._quarantine.append_new(
                records.filter(~is_filled("entryid")), RECORD_KEY
            )
            entries = records.filter(is_filled("entryid"))
            self._table.merge(
                [batch_id], entries, _get_latest_records, moving_keys=["entryid"]
            )


def extract_records_with_timekey(dumps: DataFrame) -> DataFrame:
    """Extract raw records from dumps and add the announcement date as ``timekey``."""
    return extract_case_records(dumps).withColumn(
        "timekey", parse_date_key("dateannounced")
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["entryid"], DUMP_ORDER)
