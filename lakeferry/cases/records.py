"""Extract and curate case records from API responses and dumps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import parse_date_key
from lakeferry.functions.numbers import fill_default, lenient_int
from lakeferry.functions.text import is_filled
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.records import parse_records
from lakeferry.schemas import CASE_FIELDS, text_schema

RECORDS_FIELD = "raw_data"
SOURCE_FIELD = "contractedfromwhichpatientsuspected"

# Sort keys that put records in reporting order, for dumps and for API responses.
DUMP_ORDER = ("dumped_at", "file_name", "record_no")
RESPONSE_ORDER = ("fetched_at", "response_id", "record_no")


@dataclass(frozen=True)
class CurationRules:
    """Defaults for missing values, and the announcement date format."""

    unknown_age: int = -1
    unknown_district: str = "unassigned"
    unknown_gender: str = "M"
    date_pattern: str = "MM/dd/yyyy"


def extract_case_records(
    documents: DataFrame, fields: Sequence[str] = CASE_FIELDS
) -> DataFrame:
    """Parse each valid ``body`` into one row per record, with ``fields`` as string columns."""
    return parse_records(documents, "body", RECORDS_FIELD, text_schema(fields))


def get_latest_entries(
    documents: DataFrame, fields: Sequence[str], order_by: Sequence[str] = DUMP_ORDER
) -> DataFrame:
    """Return the latest record for each entry, excluding records without an ``entryid``."""
    records = extract_case_records(
        documents.select(*order_by[:-1], "body"), ["entryid", *fields]
    )
    return latest_per_key(records.filter(is_filled("entryid")), ["entryid"], order_by)


def curate(
    records: DataFrame,
    passthrough_cols: Sequence[str] = (),
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Cast the age and case count, fill defaults and derive ``timekey`` from the announcement date.

    Defaults replace nulls and unparseable ages. Empty strings in text columns are preserved.
    """
    return records.select(
        *passthrough_cols,
        fill_default(lenient_int("agebracket"), rules.unknown_age).alias("agebracket"),
        F.col(SOURCE_FIELD).alias("patientsuspected"),
        "currentstatus",
        parse_date_key("dateannounced", rules.date_pattern).alias("timekey"),
        "detectedcity",
        fill_default("detecteddistrict", rules.unknown_district).alias(
            "detecteddistrict"
        ),
        "detectedstate",
        fill_default("gender", rules.unknown_gender).alias("gender"),
        "nationality",
        "notes",
        lenient_int("numcases").alias("numcases"),
        "patientnumber",
        "source1",
        "source2",
        "source3",
        "statecode",
        "statepatientnumber",
        "statuschangedate",
        "typeoftransmission",
    )
