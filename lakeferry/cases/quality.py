"""Data quality checks for cases: schema drift, defaults, date formats and feed reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.cases.records import (
    RECORDS_FIELD,
    RESPONSE_ORDER,
    extract_case_records,
    get_latest_entries,
)
from lakeferry.functions.dates import parse_slash_date
from lakeferry.functions.numbers import lenient_int
from lakeferry.operators.joins import skew_join
from lakeferry.operators.records import explode_record_fields
from lakeferry.plans.scratch import materialize_measured
from lakeferry.sources.http import FIRST_ERROR_STATUS


def profile_fields(dumps: DataFrame) -> DataFrame:
    """Return the record count, file count and first-seen time per observed field and JSON type."""
    per_file = (
        explode_record_fields(dumps, "body", RECORDS_FIELD)
        .groupBy("field_name", "json_type", "file_name", "dumped_at")
        .count()
    )
    return per_file.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("file_count"),
        F.min("dumped_at").alias("first_dumped_at"),
    )


def audit_defaults(dumps: DataFrame) -> DataFrame:
    """Count the values per state that curation would replace with a default or leave null."""
    fields = [
        "statecode",
        "gender",
        "detecteddistrict",
        "agebracket",
        "numcases",
        "dateannounced",
    ]
    audited_columns = {
        "gender_defaulted": F.col("gender"),
        "district_defaulted": F.col("detecteddistrict"),
        "age_defaulted": lenient_int("agebracket"),
        "count_lost": lenient_int("numcases"),
        "date_lost": parse_slash_date("dateannounced"),
    }
    null_counts = (
        F.count_if(column.isNull()).alias(name)
        for name, column in audited_columns.items()
    )
    by_state = extract_case_records(dumps, fields).groupBy("statecode")
    return by_state.agg(F.count("*").alias("record_count"), *null_counts)


def repair_dates(dumps: DataFrame) -> DataFrame:
    """Return the record count, inferred format and parsed date per state and raw date string."""
    fields = ["statecode", "dateannounced"]
    by_state_and_date = extract_case_records(dumps, fields).groupBy(*fields)
    return with_announced_on(by_state_and_date.agg(F.count("*").alias("record_count")))


def with_announced_on(counts: DataFrame) -> DataFrame:
    """Add ``day_first`` and ``announced_on`` to ``record_count`` rows by state and date string.

    Each state's date format is inferred by majority vote over its unambiguous dates, such as
    ``25/03/2020``. Its dates are parsed with that format first, falling back to the other one.
    """
    parsed, metrics = materialize_measured(
        counts.withColumns(
            {
                "state": F.struct("statecode"),
                "as_month_first": parse_slash_date("dateannounced", loose=True),
                "as_day_first": parse_slash_date(
                    "dateannounced", day_first=True, loose=True
                ),
            }
        ),
        rows=F.count("*"),
    )
    month_first = F.col("as_month_first")
    day_first = F.col("as_day_first")
    vote = day_first.isNotNull().cast("int") - month_first.isNotNull().cast("int")
    state_formats = parsed.groupBy("state").agg(
        (F.sum(vote * F.col("record_count")) > 0).alias("day_first")
    )
    announced_on = F.coalesce(
        F.when(F.col("day_first"), day_first), month_first, day_first
    )
    joined = skew_join(parsed, state_formats, ["state"], largest_group=metrics["rows"])
    return joined.select(
        *counts.columns, "day_first", announced_on.alias("announced_on")
    )


def reconcile_feeds(responses: DataFrame, dumps: DataFrame) -> DataFrame:
    """Return entries found only in the API or only in dumps, or whose latest statuses differ."""
    successful_responses = responses.filter(F.col("status_code") < FIRST_ERROR_STATUS)
    entries_by_source = {
        "api": get_latest_entries(
            successful_responses, ["currentstatus"], RESPONSE_ORDER
        ),
        "dump": get_latest_entries(dumps, ["currentstatus"]),
    }
    api_entries, dump_entries = (
        entries.select("entryid", F.struct("currentstatus").alias(source))
        for source, entries in entries_by_source.items()
    )
    finding = F.when(F.col("dump").isNull(), "api_only").when(
        F.col("api").isNull(), "dump_only"
    )
    mismatches = api_entries.join(dump_entries, "entryid", "full").filter(
        "NOT api <=> dump"
    )
    return mismatches.select(
        "entryid",
        finding.otherwise("status_differs").alias("finding"),
        F.col("api.currentstatus").alias("api_status"),
        F.col("dump.currentstatus").alias("dump_status"),
    )
