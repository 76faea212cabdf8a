"""Data quality filters for trips and the job that publishes the cleaned data."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.dates import parse_timestamp_ntz
from lakeferry.functions.numbers import to_number
from lakeferry.operators.columns import with_columns_once
from lakeferry.operators.filters import all_filled, all_positive
from lakeferry.operators.profile import funnel, text_statistics
from lakeferry.sources import files
from lakeferry.sources.csv_files import scan_csv, sink_csv
from lakeferry.sources.parquet import scan_parquet, sink_parquet

log = logging.getLogger(__name__)

MEASURES = ("passenger_count", "trip_distance")

# Maps the raw location column names to their output names.
LOCATION_COLUMN_RENAMES = {
    "pulocationid": "pickuplocationid",
    "dolocationid": "droplocationid",
}


@dataclass(frozen=True)
class CleaningReport:
    """Row counts after each cleaning stage and summary statistics for trips with a vendor."""

    stages: list[Row]
    statistics: list[Row]


def build_cleaning_filters(whole_units: bool = False) -> dict[str, Column]:
    """Return the filter predicate for each cleaning stage, in reporting order.

    With ``whole_units``, trips shorter than one unit of distance are dropped too.
    """
    return {
        "raw": F.lit(True),
        "with_vendor": all_filled("vendorid"),
        "positive": all_positive(*MEASURES, whole_units=whole_units),
        "with_locations": all_filled(*LOCATION_COLUMN_RENAMES),
    }


def clean_trips(trips: DataFrame, whole_units: bool = False) -> DataFrame:
    """Apply all cleaning filters and rename the location columns. Values remain strings."""
    is_valid = reduce(and_, build_cleaning_filters(whole_units).values())
    return trips.filter(is_valid).withColumnsRenamed(LOCATION_COLUMN_RENAMES)


def prepare_trip_measures(trips: DataFrame) -> DataFrame:
    """Return `clean_trips` rows with valid, parsed ``pickup``, ``passengers`` and ``distance``."""
    parsed_columns = {
        "pickup": parse_timestamp_ntz("pickup_datetime"),
        "passengers": to_number("passenger_count"),
        "distance": to_number("trip_distance"),
    }
    filtered_df = trips.filter(all_filled("vendorid", *LOCATION_COLUMN_RENAMES))
    parsed_df = with_columns_once(
        filtered_df.withColumnsRenamed(LOCATION_COLUMN_RENAMES), parsed_columns
    )
    return parsed_df.filter("pickup IS NOT NULL AND passengers > 0 AND distance > 0")


def publish_clean_trips(
    spark: SparkSession,
    input_dir: str,
    parquet_dir: str,
    csv_dir: str,
    multiline: bool = False,
    whole_units: bool = False,
) -> CleaningReport:
    """Clean trips from CSV files with headers and overwrite the Parquet and CSV outputs.

    The input is parsed once: report metrics are observed during the Parquet write, and the CSV
    is exported from that output. Output paths inside the input directory are rejected because
    a rerun would read them as input.
    """
    files.require_disjoint_paths(spark, input_dir, parquet_dir, csv_dir)
    measures_with_vendor = {
        name: F.when(all_filled("vendorid"), F.col(name)) for name in MEASURES
    }
    observation = Observation()
    trips = scan_csv(spark, input_dir, multiline=multiline).observe(
        observation,
        funnel(build_cleaning_filters(whole_units)).alias("stages"),
        text_statistics(measures_with_vendor).alias("statistics"),
    )
    clean_df = clean_trips(trips, whole_units)
    sink_parquet(clean_df, parquet_dir)
    sink_csv(scan_parquet(spark, parquet_dir, clean_df.schema), csv_dir)
    report = CleaningReport(**observation.get)
    for row in (*report.stages, *report.statistics):
        log.info("%s", row.asDict())
    return report
