"""Jobs that load raw trip files into tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key, parse_timestamp_ntz
from lakeferry.functions.numbers import exact_int, to_number
from lakeferry.functions.text import empty_to_null, is_filled, concat_matching_names
from lakeferry.operators.columns import with_columns_once
from lakeferry.operators.conform import OFFENDING_COLUMNS
from lakeferry.plans.scratch import cached
from lakeferry.schemas import MONEY, TRIP_COLUMNS
from lakeferry.sources import files
from lakeferry.sources.drifting_csv import scan_drifting_csv
from lakeferry.sources.parquet import partitioned_writer, scan_parquet, sink_parquet

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
INTEGER_COLUMNS = ("passenger_count", "pulocationid", "dolocationid")
DECIMAL_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def ingest_trip_files(
    spark: SparkSession, input_dir: str, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Overwrite a string-typed table with trips from CSV files with schema drift, and return it.

    Malformed lines are quarantined with their source file name and rejection reason.
    """
    files.require_disjoint_paths(spark, input_dir, output_dir, quarantine_dir)
    is_malformed = F.col("problem").isNotNull()
    lines = scan_drifting_csv(spark, input_dir, TRIP_COLUMNS)
    with cached(lines.withColumn("line", F.when(is_malformed, F.col("line")))) as lines:
        sink_parquet(lines.filter(is_malformed).drop(*TRIP_COLUMNS), quarantine_dir)
        trips = lines.filter(~is_malformed).select("file_name", *TRIP_COLUMNS)
        sink_parquet(trips, output_dir)
    return scan_parquet(spark, output_dir, trips.schema)


def cast_and_split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the typed trips and, separately, rows that failed a cast with their original values.

    Empty strings become null. Values are not checked for plausibility.
    """
    cast_exprs = {
        **{name: parse_timestamp_ntz(name) for name in TIME_COLUMNS},
        **{name: exact_int(name) for name in INTEGER_COLUMNS},
        **{name: to_number(name, MONEY) for name in DECIMAL_COLUMNS},
    }
    typed_struct = F.struct(*(expr.alias(name) for name, expr in cast_exprs.items()))
    output_columns = {
        name: F.col("typed")[name] if name in cast_exprs else empty_to_null(name)
        for name in TRIP_COLUMNS
    }
    cast_failures = {
        name: is_filled(name) & expr.isNull() for name, expr in output_columns.items()
    }
    parsed_df = with_columns_once(trips, {"typed": typed_struct})
    flagged_df = parsed_df.withColumn(
        OFFENDING_COLUMNS, concat_matching_names(cast_failures)
    )
    valid_df = flagged_df.filter(F.col(OFFENDING_COLUMNS) == "")
    return (
        valid_df.select(*(expr.alias(name) for name, expr in output_columns.items())),
        flagged_df.filter(F.col(OFFENDING_COLUMNS) != "").drop("typed"),
    )


def publish_typed_trips(
    trips: DataFrame, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Overwrite the typed dataset, partitioned by ``pickup_month``, and its quarantine output."""
    valid_df, rejected_df = cast_and_split_trips(trips)
    valid_df = valid_df.withColumn("pickup_month", to_month_key("pickup_datetime"))
    sink_parquet(rejected_df, quarantine_dir)
    # Trips are roughly time-ordered, so each task writes few partitions and no shuffle is needed.
    partitioned_writer(valid_df, "pickup_month").parquet(output_dir)
    return scan_parquet(trips.sparkSession, output_dir, valid_df.schema)
