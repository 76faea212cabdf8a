"""Run the trip jobs and reports on a directory of raw tables. Jobs write to scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.filters import all_filled
from lakeferry.operators.profile import describe_columns, stage_counts
from lakeferry.plans.scratch import scratch_dir
from lakeferry.sources.csv_files import sink_csv
from lakeferry.sources.documents import document_name, sink_documents
from lakeferry.sources.parquet import scan_parquet
from lakeferry.sources.tables import read_table
from lakeferry.trips import cleaning, loads, models, reports

# Multiline CSV files are not splittable, so each file is read by a single task.
_TRIPS_PER_FILE = 50_000


def taxi_trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and clean trips from CSV files, and publish them as Parquet and as CSV."""
    work_dir = scratch_dir(spark, "trip-cleaning")
    sink_csv(
        _read_trips(spark, data_dir), f"{work_dir}/input", rows_per_file=_TRIPS_PER_FILE
    )
    cleaning.publish_clean_trips(
        spark,
        f"{work_dir}/input",
        f"{work_dir}/parquet",
        f"{work_dir}/csv",
        multiline=True,
    )
    return scan_parquet(spark, f"{work_dir}/parquet")


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with schema drift into a string-typed table, quarantining malformed lines."""
    work_dir = scratch_dir(spark, "trip-ingest")
    sink_documents(read_table(spark, data_dir, "trip_csv_files"), f"{work_dir}/input")
    trips = loads.ingest_trip_files(
        spark, f"{work_dir}/input", f"{work_dir}/trips", f"{work_dir}/quarantine"
    )
    return trips.withColumn("file_name", document_name("file_name"))


def trip_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw trips to a typed dataset, quarantining rows that fail to cast."""
    work_dir = scratch_dir(spark, "typed-trips")
    trips = _read_trips(spark, data_dir)
    return loads.publish_typed_trips(
        trips, f"{work_dir}/trips", f"{work_dir}/quarantine"
    )


def trip_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining after each cleaning stage."""
    return stage_counts(_read_trips(spark, data_dir), cleaning.build_cleaning_filters())


def trip_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile passenger count and distance, as numbers and as strings, for trips with a vendor."""
    trips_with_vendor = _read_trips(spark, data_dir).filter(all_filled("vendorid"))
    return describe_columns(trips_with_vendor, cleaning.MEASURES)


def trip_zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by pickup zone, weekday and hour."""
    return reports.compute_zone_hour_demand(_read_trips(spark, data_dir))


def trip_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and exact median and 90th percentile durations per route."""
    return reports.build_route_matrix(_read_trips(spark, data_dir))


def trip_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers per route using the interquartile range."""
    return reports.find_fare_outliers(_read_trips(spark, data_dir))


def trip_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and day."""
    return reports.compute_peak_concurrency(_read_trips(spark, data_dir))


def trip_zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the trip flow graph."""
    return reports.compute_zone_pagerank(_read_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of distances and amounts per vendor."""
    return reports.estimate_vendor_percentiles(_read_trips(spark, data_dir))


def trip_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on trips before July 2020 and score later trips."""
    return models.predict_fares(_read_trips(spark, data_dir), datetime(2020, 7, 1))


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the last week of July 2020, using history since May."""
    trips = _read_trips(spark, data_dir)
    return models.forecast_demand(trips, datetime(2020, 5, 1), datetime(2020, 7, 25))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")
