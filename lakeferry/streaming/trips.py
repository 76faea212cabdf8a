"""Streaming job for incoming taxi trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key
from lakeferry.schemas import TRIP
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.runner import StreamJob
from lakeferry.trips.cleaning import prepare_trip_measures


class ZoneDemandStream(StreamJob):
    """Aggregates clean trip counts and distance per zone in 1-hour windows with a 30-minute slide.

    Each batch merges its totals into the affected month partitions. The table is the only state,
    so arbitrarily late data is accepted and the stream can restart with any number of tasks.
    """

    input_schema = TRIP

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = """
            window_start timestamp_ntz, pickuplocationid string, trip_count bigint,
            total_distance double, window_month string
        """
        super().__init__(StoredTable(spark, path, schema, "window_month"))

    def read(self) -> DataFrame:
        return self.table.read().drop("window_month")

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        window_start = F.window("pickup", "1 hour", "30 minutes")["start"]
        pickups = prepare_trip_measures(batch_df).select(
            window_start.alias("window_start"),
            "pickuplocationid",
            F.lit(1).alias("trip_count"),
            F.col("distance").alias("total_distance"),
        )
        self.table.merge(
            [batch_name], _aggregate_totals(pickups), _aggregate_totals, cache=True
        )


def _aggregate_totals(windows: DataFrame) -> DataFrame:
    totals = windows.groupBy("window_start", "pickuplocationid").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_distance").alias("total_distance"),
    )
    return totals.withColumn("window_month", to_month_key("window_start"))
