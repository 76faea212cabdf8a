"""Reports over raw string-typed trips. Skewed zone, route and vendor keys are split across tasks."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.dates import as_date, seconds_between, parse_timestamp_ntz
from lakeferry.functions.numbers import fill_default, to_number
from lakeferry.operators.filters import all_filled
from lakeferry.operators.graph import page_rank
from lakeferry.operators.joins import skew_join
from lakeferry.operators.quantiles import exact_quantiles
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize, materialize_measured
from lakeferry.schemas import MONEY
from lakeferry.trips.cleaning import LOCATION_COLUMN_RENAMES, prepare_trip_measures

RAW_ROUTE_COLUMNS = list(LOCATION_COLUMN_RENAMES)
ROUTE_COLUMNS = list(LOCATION_COLUMN_RENAMES.values())


def compute_zone_hour_demand(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips by pickup zone, weekday (Monday = 1) and hour, with share of zone total."""
    grouped = prepare_trip_measures(trips).groupBy(
        "pickuplocationid",
        (F.weekday("pickup") + 1).alias("pickup_weekday"),
        F.hour("pickup").alias("pickup_hour"),
    )
    demand = grouped.agg(
        F.count("*").alias("trip_count"),
        F.avg("passengers").alias("mean_passengers"),
        F.avg("distance").alias("mean_distance"),
    )
    zone_total = F.sum("trip_count").over(Window.partitionBy("pickuplocationid"))
    return demand.withColumn("zone_share", F.col("trip_count") / zone_total)


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip and return-trip counts, mean distance and exact p50/p90 duration per route."""
    duration = seconds_between("pickup", parse_timestamp_ntz("dropoff_datetime"))
    measures_df = prepare_trip_measures(trips).select(
        *ROUTE_COLUMNS, "distance", duration.alias("seconds")
    )
    valid_df = materialize(measures_df).filter("seconds > 0")
    probabilities = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    duration_quantiles = exact_quantiles(
        valid_df, ROUTE_COLUMNS, "seconds", probabilities
    ).drop("value_count")
    routes = valid_df.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trip_count"), F.avg("distance").alias("mean_distance")
    )
    bidirectional_count = F.sum("trip_count").over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    outbound_count = F.when(
        F.col(ROUTE_COLUMNS[0]) != F.col(ROUTE_COLUMNS[1]), F.col("trip_count")
    ).otherwise(0)
    return routes.join(duration_quantiles, ROUTE_COLUMNS).withColumn(
        "return_trips", bidirectional_count - outbound_count
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` IQRs outside their route's Q1-Q3 range."""
    fares = materialize(
        trips.filter(all_filled(*RAW_ROUTE_COLUMNS)).select(
            *RAW_ROUTE_COLUMNS,
            "pickup_datetime",
            to_number("fare_amount", MONEY).alias("fare"),
        )
    )
    quartiles = exact_quantiles(
        fares, RAW_ROUTE_COLUMNS, "fare", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    ).withColumnRenamed("value_count", "route_trips")
    routes, metrics = materialize_measured(
        quartiles.filter(F.col("route_trips") >= min_trips), trips=F.max("route_trips")
    )
    joined_df = skew_join(
        fares, routes, RAW_ROUTE_COLUMNS, largest_group=metrics["trips"] or 0
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    outliers = joined_df.filter(
        ~F.col("fare").between(F.col("q1") - margin, F.col("q3") + margin)
    )
    return outliers.select(*fares.columns, "q1", "q3", "route_trips")


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute pickup count, peak concurrency at any pickup, and peak time per vendor and day.

    Each pickup is a +1 event and each dropoff is a -1 event. These deltas are pre-aggregated per
    second, so the running total for each vendor and day covers at most 86,400 rows.
    """
    intervals = trips.filter(all_filled("vendorid")).select(
        "vendorid",
        parse_timestamp_ntz("pickup_datetime").alias("start"),
        parse_timestamp_ntz("dropoff_datetime").alias("end"),
    )
    event_times = F.when(F.col("end") > F.col("start"), F.array("start", "end"))
    is_pickup = F.col("side") == 0
    deltas = materialize(
        intervals.select("vendorid", F.posexplode(event_times).alias("side", "time"))
        .groupBy("vendorid", "time")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.sum(F.when(is_pickup, 1).otherwise(-1)).alias("change"),
        )
    )
    event_date = as_date("time")
    running_totals = with_running_aggregates(
        deltas, ["vendorid"], ["time"], {"before": (F.sum, "change")}, event_date
    )
    active_trips = fill_default("before", 0) + F.col("change")
    grouped = running_totals.filter("pickups > 0").groupBy(
        "vendorid", event_date.alias("pickup_day")
    )
    return grouped.agg(
        F.sum("pickups").alias("trip_count"),
        F.max(active_trips).alias("peak_trips"),
        F.min_by("time", F.struct(-active_trips, "time")).alias("peak_time"),
    )


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank ``score`` and its departure and arrival counts."""
    edges = (
        trips.filter(all_filled(*RAW_ROUTE_COLUMNS)).groupBy(*RAW_ROUTE_COLUMNS).count()
    )
    ranks = page_rank(edges.toDF("source", "target", "weight"))
    return ranks.toDF("locationid", "score", "departures", "arrivals")


def estimate_vendor_percentiles(
    trips: DataFrame,
    columns: Sequence[str] = (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ),
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles per vendor and column, with relative rank error <= 1 / ``accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("number_count"),
            F.percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in columns
    )
    numeric_df = trips.filter(all_filled("vendorid")).withColumns(
        {name: to_number(name) for name in columns}
    )
    return (
        numeric_df.groupBy("vendorid")
        .agg(F.array(*summaries).alias("summaries"))
        .select("vendorid", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("index")])
        .select("vendorid", "column_name", "pct", "number_count", "estimate")
    )
