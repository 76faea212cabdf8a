"""Fare prediction and demand forecasting models for taxi trips."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import (
    add_seconds,
    seconds_between,
    timestamp_ntz_literal,
    parse_timestamp_ntz,
)
from lakeferry.functions.numbers import to_number
from lakeferry.operators.filters import all_filled
from lakeferry.operators.regression import (
    FEATURES,
    LABEL,
    hash_encode_category,
    clip,
    fit_robust,
)
from lakeferry.plans.scratch import materialize

HOURS_PER_WEEK = 168

# Smoothing prior: above this many expected trips in an hour of the week, a zone's own history
# outweighs the citywide profile.
_PATTERN_PRIOR_TRIPS = 100


def predict_fares(
    trips: DataFrame, cutoff: datetime, num_hash_features: int = 24
) -> DataFrame:
    """Train a fare model on pickups before the cutoff and add ``predicted_fare`` to later trips.

    The model is linear in distance and duration, with interaction terms for the rate code, which
    `hash_encode_category` encodes as ``num_hash_features`` features. The fit is robust to fare
    outliers, and distance and duration are capped based on the trip's implied speed.
    """
    parsed_df = trips.select(
        parse_timestamp_ntz("pickup_datetime").alias("pickup_datetime"),
        parse_timestamp_ntz("dropoff_datetime").alias("dropoff_datetime"),
        to_number("trip_distance").alias("trip_distance"),
        to_number("fare_amount").alias("fare_amount"),
        "ratecodeid",
    )
    valid_df = (
        materialize(parsed_df)
        .withColumn(
            "minutes", seconds_between("pickup_datetime", "dropoff_datetime") / 60
        )
        .filter("trip_distance > 0 AND fare_amount > 0 AND minutes > 0")
    )
    is_before_cutoff = F.col("pickup_datetime") < timestamp_ntz_literal(str(cutoff))
    train_df = valid_df.filter(is_before_cutoff)
    test_df = valid_df.filter(~is_before_cutoff)
    percentiles = train_df.agg(
        F.percentile_approx(
            F.col("trip_distance") / F.col("minutes"), [0.02, 0.98]
        ).alias("speed"),
        F.percentile_approx("fare_amount", 0.99).alias("high_fare"),
    ).first()
    output_columns = parsed_df.drop("ratecodeid").columns
    if percentiles["speed"] is None:
        return test_df.select(
            *output_columns, F.lit(None).cast("double").alias("predicted_fare")
        )

    features = _build_fare_features(*percentiles["speed"], num_hash_features)
    capped_fare = F.least("fare_amount", F.lit(4 * percentiles["high_fare"]))
    model = fit_robust(
        train_df.select(features.alias(FEATURES), capped_fare.alias(LABEL))
    )
    prediction = clip(model.prediction(), 0.0, 100 * percentiles["high_fare"])
    return test_df.withColumn(FEATURES, features).select(
        *output_columns, prediction.alias("predicted_fare")
    )


def forecast_demand(trips: DataFrame, start: datetime, cutoff: datetime) -> DataFrame:
    """Return hourly ``forecast_trips`` and ``actual_trips`` per zone for the week after the cutoff.

    Trains on pickups between ``start`` and ``cutoff``. Each zone's volume is distributed using the
    citywide hour-of-week profile, then adjusted toward its own history where it has enough trips.
    """
    training_hours = (cutoff - start) // timedelta(hours=1)
    if training_hours < HOURS_PER_WEEK:
        raise ValueError("the forecast needs at least a week to learn from")
    cutoff_ts = timestamp_ntz_literal(str(cutoff))
    hour_offset = F.floor(
        seconds_between(cutoff_ts, parse_timestamp_ntz("pickup_datetime")) / 3600
    )
    pickups = trips.filter(all_filled("pulocationid")).select(
        F.col("pulocationid").alias("pickuplocationid"), hour_offset.alias("hour")
    )
    slot_counts = materialize(
        pickups.groupBy(
            "pickuplocationid", F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot")
        ).agg(
            F.count_if(F.col("hour").between(-training_hours, -1)).alias("past"),
            F.count_if(F.col("hour").between(0, HOURS_PER_WEEK - 1)).alias(
                "actual_trips"
            ),
        )
    )
    city_counts = dict(slot_counts.groupBy("slot").agg(F.sum("past")).collect())
    city_profile = [
        city_counts.get(slot, 0) / max(sum(city_counts.values()), 1)
        for slot in range(HOURS_PER_WEEK)
    ]

    zone_volumes = (
        slot_counts.groupBy("pickuplocationid")
        .agg(F.sum("past").alias("volume"))
        .filter("volume > 0")
    )
    forecast_grid = zone_volumes.select(
        "*", F.posexplode(F.lit(city_profile)).alias("slot", "share")
    )
    forecast_grid = forecast_grid.join(
        slot_counts, ["pickuplocationid", "slot"], "left"
    ).fillna(0)
    expected = F.col("volume") * F.col("share")
    adjustment = (F.col("past") + _PATTERN_PRIOR_TRIPS) / (
        expected + _PATTERN_PRIOR_TRIPS
    )
    weeks_observed = F.floor((F.col("slot") + training_hours) / HOURS_PER_WEEK)
    return forecast_grid.select(
        "pickuplocationid",
        add_seconds(cutoff_ts, F.col("slot") * 3600).alias("hour_start"),
        "actual_trips",
        (expected * adjustment / weeks_observed).alias("forecast_trips"),
    )


def _build_fare_features(
    min_speed: float, max_speed: float, num_hash_features: int
) -> Column:
    distance = F.least(F.col("trip_distance"), F.col("minutes") * max_speed)
    minutes = F.least(F.col("minutes"), F.col("trip_distance") / min_speed)
    interaction_terms = (
        sign * term
        for sign in hash_encode_category("ratecodeid", num_hash_features)
        for term in (F.lit(1.0), distance, minutes)
    )
    return F.array(distance, minutes, *interaction_terms)
