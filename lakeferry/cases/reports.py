"""Epidemiological reports built from the dumps. Redelivered entries are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.cases.records import (
    SOURCE_FIELD,
    extract_case_records,
    get_latest_entries,
)
from lakeferry.functions.dates import parse_slash_date
from lakeferry.functions.numbers import fill_default, lenient_int
from lakeferry.functions.people import gender_label
from lakeferry.functions.text import ascii_lower, is_filled
from lakeferry.operators.graph import find_nearest_origins
from lakeferry.operators.joins import skew_join
from lakeferry.plans.scratch import materialize, materialize_measured

_MAX_AGE = 119


def build_daily_series(dumps: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of new, cumulative and seven-day average cases per state.

    Window partitions have one row per day, so even the largest state is bounded by its date range.
    """
    daily_counts = (
        get_latest_entries(dumps, ["statecode", "dateannounced", "numcases"])
        .groupBy("statecode", parse_slash_date("dateannounced").alias("day"))
        .agg(F.sum(fill_default(lenient_int("numcases"), 0)).alias("cases"))
        .filter(is_filled("statecode") & F.col("day").isNotNull())
    )
    # Fill date gaps by expanding each reported day up to the day before the next one.
    gap_end = F.lead("day").over(Window.partitionBy("statecode").orderBy("day")) - 1
    gap_filled = daily_counts.withColumn(
        "until", F.coalesce(gap_end, "day")
    ).withColumn("announced_on", F.explode(F.sequence("day", "until")))
    new_cases = F.when(F.col("announced_on") == F.col("day"), F.col("cases")).otherwise(
        0
    )
    state_window = Window.partitionBy("statecode").orderBy("announced_on")
    return gap_filled.select(
        "statecode",
        "announced_on",
        new_cases.alias("new_cases"),
        F.sum(new_cases).over(state_window).alias("cumulative_cases"),
        (F.sum(new_cases).over(state_window.rowsBetween(-6, 0)) / 7).alias("week_mean"),
    )


def summarize_outcomes_by_age(dumps: DataFrame) -> DataFrame:
    """Aggregate entries, recoveries, deaths and mean days to outcome by age decade and gender.

    Curation defaults are not applied: invalid ages map to band -1, and a missing gender to
    ``Undefined``.
    """
    fields = [
        "agebracket",
        "gender",
        "currentstatus",
        "dateannounced",
        "statuschangedate",
    ]
    age = F.when(~F.col("agebracket").rlike("[+-]"), lenient_int("agebracket"))
    entries = get_latest_entries(dumps, fields).select(
        F.when(age <= _MAX_AGE, age - age % 10).otherwise(-1).alias("age_band"),
        gender_label("gender").alias("gender"),
        ascii_lower(F.trim("currentstatus")).alias("status"),
        F.datediff(
            parse_slash_date("statuschangedate"), parse_slash_date("dateannounced")
        ).alias("days"),
    )
    status, days = F.col("status"), F.col("days")
    return entries.groupBy("age_band", "gender").agg(
        F.count("*").alias("entry_count"),
        F.count_if(status == "recovered").alias("recovered"),
        F.count_if(status == "deceased").alias("deceased"),
        F.avg(F.when(status.isin("recovered", "deceased") & (days >= 0), days)).alias(
            "mean_days"
        ),
    )


def compute_transmission_generations(dumps: DataFrame) -> DataFrame:
    """Compute each patient's nearest ``origin``, ``generation`` from it and ``direct_infections``.

    Infection sources are parsed from references such as ``P12`` in any of a patient's records.
    An origin is a patient with no known source.
    """
    source_ids = F.regexp_extract_all(SOURCE_FIELD, F.lit(r"[Pp](\d+)"), 1)
    patient_sources, metrics = materialize_measured(
        extract_case_records(dumps, ["patientnumber", SOURCE_FIELD])
        .filter(is_filled("patientnumber"))
        .select(
            F.col("patientnumber").alias("node"),
            F.explode_outer(source_ids).alias("source"),
        )
        .distinct(),
        links=F.count("source"),
    )
    patients = patient_sources.select("node").distinct()
    candidate_edges = patient_sources.filter("source != node")
    edges = materialize(
        skew_join(
            candidate_edges,
            patients.toDF("source"),
            ["source"],
            "left_semi",
            metrics["links"],
        )
    )
    infection_counts = edges.groupBy(F.col("source").alias("node")).count()
    patient_origins = find_nearest_origins(patients, edges).join(
        infection_counts, "node", "left"
    )
    return patient_origins.select(
        F.col("node").alias("patientnumber"),
        "origin",
        F.col("distance").alias("generation"),
        fill_default("count", 0).alias("direct_infections"),
    )
