"""Table profiling counts and statistics, each computed in a single scan."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.numbers import to_number
from lakeferry.functions.text import empty_to_null


def funnel(stages: Mapping[str, Column]) -> Column:
    """Build an aggregate that counts the rows passing each stage and all preceding stages."""
    counts = [F.count_if(condition) for condition in accumulate(stages.values(), and_)]
    return F.array(
        *(
            F.struct(
                F.lit(index + 1).alias("stage_no"),
                F.lit(stage).alias("stage"),
                counts[index].alias("row_count"),
                (counts[max(index - 1, 0)] - counts[index]).alias("dropped_rows"),
            )
            for index, stage in enumerate(stages)
        )
    )


def stage_counts(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Return the `funnel` counts as one row per stage."""
    return df.agg(funnel(stages).alias("stages")).select(F.inline("stages"))


def text_statistics(columns: Mapping[str, Column]) -> Column:
    """Build an aggregate of numeric and raw text statistics for each named string column."""
    return F.array(
        *(
            _column_statistics(name, empty_to_null(text))
            for name, text in columns.items()
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `text_statistics` as one row per column."""
    statistics = text_statistics({name: F.col(name) for name in columns})
    return df.agg(statistics.alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, distinct and blank counts, top value frequency and max length.

    Values are pre-aggregated before the shuffle, so constant columns are very cheap.
    """
    string_values = F.array(*(F.col(f"`{name}`").cast("string") for name in df.columns))
    cells = df.select(F.posexplode(string_values).alias("position", "value"))
    counts = cells.groupBy("position", "value").agg(F.count("*").alias("n"))
    # Add zero counts so that an empty table still produces one row per column.
    zero_counts = df.sparkSession.range(0, len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("n")
    is_string = F.lit([dtype == "string" for _, dtype in df.dtypes])[F.col("position")]
    blank_count = F.when(F.trim(value) == "", count).otherwise(0)
    grouped = counts.union(zero_counts).groupBy("position")
    return grouped.agg(
        F.lit([name.lower() for name in df.columns])[F.col("position")].alias(
            "column_name"
        ),
        F.sum(count).alias("row_count"),
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        F.when(is_string, F.sum(blank_count)).alias("blank_count"),
        F.when(is_string, F.max(F.length(value))).alias("max_length"),
    ).drop("position")


def _column_statistics(name: str, text: Column) -> Column:
    number = to_number(text)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(text).alias("value_count"),
        F.count(number).alias("number_count"),
        F.avg(number).alias("mean_value"),
        F.stddev_samp(number).alias("stddev_value"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.min(text).alias("text_min"),
        F.max(text).alias("text_max"),
    )
