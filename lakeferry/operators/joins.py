"""Skew-aware joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only if no operator sits between the join and its
shuffles, which even deduplicating a dimension prevents. Instead, a top-k sketch of the left side
finds keys whose row count exceeds both ``spark.lakeferry.hotKeyRows`` and half the average shuffle
partition, and only those keys are salted. The sketch affects data distribution, never the result.
Spark still decides whether a side is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.lakeferry.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 1_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    largest_group: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting hot left keys across all tasks.

    ``largest_group`` is an optional upper bound on the row count of any left key. Hot key detection
    is skipped if that bound is within the threshold or if Spark plans a broadcast join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    unsalted = left.join(right, list(on), how)
    if (
        largest_group is not None and largest_group <= _get_hot_key_threshold(left)
    ) or _is_broadcast_join(unsalted):
        return unsalted
    (hot_hashes,) = _find_hot_keys(left, [on])
    return _salted_join(left, right, on, how, hot_hashes)


def join_dimensions(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join a fact table to ``dimensions``, a mapping of join key to dimension table.

    Dimensions are deduplicated, so exact duplicates cause no fan-out. Hot keys for all joins are
    detected in a single pass over the fact table.
    """
    hot_hashes = _find_hot_keys(fact, [[key] for key in dimensions])
    joined, columns = fact, fact.columns
    for (key, dimension), hashes in zip(dimensions.items(), hot_hashes, strict=True):
        joined = _salted_join(joined, dimension.distinct(), [key], how, hashes)
        columns = columns + dimension.drop(key).columns
    return joined.select(*columns)


def join_covered_dates(
    periods: DataFrame,
    dates: DataFrame,
    key: str,
    date_column: str,
    is_in_period: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per period and distinct date that shares its key and falls within it.

    The number of dates per key is bounded by the calendar, so they are collected into one array.
    This turns a range join into an equi-join that can be salted when a key has very many periods.
    """
    dates_by_key = dates.groupBy(key).agg(F.collect_set(date_column).alias("_dates"))
    with_dates = skew_join(periods, dates_by_key, [key])
    return with_dates.withColumn(
        date_column, F.explode(F.filter("_dates", is_in_period))
    ).drop("_dates")


def _is_broadcast_join(joined: DataFrame) -> bool:
    plan = joined._jdf.queryExecution().sparkPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "BroadcastHashJoin"


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Hash a key cast to its types in ``df``, since a number's hash depends on its type width."""
    key_schema = df.select(*key_columns).schema.toNullable()
    return F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    half_partition_rows = F.count("*") / (2 * _get_shuffle_partitions(df))
    sketch_args = F.lit(_MAX_HOT_KEYS), F.lit(10 * _MAX_HOT_KEYS)
    threshold, *sketches = df.agg(
        F.greatest(half_partition_rows, F.lit(_get_hot_key_threshold(df))),
        *(
            F.call_function("approx_top_k", _key_hash(df, key), *sketch_args)
            for key in join_keys
        ),
    ).first()
    return [
        [key for key, row_count in sketch if row_count > threshold]
        for sketch in sketches
    ]


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: list[int],
) -> DataFrame:
    if not hot_hashes:
        return left.join(right, list(on), how)
    salt_count = F.when(
        _key_hash(left, on).isin(hot_hashes), _get_shuffle_partitions(left)
    ).otherwise(1)
    # Salt by partition id: unlike a random number, it is stable across task retries, and
    # unlike a row hash, it also spreads out exact duplicates.
    left = left.withColumn("_salt", F.spark_partition_id() % salt_count)
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return left.join(right, [*on, "_salt"], how).drop("_salt")
