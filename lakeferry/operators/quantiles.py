"""Exact quantiles per group, without sorting or collecting a group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins are logarithmic, so fewer than 25,000 of them cover all 64-bit values.
_BINS_PER_E_FOLD = 256


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group, with its ``value_count`` n and one column per named quantile q.

    A quantile is the non-null value at 1-based rank ``ceil(n * q)`` in ascending order.
    A histogram locates the bin containing that rank, and only that bin's values are sorted.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    counts = counts.select(
        F.struct(*keys).alias("_group"), _bin(value_col).alias("_bin"), value_col, "_n"
    )

    def contains_quantile(q: Fraction, offset: Column, count: Column) -> Column:
        # For integer bounds, lower < ceil(x) <= upper is equivalent to lower < x <= upper.
        scaled_rank = F.greatest(F.col("value_count") * q.numerator, F.lit(1))
        return (offset * q.denominator < scaled_rank) & (
            scaled_rank <= (offset + count) * q.denominator
        )

    group_window = Window.partitionBy("_group")
    bins = counts.groupBy("_group", "_bin").agg(F.sum("_n").alias("_in_bin"))
    bins = bins.withColumns(
        {
            "value_count": F.sum("_in_bin").over(group_window),
            "_before_bin": F.sum("_in_bin").over(group_window.orderBy("_bin"))
            - F.col("_in_bin"),
        }
    )
    bin_filters = (
        contains_quantile(q, F.col("_before_bin"), F.col("_in_bin"))
        for q in quantiles.values()
    )
    bins = bins.filter(F.array_contains(F.array(*bin_filters), True))

    bin_window = Window.partitionBy("_group", "_bin").orderBy(value_col)
    ranked = counts.join(bins, ["_group", "_bin"]).withColumn(
        "_before", F.col("_before_bin") + F.sum("_n").over(bin_window) - F.col("_n")
    )
    quantile_exprs = (
        F.max(
            F.when(
                contains_quantile(q, F.col("_before"), F.col("_n")), F.col(value_col)
            )
        ).alias(name)
        for name, q in quantiles.items()
    )
    aggregated = ranked.groupBy("_group", "value_count").agg(*quantile_exprs)
    return aggregated.select("_group.*", "value_count", *quantiles)


def _bin(value_col: str) -> Column:
    number = F.col(value_col).cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BINS_PER_E_FOLD)
