"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key
from lakeferry.functions.numbers import fill_default
from lakeferry.sales.facts import customer_sales
from lakeferry.sales.reports import ALL


def buyer_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers for each ``month_key`` and ``territory``.

    At the default precision a sketch takes about 8 KB and has a standard error of 0.8%.
    """
    grouped = customer_sales(sales).groupBy("order_month", "salesterritorykey")
    return grouped.agg(
        F.hll_sketch_agg("customerkey", precision).alias("sketch")
    ).select(
        to_month_key("order_month").alias("month_key"),
        fill_default(F.col("salesterritorykey").cast("string"), "Unknown").alias(
            "territory"
        ),
        "sketch",
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers, by territory and overall."""
    periods = F.array("month_key", F.substring("month_key", 1, 4), F.lit(ALL))
    exploded = sketches.withColumn("period_key", F.explode(periods)).withColumn(
        "territory", F.explode(F.array("territory", F.lit(ALL)))
    )
    return exploded.groupBy("period_key", "territory").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    )


def estimate_hot_keys(
    sales: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values that occur in at least ``share`` of all rows, in one pass with bounded memory.

    No value below half that share is reported. The count error is at most a tenth of the share,
    since a frequent-items sketch with k counters has an error below 3.5 / k of the row count.
    """
    top_k = F.lit(int(2 / share) + 1)
    max_tracked = F.lit(int(40 / share))
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function("approx_top_k", F.col(name), top_k, max_tracked).alias(
                "values"
            ),
        )
        for name in columns
    )
    summary = sales.agg(
        F.count("*").alias("total_rows"), F.array(*sketches).alias("sketches")
    )
    key_counts = summary.select("total_rows", F.inline("sketches")).select(
        "column_name",
        F.inline("values").alias("key_value", "estimated_rows"),
        "total_rows",
    )
    is_hot_key = F.col("estimated_rows") >= F.col("total_rows") * share * 0.75
    return key_counts.filter(F.col("key_value").isNotNull() & is_hot_key)
