"""Running aggregates that avoid putting all rows of a key into one window partition.

The rows of each key are split into consecutive blocks. One window over the block totals computes
each block's starting value, and a second window computes the running aggregate within each block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import ColumnOrName, as_column
from lakeferry.plans.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], ColumnOrName]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add the named aggregates over the preceding rows of each key; the first row gets null.

    ``order_by`` must be unique within a key. To emulate ``lag``, take the maximum of a struct
    that starts with the ordering columns.

    ``block`` must be non-decreasing along ``order_by``, such as the date of a timestamp; ``df`` is
    then scanned twice. If omitted, blocks come from sampled range partitioning, which handles any
    distribution at the cost of an extra shuffle.
    """
    rows = df.withColumns(
        {name: as_column(value) for name, (_, value) in aggregates.items()}
    )
    if block is None:
        partitioned = rows.repartitionByRange(*keys, *order_by)
        rows = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        rows = rows.withColumn("_block", block)

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    block_totals = rows.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    # Add a seed row to each block that sorts first and holds the aggregate of all preceding blocks.
    seed_rows = block_totals.withColumns(aggregate_preceding(keys, ["_block"])).dropna(
        "all", subset=[*aggregates]
    )
    combined = rows.withColumn("_is_row", F.lit(True)).unionByName(
        seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    aggregated = combined.withColumns(
        aggregate_preceding([*keys, "_block"], ["_is_row", *order_by])
    )
    return aggregated.filter("_is_row").drop("_is_row", "_block")
