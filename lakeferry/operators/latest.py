"""Latest-row and top-N selection per key, applied both before and after the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest.

    Columns named in ``aggregates`` are computed over all of the key's rows instead.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    output_columns = dict.fromkeys([*df.columns, *aggregates])
    return latest.select(*keys, "_latest.*", *aggregates).select(*output_columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit within every task first, so few rows of a hot key are shuffled.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def preview_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int = 10
) -> DataFrame:
    """Return the first rows by ``order_by`` without a full sort, prepending a 1-based ``row_no``."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
