"""Compare two snapshots of a table by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import concat_matching_names


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each differing key with its ``difference``: ``added``, ``removed`` or ``changed``.

    For a changed key, ``changed_columns`` lists the columns in alphabetical order. Comparison is
    null-safe, and null differs from an empty string. Rows that share a key within a snapshot must
    be exact duplicates.
    """
    value_columns = sorted(
        name.lower() for name in old.columns if name.lower() != key.lower()
    )
    row = F.any_value(F.struct(*value_columns))
    joined = (
        old.groupBy(key)
        .agg(row.alias("old"))
        .join(new.groupBy(key).agg(row.alias("new")), key, "full")
    )
    before, after = F.col("old"), F.col("new")
    changed_columns = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in value_columns}
    )
    change_type = F.when(before.isNull(), "added").when(after.isNull(), "removed")
    return joined.filter(~before.eqNullSafe(after)).select(
        key,
        F.coalesce(change_type, F.lit("changed")).alias("difference"),
        F.when(change_type.isNull(), changed_columns).alias("changed_columns"),
    )
