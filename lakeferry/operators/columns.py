"""Helpers for derived columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once however often it is referenced.

    The optimizer inlines a projected expression into every filter that references it. For parsed
    text, this repeats the parsing and quickly makes the generated method too large for the JVM to
    compile. The optimizer does not inline through generators, so a single-row one prevents this.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*df.drop(*columns).columns, F.inline(F.array(values)))
