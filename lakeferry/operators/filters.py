"""Filter predicates shared across jobs."""

from decimal import Decimal
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.numbers import lenient_int, to_number
from lakeferry.functions.text import is_filled
from lakeferry.plans.months import require_month

# A 32-bit key can have up to four more digits after a six-digit prefix.
_KEY_SCALES = (1, 10, 100, 1_000, 10_000)


class KeyRanges(NamedTuple):
    """Inclusive ranges on an integer column that can be pushed down to Parquet and JDBC."""

    column: str
    ranges: list[tuple[int, int]]

    def condition(self) -> Column:
        """Return a predicate that is true when the column falls in any of the ranges."""
        return reduce(
            or_, (F.col(self.column).between(*bounds) for bounds in self.ranges)
        )


def month_ranges(key: str, month: str) -> KeyRanges:
    """Return the ranges of integer date keys prefixed by the month, including malformed keys."""
    prefix = int(require_month(month))
    return KeyRanges(
        key, [(prefix * scale, (prefix + 1) * scale - 1) for scale in _KEY_SCALES]
    )


def filter_month(df: DataFrame, key: str, month: str) -> DataFrame:
    """Keep the rows whose date key falls within `month_ranges`."""
    key_ranges = month_ranges(key, month)
    return df.filter(key_ranges.condition())


def all_filled(*columns: str) -> Column:
    """Return a predicate that is true when none of the string columns is null or empty."""
    return reduce(and_, map(is_filled, columns))


def all_positive(*columns: str, whole_units: bool = False) -> Column:
    """Return a predicate that is true when every string column parses to a positive number.

    With ``whole_units``, values are truncated to integers first, so ``0.5`` does not pass.
    """
    parse_number = lenient_int if whole_units else to_number
    return reduce(and_, (parse_number(column) > 0 for column in columns))


def rounded_at_least(column: str, minimum: int) -> Column:
    """Return a predicate testing that the value rounds half up to an integer >= ``minimum``.

    Adjusting the bound instead of rounding each value enables predicate pushdown.
    """
    if minimum <= 0:
        return F.round(column) >= minimum
    return F.col(column) >= F.lit(Decimal(minimum) - Decimal("0.5"))
