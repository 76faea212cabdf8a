"""Column expressions for dates, date keys and timestamps without a time zone.

These use calendar arithmetic only. Spark's pattern-based parsers and formatters depend on the
session time zone and raise on some malformed input, which makes them unsuitable for dirty feeds.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.text import ColumnOrName, as_column

_SLASH_DATE = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_LOOSE_SLASH_DATE = r"^ *\d\d?/\d\d?/(?!0000)\d{4} *\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Regex fragment for each supported date pattern token.
_PATTERN_FIELDS = {
    "yyyy": r"(?!0000)(?<y>\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
}


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, returning null if the date is invalid."""
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def key_to_date(key: ColumnOrName) -> Column:
    """Convert an eight-digit ``yyyyMMdd`` integer to a date, returning null if invalid."""
    key = as_column(key)
    parts = (
        part.try_cast("int") for part in (key / 10_000, key % 10_000 / 100, key % 100)
    )
    return F.when(key.between(10_000_101, 99_991_231), try_make_date(*parts))


def month_key(key: ColumnOrName) -> Column:
    """Return the first six characters of a date key, without validating the date."""
    return F.substring(as_column(key).cast("string"), 1, 6)


def to_month_key(date: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyyMM``."""
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def to_month_index(date: ColumnOrName) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)


def as_date(timestamp: ColumnOrName) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return as_column(timestamp).cast("date")


def parse_slash_date(
    text: ColumnOrName, day_first: bool = False, loose: bool = False
) -> Column:
    """Parse ``MM/dd/yyyy`` (``dd/MM/yyyy`` with ``day_first``), returning null if invalid.

    ``loose`` also accepts surrounding spaces and days or months without a leading zero.
    """
    text = as_column(text)
    first_part, second_part, year = (
        F.substring_index(F.substring_index(text, "/", position), "/", -1).try_cast(
            "int"
        )
        for position in (1, 2, 3)
    )
    month, day = (second_part, first_part) if day_first else (first_part, second_part)
    well_formed = text.rlike(_LOOSE_SLASH_DATE if loose else _SLASH_DATE)
    return F.when(well_formed, try_make_date(year, month, day))


def parse_date_key(text: ColumnOrName, pattern: str = "MM/dd/yyyy") -> Column:
    """Parse a date that exactly matches ``pattern`` into a ``yyyyMMdd`` string, null if invalid.

    The pattern must contain ``yyyy``, ``MM`` and ``dd``, in any order and with any separators.
    Use ``M`` or ``d`` instead to also accept a single digit.
    """
    tokens = [match[0] for match in re.finditer(r"(.)\1*", pattern)]
    fields = sorted(token for token in tokens if token.isascii() and token.isalpha())
    if [field[0] for field in fields] != ["M", "d", "y"] or set(
        fields
    ) - _PATTERN_FIELDS.keys():
        raise ValueError(
            f"date pattern {pattern!r} must have yyyy, MM or M, and dd or d"
        )
    parts = (_PATTERN_FIELDS.get(token, re.escape(token)) for token in tokens)
    regex = rf"^{''.join(parts)}\z"
    date = F.regexp_replace(text, regex, "${y}-${M}-${d}").try_cast("date")
    return F.when(
        as_column(text).rlike(regex), F.replace(date.cast("string"), F.lit("-"))
    )


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(iso_text: str) -> Column:
    """Create a ``timestamp_ntz`` literal, such as ``2020-07-01`` or ``2020-07-01 12:00:00``."""
    return F.lit(iso_text).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole wall-clock seconds from start to end, ignoring clock changes such as DST."""
    return (as_column(end) - as_column(start)).cast("long")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add whole seconds to a ``timestamp_ntz``."""
    return timestamp + seconds.cast("long").cast("interval second")
