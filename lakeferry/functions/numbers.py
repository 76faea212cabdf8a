"""Parse numbers from untrusted strings.

A valid number is a plain decimal with an optional sign and optional surrounding spaces. Exponents,
``NaN``, ``Infinity`` and thousands separators are rejected, although a plain cast accepts some.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.text import ColumnOrName, as_column
from lakeferry.schemas import MONEY_TOTAL

_NUMBER = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"
_WHOLE_NUMBER = r"^ *[+-]?(?:\d+(?:\.0*)?|\.0+) *\z"


def to_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a string as a double or decimal, returning null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast(data_type))


def lenient_int(text: ColumnOrName) -> Column:
    """Parse and truncate a number (``28.5`` gives 28); null on invalid input or 32-bit overflow."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), _integer_part(text))


def exact_int(text: ColumnOrName) -> Column:
    """Parse a whole number (``1.0`` but not ``1.5``); null on invalid input or 32-bit overflow."""
    text = as_column(text)
    return F.when(text.rlike(_WHOLE_NUMBER), _integer_part(text))


def fill_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with ``default``, leaving empty strings and zeros unchanged."""
    return F.coalesce(as_column(value), F.lit(default))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts as ``MONEY_TOTAL`` so the type stays stable across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def _integer_part(number: Column) -> Column:
    digits = F.substring_index(F.trim(number), ".", 1)
    return F.when(digits.isin("", "+", "-"), 0).otherwise(digits.try_cast("int"))
