"""Helper expressions for string columns."""

import string
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Maps each Latin, Greek and Cyrillic letter to its unaccented lowercase form.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter.lower())[0]
    for letter in map(chr, range(0x500))
    if letter.isalpha()
}


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_filled(text: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty. Whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(as_column(text) != "", as_column(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_spelling(text: ColumnOrName) -> Column:
    """Lowercase and unaccent Latin, Greek and Cyrillic letters, and remove non-alphanumerics."""
    unaccented = F.translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated and in order; empty if none."""
    return F.concat_ws(
        ",", *(F.when(cond, F.lit(name)) for name, cond in conditions.items())
    )
