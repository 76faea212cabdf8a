"""Column expressions for the person names, titles and labels used in dimensions and reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.text import ColumnOrName, as_column

UNDEFINED = "Undefined"

# Labels for the gender and marital status codes.
GENDER_LABELS = {"M": "Male", "m": "Male", "F": "Female", "f": "Female"}
MARITAL_LABELS = {"S": "Single", "M": "Married"}

# Courtesy titles by marital status code and gender code.
TITLES = {("S", "M"): "Master", ("S", "F"): "Miss", ("M", "M"): "Mr", ("M", "F"): "Mrs"}

# Salary bands as (label, min yearly income, max yearly income), and the fallback label.
SALARY_BANDS = (("High Salary", 200_000, 300_000), ("Medium Salary", 100_000, 200_000))
DEFAULT_SALARY_BAND = "Low Salary"


def full_name(
    first: ColumnOrName = "firstname",
    middle: ColumnOrName = "middlename",
    last: ColumnOrName = "lastname",
) -> Column:
    """Concatenate the three names with single spaces, returning null if any is null."""
    return F.concat(first, F.lit(" "), middle, F.lit(" "), last)


def gender_label(code: ColumnOrName) -> Column:
    """Map M and F (case-insensitive) to ``Male`` and ``Female``, otherwise ``Undefined``."""
    return _lookup_label(code, GENDER_LABELS)


def marital_label(code: ColumnOrName) -> Column:
    """Map S and M (case-sensitive) to ``Single`` and ``Married``, otherwise ``Undefined``."""
    return _lookup_label(code, MARITAL_LABELS)


def derive_title(marital_code: ColumnOrName, gender_code: ColumnOrName) -> Column:
    """Return the courtesy title for the codes, or null if there is no exact match."""
    marital_code, gender_code = as_column(marital_code), as_column(gender_code)
    return F.coalesce(
        *(
            F.when((marital_code == marital) & (gender_code == gender), title)
            for (marital, gender), title in TITLES.items()
        )
    )


def salary_bucket(
    income: ColumnOrName, bands: Sequence[tuple[str, int, int]] = SALARY_BANDS
) -> Column:
    """Return the label of the first band that contains the income. Bounds are inclusive.

    Incomes outside every band default to ``Low Salary``. With the default bands this includes null
    incomes and those above 300,000, which is what existing reports expect.
    """
    income = as_column(income)
    matches = (F.when(income.between(low, high), label) for label, low, high in bands)
    return F.coalesce(*matches, F.lit(DEFAULT_SALARY_BAND))


def _lookup_label(code: ColumnOrName, labels: dict[str, str]) -> Column:
    matches = (F.when(as_column(code) == key, label) for key, label in labels.items())
    return F.coalesce(*matches, F.lit(UNDEFINED))
