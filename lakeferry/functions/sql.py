"""DuckDB equivalents of the column expressions, shared by each package's ``sql`` module."""

FULL_NAME = "(firstname || ' ' || middlename || ' ' || lastname)"

GENDER_LABEL = """
    CASE WHEN gender IN ('M', 'm') THEN 'Male' WHEN gender IN ('F', 'f') THEN 'Female'
         ELSE 'Undefined' END"""

MARITAL_LABEL = """
    CASE maritalstatus WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Undefined' END"""

TITLE = """
    CASE maritalstatus || '/' || gender WHEN 'S/M' THEN 'Master' WHEN 'S/F' THEN 'Miss'
         WHEN 'M/M' THEN 'Mr' WHEN 'M/F' THEN 'Mrs' END"""

SALARY_BUCKET = """
    CASE WHEN yearlyincome >= 200000 AND yearlyincome <= 300000 THEN 'High Salary'
         WHEN yearlyincome >= 100000 AND yearlyincome < 200000 THEN 'Medium Salary'
         ELSE 'Low Salary' END"""

MONTH_KEY = "left(CAST(orderdatekey AS VARCHAR), 6)"

ORDER_DATE = """
    CASE WHEN orderdatekey BETWEEN 10000101 AND 99991231 THEN TRY_CAST(printf(
        '%d-%02d-%02d', orderdatekey // 10000, orderdatekey // 100 % 100, orderdatekey % 100
    ) AS DATE) END"""

DATED_SALES = f"""(
    SELECT *, strftime(order_date, '%Y%m') AS month_key
    FROM (SELECT *, {ORDER_DATE} AS order_date FROM fact_internet_sales)
    WHERE order_date IS NOT NULL
)"""


def money_sum(amount: str) -> str:
    """Return SQL that sums a monetary amount and casts it to the decimal type used for totals."""
    return f"CAST(sum({amount}) AS DECIMAL(29, 4))"


def number(text: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that casts a plain decimal string to ``data_type``, or null if invalid."""
    return f"CASE WHEN {_is_number(text)} THEN TRY_CAST(trim({text}, ' ') AS {data_type}) END"


def lenient_int(text: str) -> str:
    """Return SQL that truncates a plain decimal string to an integer, or null if invalid."""
    digits = rf"regexp_replace(trim({text}, ' '), '^([+-]?)(\d*).*$', '\10\2')"
    return f"CASE WHEN {_is_number(text)} THEN TRY_CAST({digits} AS INTEGER) END"


def parse_slash_date(text: str) -> str:
    """Return SQL that strictly parses an ``MM/dd/yyyy`` date, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}')
        THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END"""


def parse_timestamp_ntz(text: str) -> str:
    """Return SQL that strictly parses ``yyyy-MM-dd HH:mm:ss``, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *')"
