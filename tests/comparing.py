"""Helpers for comparing Spark results with equivalent DuckDB queries."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeferry.schemas import RAW_TABLES
from lakeferry.sources.tables import table_path

# Maps DuckDB type names to Spark type names.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the raw tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.execute(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    table: pa.Table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a small tolerance for floating-point values."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)} expected\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB statement."""
    schema_rows = query_duckdb(data_dir, f"DESCRIBE {statement}")
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema_rows
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} are not {expected_dtypes}"
    assert_rows_equal(df, query_duckdb(data_dir, statement))


def _sort_key(row: tuple) -> tuple:
    floats_last = sorted(enumerate(row), key=lambda item: isinstance(item[1], float))
    return tuple((index, value is not None, value) for index, value in floats_last)


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_match, actual, expected))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
