"""Conform rows to a target table's schema without truncating values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, DataType, StructType, VarcharType

from lakeferry.functions.text import concat_matching_names
from lakeferry.operators.columns import with_columns_once
from lakeferry.schemas import as_schema

OFFENDING_COLUMNS = "offending_columns"


def split_conforming(
    df: DataFrame, schema: StructType | str
) -> tuple[DataFrame, DataFrame]:
    """Rename and cast columns to the target schema by position, separating out invalid rows.

    A value is invalid if its cast fails (e.g. on overflow) or it exceeds its ``varchar(n)`` length.
    Returns the cast rows, and the rejected rows unchanged with their ``offending_columns``.
    """
    casts, offending_columns = _build_casts(df, schema)
    checked_rows = with_columns_once(df, {OFFENDING_COLUMNS: offending_columns})
    valid_rows = checked_rows.filter(F.col(OFFENDING_COLUMNS) == "")
    return (
        valid_rows.select(*(value.alias(name) for name, value in casts.items())),
        checked_rows.filter(F.col(OFFENDING_COLUMNS) != ""),
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Like `split_conforming`, but fail the job on any invalid row."""
    casts, offending_columns = _build_casts(df, schema)
    error = F.raise_error(
        F.concat(F.lit("values do not fit the target: "), offending_columns)
    )
    valid_rows = df.filter(F.when(offending_columns == "", True).otherwise(error))
    return valid_rows.select(*(value.alias(name) for name, value in casts.items()))


def find_length_violations(
    df: DataFrame, key: str, schema: StructType | str
) -> DataFrame:
    """Return one row per ``row_key`` and ``column_name`` whose value exceeds the target length.

    Columns are matched by name. Duplicate rows are reported once.
    """
    source_columns = {name.lower() for name in df.columns}
    length_structs = (
        F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.length(field.name).alias("value_length"),
            F.lit(field.dataType.length).alias("max_length"),
        )
        for field in as_schema(schema)
        if _is_bounded_text(field.dataType) and field.name.lower() in source_columns
    )
    lengths = df.select(F.col(key).alias("row_key"), F.inline(F.array(*length_structs)))
    return lengths.filter("value_length > max_length").distinct()


def _build_casts(
    df: DataFrame, schema: StructType | str
) -> tuple[dict[str, Column], Column]:
    fields = as_schema(schema).fields
    if len(fields) != len(df.columns):
        raise ValueError(
            f"the target has {len(fields)} columns and the rows {len(df.columns)}"
        )
    casts, violations = {}, {}
    for name, field in zip(df.columns, fields, strict=True):
        value = F.col(f"`{name}`")
        if _is_bounded_text(field.dataType):
            casts[field.name] = value.cast("string")
            violations[field.name] = F.length(casts[field.name]) > field.dataType.length
        else:
            casts[field.name] = value.try_cast(field.dataType)
            violations[field.name] = value.isNotNull() & casts[field.name].isNull()
    return casts, concat_matching_names(violations)


def _is_bounded_text(data_type: DataType) -> bool:
    return isinstance(data_type, VarcharType | CharType)
