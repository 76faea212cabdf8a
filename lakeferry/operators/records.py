"""Parse JSON envelopes into rows, with or without a fixed schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeferry.functions.envelopes import parse_record_array, parse_typed_array
from lakeferry.schemas import as_schema

# Maps Spark type name prefixes to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}

_VARIANT_RECORD_TYPE = "map<string, variant>"


def parse_records(
    documents: DataFrame, body_col: str, array_field: str, schema: str
) -> DataFrame:
    """Parse each valid JSON document in ``body_col`` into one row per ``array_field`` element.

    Each row has the document's other columns, a 1-based ``record_no`` and the schema's fields.
    Include only the fields you need, since the parser skips the rest. If all fields are strings,
    unquoted numbers keep their original formatting.
    """
    all_strings = all(
        isinstance(field.dataType, StringType) for field in as_schema(schema)
    )
    records = parse_record_array(
        body_col, array_field, f"struct<{schema}>", numbers_as_text=all_strings
    )
    return explode_records(documents, records, documents.drop(body_col).columns)


def explode_records(
    documents: DataFrame, records: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode a struct array into rows with ``keep_cols``, ``record_no`` and the struct fields."""
    exploded = documents.select(
        *keep_cols, F.posexplode(records).alias("_index", "_record")
    )
    return exploded.select(
        *keep_cols, (F.col("_index") + 1).alias("record_no"), "_record.*"
    )


def flatten_struct(
    df: DataFrame, column: str, fields: Mapping[str, str] | Sequence[str] | None = None
) -> DataFrame:
    """Replace a struct column with its fields, optionally selected or renamed by ``fields``."""
    if fields is None:
        fields = df.select(f"{column}.*").columns
    aliases = (
        fields if isinstance(fields, Mapping) else {field: field for field in fields}
    )
    field_cols = (F.col(column)[field].alias(name) for field, name in aliases.items())
    return df.select(*df.drop(column).columns, *field_cols)


def explode_record_fields(
    documents: DataFrame, body_col: str, array_field: str
) -> DataFrame:
    """Return one row per key of each record, with ``field_name`` and the value's ``json_type``."""
    keep_cols = documents.drop(body_col).columns
    # Parsing whole records as variants is much faster, but variants reject duplicate keys.
    variant_records = F.transform(
        parse_typed_array(body_col, array_field, "variant"),
        lambda record: F.try_variant_get(record, "$", _VARIANT_RECORD_TYPE),
    )
    records = F.coalesce(
        variant_records,
        parse_record_array(
            body_col, array_field, _VARIANT_RECORD_TYPE, numbers_as_text=False
        ),
    )
    fields = documents.select(*keep_cols, F.explode(records).alias("_record")).select(
        *keep_cols, F.explode("_record").alias("field_name", "_value")
    )
    return fields.select(
        *keep_cols, "field_name", _json_type(F.col("_value")).alias("json_type")
    )


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    type_name = type_map[F.substring(F.schema_of_variant(value), 1, 3)]
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )
