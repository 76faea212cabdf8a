"""Strict parsing of JSON envelopes: objects that hold an array of records in one field.

By default ``from_json`` accepts single quotes, ignores trailing text and returns partial results
for malformed documents. A truncated download must yield no records, so each body is wrapped in an
array, followed by a sentinel marker. The marker is the second element only if the body is exactly
one well-formed value.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.text import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}

# The key is random so that a body cannot spoof the wrapper by closing it early or reopening it.
_FRAME_KEY = f"frame_{uuid.uuid4().hex}"
_MARKER = f'{{"{_FRAME_KEY}":true}}'

# JSON token regexes. Spark preserves plain integers, but reformats 1e2 as 100.0 and -0 as 0.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![.eE0-9-])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}\]])"
_KEY_OR_STRING = rf'({_STRING}\s*+:)|(?=(")){_STRING}'
_REFORMATTED_NUMBER_SUFFIX = r"[0-9](?:[.eE][+-]?[0-9]++|(?<=-0))\s*+[,}\]]"
_NEXT_REFORMATTED_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})'


def parse_record_array(
    body: ColumnOrName, field: str, record_type: str, numbers_as_text: bool = True
) -> Column:
    """Parse the record array in ``field``; null unless the body is a valid object containing it.

    Missing keys become null and unknown keys are dropped. Non-object elements become null records
    at the same position. Only bodies that have such elements or are malformed are parsed again.
    Unquoted numbers keep their original text; pass ``numbers_as_text=False`` if the record has
    non-string fields.
    """
    json_text = _quote_numbers(as_column(body)) if numbers_as_text else body

    def parse_object(element: Column, masked_element: Column) -> Column:
        return F.when(masked_element.startswith("{"), F.from_json(element, record_type))

    # Blank out string values (not keys) so a string containing JSON is not mistaken for an object.
    masked = parse_typed_array(
        F.regexp_replace(body, _KEY_OR_STRING, "$1$2$2"), field, "string"
    )
    fallback = F.zip_with(
        parse_typed_array(json_text, field, "string"), masked, parse_object
    )
    return F.coalesce(parse_typed_array(json_text, field, record_type), fallback)


def parse_document_fields(body: ColumnOrName, schema: StructType) -> Column:
    """Parse a valid JSON body into a struct, reparsing it only on a field type mismatch."""
    schema_with_marker = (
        StructType(list(schema)).add(_FRAME_KEY, "boolean").toNullable()
    )

    def drop_marker(value: Column, marker: Column) -> Column:
        return F.when(
            marker[_FRAME_KEY], F.struct(*(value[c].alias(c) for c in schema.names))
        )

    fallback = F.when(is_valid_json(body), F.from_json(body, schema))
    return F.coalesce(
        _parse_json(body, f"struct<{schema_with_marker.toDDL()}>", drop_marker),
        fallback,
    )


def is_valid_json(body: ColumnOrName) -> Column:
    """Return true if the body is exactly one well-formed JSON value."""
    return _parse_json(body, "string", lambda _, marker: marker == _MARKER).eqNullSafe(
        True
    )


def parse_typed_array(body: ColumnOrName, field: str, element_type: str) -> Column:
    """Parse the array in ``field``; null if the body is invalid or any element has another type."""
    envelope_type = f"struct<`{field}`: array<{element_type}>, {_FRAME_KEY}: boolean>"
    return _parse_json(
        body,
        envelope_type,
        lambda value, marker: F.when(marker[_FRAME_KEY], value[field]),
    )


def _quote_numbers(body: Column) -> Column:
    # Scanning every string token is slow, so a cheap regex check rules out most bodies first.
    quoted = F.regexp_replace(body, _NEXT_REFORMATTED_NUMBER, '$1"$2"')
    return F.when(body.rlike(_REFORMATTED_NUMBER_SUFFIX), quoted).otherwise(body)


def _parse_json(
    body: ColumnOrName, value_type: str, extract: Callable[[Column, Column], Column]
) -> Column:
    wrapped = F.concat(F.lit(f'{{"{_FRAME_KEY}":['), body, F.lit(f",{_MARKER}]}}"))
    schema = f"{_FRAME_KEY} array<{value_type}>, _damage string"

    def unwrap(wrapper: Column) -> Column:
        values = wrapper[_FRAME_KEY]
        is_valid = wrapper["_damage"].isNull() & (F.size(values) == 2)
        return F.when(is_valid, extract(F.get(values, 0), F.get(values, 1)))

    # Bind the parsed wrapper to a lambda variable to avoid reparsing it on every reference.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )
