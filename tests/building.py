"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lakeferry import schemas


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = schemas.as_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_sale(
    order_number: str, date_key: int | None, amount: object = 1, **columns: object
) -> dict:
    """Build a sales row loaded on time in July 2020. ``columns`` overrides the defaults."""
    defaults = {
        "salesorderlinenumber": 1,
        "customerkey": 1,
        "productkey": 1,
        "orderquantity": 1,
    }
    load_metadata = {"filemonth": "202007", "loadedat": datetime(2020, 7, 15)}
    order_fields = {
        "salesordernumber": order_number,
        "orderdatekey": date_key,
        "salesamount": amount,
    }
    return defaults | load_metadata | order_fields | columns


def customer(key: int, **columns: object) -> dict:
    """Build a customer row that qualifies for sales totals. ``columns`` overrides the defaults."""
    name_fields = {"firstname": "Ana", "middlename": "B", "lastname": f"Case{key}"}
    return (
        {"customerkey": key, "gender": "F", "yearlyincome": 50_000}
        | name_fields
        | columns
    )


def make_case_payload(*records: object) -> str:
    """Serialize records as a case feed JSON payload."""
    return json.dumps({"raw_data": records}, indent=1)


def dump(file_name: str, dumped_at: str, *records: object) -> dict:
    """Build a row for the case dumps table."""
    timestamp = datetime.fromisoformat(dumped_at)
    return {
        "file_name": file_name,
        "dumped_at": timestamp,
        "body": make_case_payload(*records),
    }


def make_response(
    response_id: int, url: str, status_code: int | None, body: str | None, day: int = 1
) -> dict:
    """Build a recorded case API response fetched on the given day of June 2020."""
    response_fields = {
        "status_code": status_code,
        "body": body,
        "fetched_at": datetime(2020, 6, day),
    }
    return {"response_id": response_id, "url": url} | response_fields
