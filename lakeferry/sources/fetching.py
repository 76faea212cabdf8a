"""Fetch URLs in parallel on the executors, throttled to avoid overloading the server."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.plans.scratch import materialize_measured
from lakeferry.sources import http

# Serialize the http module with the task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(http)

_PAGE_SCHEMA = (
    "url string, attempts int, succeeded boolean, status_code int, body string"
)
_PAGE_TYPES = (pa.string(), pa.int32(), pa.bool_(), pa.int32(), pa.string())


def fetch_payloads(
    requests: DataFrame,
    transport: http.Transport = http.http_get,
    limits: http.FetchLimits = http.FetchLimits(),
    strict: bool = False,
    path: str | None = None,
) -> DataFrame:
    """Fetch each distinct ``url``, retrying until it succeeds or reaches the attempt limit.

    The result has one `http.Page` per URL. It is materialized (at ``path``, if given), so reusing
    it does not refetch. Each of the ``max_in_flight`` tasks sends one request at a time.
    A retried task repeats its requests, so they must be free of side effects.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(zip(http.Page._fields, _PAGE_TYPES, strict=True))
        partition_requests = (
            request for batch in batches for request in batch.to_pylist()
        )
        for page in http.fetch_sequentially(partition_requests, transport, limits):
            yield pa.RecordBatch.from_pylist([page._asdict()], schema)

    unique_requests = requests.dropDuplicates(["url"]).repartition(
        limits.max_in_flight, "url"
    )
    pages, failures = materialize_measured(
        unique_requests.mapInArrow(fetch_partition, _PAGE_SCHEMA),
        path,
        count=F.count_if(~F.col("succeeded")),
        example=F.min(F.when(~F.col("succeeded"), F.col("url"))),
    )
    if strict and failures["count"]:
        raise http.FetchFailed(
            f"{failures['count']} urls failed, such as {failures['example']}"
        )
    return pages
