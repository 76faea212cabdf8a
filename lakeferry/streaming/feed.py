"""Poll a live web feed and store each new page version once."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.cases.records import RECORDS_FIELD
from lakeferry.functions.dates import to_month_key, timestamp_ntz_literal
from lakeferry.functions.envelopes import parse_typed_array
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize_measured
from lakeferry.schemas import API_RESPONSE
from lakeferry.sources import http
from lakeferry.sources.fetching import fetch_payloads
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.runner import StreamJob

log = logging.getLogger(__name__)

_ORDER_COLUMNS = ["fetched_at", "response_id"]
_RESPONSE_KEY_COLUMNS = ["url", *_ORDER_COLUMNS]


class PageVersionStream(StreamJob):
    """Stores a page whenever a valid response differs from the last stored version of its URL.

    Responses come live from `poll` or prerecorded through `start`, and must arrive in fetch order
    either way. Error responses and bodies without a records array are skipped.
    """

    input_schema = API_RESPONSE

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{API_RESPONSE}, digest string, fetch_month string"
        super().__init__(StoredTable(spark, path, schema, "fetch_month"))

    def read(self) -> DataFrame:
        return self.table.read().drop("fetch_month")

    def poll(
        self,
        requests: DataFrame,
        interval: str | None = None,
        transport: http.Transport = http.http_get,
        limits: http.FetchLimits = http.FetchLimits(),
    ) -> StreamingQuery:
        """Fetch all ``requests`` at an ``interval`` such as ``5 minutes``, or once if omitted.

        Polls never overlap, so the fetch limits hold across them.
        """

        def fetch_and_store(_: DataFrame, batch_id: int) -> None:
            pages = fetch_payloads(requests, transport, limits)
            now = timestamp_ntz_literal(
                datetime.now(UTC).replace(tzinfo=None).isoformat()
            )
            metadata_columns = {
                "fetched_at": now,
                "response_id": F.lit(batch_id).cast("long"),
            }
            self.apply(f"poll-{batch_id}", pages.withColumns(metadata_columns))

        trigger_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self._run(trigger_df, fetch_and_store, "polls", interval)

    def apply(self, batch: str, df: DataFrame) -> None:
        has_records = parse_typed_array("body", RECORDS_FIELD, "string").isNotNull()
        is_valid = (F.col("status_code") < http.FIRST_ERROR_STATUS) & has_records
        responses, metrics = materialize_measured(
            df.select(
                *_RESPONSE_KEY_COLUMNS,
                F.when(is_valid, F.sha2("body", 256)).alias("digest"),
            ),
            failed=F.count_if(F.col("digest").isNull()),
        )
        if metrics["failed"]:
            log.warning("%d answers of %s were unusable", metrics["failed"], batch)
        stored_df = (
            self.table.read()
            .select(*responses.columns)
            .join(responses, _RESPONSE_KEY_COLUMNS, "left_anti")
        )
        history = latest_per_key(stored_df, ["url"], _ORDER_COLUMNS).union(
            responses.dropna(subset="digest")
        )
        aggregates = {"previous": (F.max, F.struct(*_ORDER_COLUMNS, "digest"))}
        with_previous_df = with_running_aggregates(
            history, ["url"], _ORDER_COLUMNS, aggregates
        )
        versions = with_previous_df.filter("NOT digest <=> previous.digest").drop(
            "previous"
        )
        changed_df = df.join(versions, _RESPONSE_KEY_COLUMNS).withColumn(
            "fetch_month", to_month_key("fetched_at")
        )
        self.table.append_new(changed_df, _RESPONSE_KEY_COLUMNS)
