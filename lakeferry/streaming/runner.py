"""Shared source, sink and checkpoint handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lakeferry.plans.scratch import temporary_scratch
from lakeferry.sources.stored_table import StoredTable


class StreamJob(ABC):
    """Base class for jobs that stream files from a directory into a stored table.

    The checkpoint is stored inside the table directory to keep the two in sync. On restart,
    Spark replays the unfinished micro-batch with the same batch ID. Scratch data is released
    at the end of each micro-batch.
    """

    input_schema: str

    def __init__(self, table: StoredTable) -> None:
        self.table = table

    @property
    def spark(self) -> SparkSession:
        return self.table.spark

    def read(self) -> DataFrame:
        """Return the current contents of the target table."""
        return self.table.read()

    def stream(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Build the streaming DataFrame. Defaults to reading Parquet with ``input_schema``."""
        return reader.schema(self.input_schema).parquet(input_dir)

    @abstractmethod
    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        """Apply a named micro-batch to the table. Must be idempotent."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        max_files: int = 10_000,
    ) -> StreamingQuery:
        """Poll for files at an interval such as ``1 minute``, or use ``availableNow`` if unset."""
        stream_df = self.stream(
            self.spark.readStream.option("maxFilesPerTrigger", max_files), input_dir
        )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(f"stream-{batch_id}", batch_df)

        return self._run(stream_df, apply_batch, "checkpoint", trigger_interval)

    def _run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        checkpoint_name: str,
        trigger_interval: str | None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.spark):
                batch_handler(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.table.path}/_journal/{checkpoint_name}"
        )
