"""Streaming jobs for incoming sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key
from lakeferry.functions.numbers import money_sum
from lakeferry.functions.people import full_name
from lakeferry.sales.facts import customer_qualifies
from lakeferry.sales.incremental import ORDER_LINE
from lakeferry.sales.monthly import totals_by_key
from lakeferry.schemas import MONEY_TOTAL, SALES
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.runner import StreamJob


class MonthlySalesStream(StreamJob):
    """Maintains monthly totals for qualifying customers, updating only the affected partitions."""

    input_schema = SALES

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame) -> None:
        schema = f"""
            month_key string, customerkey bigint, full_name string, row_count bigint,
            total_sales {MONEY_TOTAL}
        """
        super().__init__(StoredTable(spark, path, schema, "month_key"))
        qualifying_df = customers.filter(customer_qualifies())
        self._names = qualifying_df.select(
            "customerkey", full_name().alias("full_name")
        ).distinct()

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        totals = totals_by_key(batch_df).join(self._names, "customerkey")
        self.table.merge([batch_name], totals, _aggregate_totals, cache=True)


class SalesLandingStream(StreamJob):
    """Appends deduplicated sales records, regardless of how late the duplicates arrive.

    Duplicates share a load timestamp, so each batch is checked only against keys in its own
    ``load_month`` partitions. This avoids an unbounded state store with one entry per record.
    """

    input_schema = SALES

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            StoredTable(spark, path, f"{SALES}, load_month string", "load_month")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("load_month")

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        deduplicated_df = batch_df.withColumn(
            "load_month", to_month_key("loadedat")
        ).distinct()
        self.table.append_new(deduplicated_df, [*ORDER_LINE, "loadedat"])


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("month_key", "customerkey", "full_name").agg(
        F.sum("row_count").alias("row_count"),
        money_sum("total_sales").alias("total_sales"),
    )
