"""Persisted sales tables that are updated incrementally, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.dates import to_month_key
from lakeferry.functions.numbers import money_sum
from lakeferry.operators.latest import latest_per_key
from lakeferry.sales.facts import dated_sales
from lakeferry.sales.monthly import totals_by_key
from lakeferry.schemas import MONEY_TOTAL, SALES
from lakeferry.sources.stored_table import StoredTable

ORDER_LINE = ("salesordernumber", "salesorderlinenumber")


class OrderMonthTotals:
    """Totals per order month and customer. Late-arriving rows count toward their order month."""

    _SCHEMA = f"""
        month_key string, customerkey bigint, row_count bigint, total_sales {MONEY_TOTAL},
        late_rows bigint, last_filemonth string
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self._SCHEMA, "month_key")

    def read(self) -> DataFrame:
        """Return the totals of all files merged so far."""
        return self._table.read()

    def merge(self, sales: DataFrame) -> list[str]:
        """Merge the unprocessed monthly files in ``sales`` and return their ``filemonth`` values.

        Each ``filemonth`` is one batch and must be passed in full. The merge is idempotent per
        batch and rewrites only the affected order month partitions.
        """
        input_batches = {
            month for (month,) in sales.select("filemonth").distinct().collect()
        }
        new_batches = sorted(input_batches - self._table.merged_batches().names())
        new_sales = dated_sales(sales.filter(F.col("filemonth").isin(new_batches)))
        late_rows = F.when(
            F.col("filemonth") > F.col("month_key"), F.col("row_count")
        ).otherwise(0)
        changes = totals_by_key(new_sales, ["filemonth"]).withColumns(
            {"late_rows": late_rows, "last_filemonth": F.col("filemonth")}
        )
        self._table.merge(new_batches, changes, _merge_totals, cache=True)
        return new_batches


class CurrentOrderLines:
    """The sales fact table, deduplicated to the latest record per order line.

    Lines are partitioned by the month they were first loaded. Corrections arrive soon after, so a
    batch rewrites a few recent partitions and reads only the key columns of the others.
    """

    _SCHEMA = f"{SALES}, first_loadedat timestamp_ntz, first_month string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self._SCHEMA, "first_month")

    def read(self) -> DataFrame:
        """Return each line's latest record, with its first load time as ``first_loadedat``."""
        return self._table.read().drop("first_month")

    def upsert(self, batch_id: str, updates: DataFrame) -> None:
        """Insert new order lines and replace older records. Batches can be applied in any order."""
        lines = updates.withColumns(
            {
                "first_loadedat": F.col("loadedat"),
                "first_month": to_month_key("loadedat"),
            }
        )
        self._table.merge(
            [batch_id], lines, _deduplicate_order_lines, moving_keys=ORDER_LINE
        )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("month_key", "customerkey").agg(
        F.sum("row_count").alias("row_count"),
        money_sum("total_sales").alias("total_sales"),
        F.sum("late_rows").alias("late_rows"),
        F.max("last_filemonth").alias("last_filemonth"),
    )


def _deduplicate_order_lines(rows: DataFrame) -> DataFrame:
    lines = latest_per_key(
        rows, ORDER_LINE, ["loadedat"], first_loadedat=F.min("first_loadedat")
    )
    return lines.withColumn("first_month", to_month_key("first_loadedat"))
