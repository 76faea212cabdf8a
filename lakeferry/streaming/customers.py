"""A streaming job that incrementally aggregates customer changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.customers.changes import (
    NOT_DELETED,
    LayeredChangeStore,
    snapshot_to_changes,
    get_latest_changes,
)
from lakeferry.functions.numbers import money_sum
from lakeferry.functions.people import salary_bucket
from lakeferry.plans.scratch import cached
from lakeferry.schemas import CUSTOMER_CHANGE, MONEY, MONEY_TOTAL
from lakeferry.sources.stored_table import StoredTable
from lakeferry.streaming.runner import StreamJob

# Change columns needed for the totals. The ordering columns must come first.
_CHANGE_COLUMNS = (
    "changedat",
    "changeid",
    "changetype",
    "geographykey",
    "yearlyincome",
)

_CUSTOMER_STATE_SCHEMA = f"""
    customerkey bigint, changedat timestamp_ntz, changeid bigint, changetype string,
    geographykey bigint, yearlyincome {MONEY}
"""

_TOTALS_SCHEMA = f"""
    salary_bucket string, geographykey bigint, customer_count bigint, total_income {MONEY_TOTAL},
    known_incomes bigint
"""


class SalaryBandStream(StreamJob):
    """Incrementally maintains customer counts and total income by salary band and geography.

    Each batch looks up its customers' latest stored changes, subtracts the old values from the
    totals and adds the new ones. Lookup cost scales with customer count, not with history length.
    """

    input_schema = CUSTOMER_CHANGE

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(StoredTable(spark, path, _TOTALS_SCHEMA, "salary_bucket"))
        self._known = LayeredChangeStore(
            spark, f"{path}/_journal/customers", _CUSTOMER_STATE_SCHEMA
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the totals from the base customer snapshot. Later calls are no-ops."""
        self.apply("extract", snapshot_to_changes(snapshot))

    def read(self) -> DataFrame:
        return self.table.read().drop("known_incomes")

    def apply(self, batch: str, df: DataFrame) -> None:
        if self._known.holds(batch):
            return
        with cached(
            get_latest_changes(df.select("customerkey", *_CHANGE_COLUMNS))
        ) as changes:
            deltas = _compute_deltas(self._known.stored_for(changes), changes)
            self.table.merge([batch], deltas, _finalize_totals, cache=True)
            self._known.add(batch, changes)


def _compute_deltas(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute signed deltas to the totals from the stored customer state and new changes."""
    change = F.struct(*_CHANGE_COLUMNS)
    combined_df = stored_df.withColumn("is_known", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    states = combined_df.groupBy("customerkey").agg(
        F.max(F.when(F.col("is_known"), change)).alias("before"),
        F.max(change).alias("after"),
    )
    state_by_sign = F.create_map(F.lit(-1), "before", F.lit(1), "after")
    signed_states = states.select(
        F.explode(state_by_sign).alias("sign", "state")
    ).select("sign", "state.*")
    sign = F.col("sign")
    income = F.col("yearlyincome")
    deltas = signed_states.filter(NOT_DELETED).select(
        salary_bucket(income).alias("salary_bucket"),
        "geographykey",
        sign.alias("customer_count"),
        (income * sign).alias("total_income"),
        F.when(income.isNotNull(), sign).alias("known_incomes"),
    )
    return _aggregate_totals(deltas)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("salary_bucket", "geographykey").agg(
        F.sum("customer_count").alias("customer_count"),
        money_sum("total_income").alias("total_income"),
        F.sum("known_incomes").alias("known_incomes"),
    )


def _finalize_totals(totals: DataFrame) -> DataFrame:
    income = F.when(F.col("known_incomes") > 0, F.col("total_income"))
    return (
        _aggregate_totals(totals)
        .filter("customer_count > 0")
        .withColumn("total_income", income)
    )
