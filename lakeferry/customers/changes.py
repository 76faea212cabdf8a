"""Maintain the customer dimension and its history from a change data capture (CDC) feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.dimensions import targets
from lakeferry.dimensions.transforms import with_customer_labels
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.running import with_running_aggregates
from lakeferry.schemas import CUSTOMER_CHANGE, as_schema
from lakeferry.sources.parquet import scan_parquet, sink_parquet
from lakeferry.sources.stored_table import StoredTable

NOT_DELETED = "changetype != 'D'"

TRACKED_COLUMNS = ("geographykey", "maritalstatus", "emailaddress", "yearlyincome")


def snapshot_to_changes(extract: DataFrame) -> DataFrame:
    """Convert a snapshot to inserts with null timestamps, which sort before all real changes."""
    return extract.select(
        F.lit(None).cast("bigint").alias("changeid"),
        F.lit(None).cast("timestamp_ntz").alias("changedat"),
        F.lit("I").alias("changetype"),
        "*",
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each customer's latest change by timestamp and change ID, including deletes."""
    return latest_per_key(changes, ["customerkey"], ["changedat", "changeid"])


class LayeredChangeStore:
    """Merge-on-read store of each customer's latest change. Write cost scales with batch size.

    The first batch is the base, and each later batch is written as a small delta layer. Once
    ``max_layers`` is reached, the next batch compacts all layers into a new base. Deletes are kept
    as tombstones, so batches can arrive out of order or be replayed, and a stale change never
    restores a deleted customer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_layers: int = 32
    ) -> None:
        self._table = StoredTable(spark, path, f"{schema}, layer int", "layer")
        self._max_layers = max_layers

    def read(self) -> DataFrame:
        """Return each customer's latest change, deduplicating only keys found in a delta layer."""
        stored = self._table.read()
        base = stored.filter("layer = 0")
        deltas = stored.filter("layer > 0")
        changed_keys = deltas.select("customerkey").distinct()
        candidates = base.join(changed_keys, "customerkey", "left_semi").unionByName(
            deltas
        )
        unchanged = base.join(changed_keys, "customerkey", "left_anti")
        return unchanged.unionByName(get_latest_changes(candidates)).drop("layer")

    def stored_for(self, customer_keys: DataFrame) -> DataFrame:
        """Return the stored changes for the given keys, at most one per key and layer."""
        return (
            self._table.read()
            .join(customer_keys, "customerkey", "left_semi")
            .drop("layer")
        )

    def holds(self, batch: str) -> bool:
        """Return whether the batch was already added. Also completes any interrupted commit."""
        return batch in self._table.merged_batches()

    def add(self, batch: str, changes: DataFrame) -> None:
        """Add a named batch, skipping it if it was already added."""
        if self.holds(batch):
            return
        layer = len(self._table.folders())
        compacted_layers = range(0)
        changes = changes.select(*self._table.schema.names[:-1])
        if layer >= self._max_layers:
            changes = changes.union(self._table.read().drop("layer"))
            layer, compacted_layers = 0, range(layer)
        latest_changes = get_latest_changes(changes).withColumn("layer", F.lit(layer))
        self._table.rewrite([batch], latest_changes, compacted_layers)


class CurrentCustomers:
    """Current state of the customer dimension, backed by a `LayeredChangeStore`."""

    _SCHEMA = f"{CUSTOMER_CHANGE}, title string, fullname string, salarybucket string"

    def __init__(self, spark: SparkSession, path: str, max_layers: int = 32) -> None:
        self._layers = LayeredChangeStore(spark, path, self._SCHEMA, max_layers)

    def read(self) -> DataFrame:
        """Return the dimension with all merged changes applied."""
        return (
            self._layers.read()
            .filter(NOT_DELETED)
            .select(as_schema(targets.CUSTOMER_SCHEMA).names)
        )

    def start_from(self, extract: DataFrame) -> None:
        """Load the initial snapshot. Subsequent calls are no-ops."""
        self.merge("extract", snapshot_to_changes(extract))

    def merge(self, batch: str, changes: DataFrame) -> None:
        """Apply a named batch of inserts, updates and deletes."""
        self._layers.add(batch, with_customer_labels(changes))


def build_scd2_history(
    extract: DataFrame,
    changes: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tracked columns, with validity intervals.

    A change that alters no tracked column creates no version, and a delete only closes the current
    version. Timestamp ties are resolved by the highest change ID.
    """
    state = F.when(F.expr(NOT_DELETED), F.struct(*tracked_columns)).alias("state")
    change_feed = snapshot_to_changes(extract).unionByName(changes)
    events = latest_per_key(
        change_feed.select("customerkey", "changedat", "changeid", state),
        ["customerkey", "changedat"],
        ["changeid"],
    )
    window_keys = ["customerkey"], ["changedat"]
    events = with_running_aggregates(
        events, *window_keys, {"before": (F.max, F.struct("changedat", "state"))}
    )
    transitions = events.filter("NOT state <=> before.state").select(
        "customerkey", "changedat", "state"
    )
    has_state = F.col("state").isNotNull()
    transitions = with_running_aggregates(
        transitions, *window_keys, {"opened": (F.sum, has_state.cast("long"))}
    )

    # Emit two rows per transition: one closes the previous version, the other may open a new one.
    boundaries = transitions.withColumn("ahead", F.explode(F.lit([0, 1])))
    version_no = (F.coalesce("opened", F.lit(0)) + F.col("ahead")).cast("int")
    is_opening = (F.col("ahead") == 1) & has_state
    is_closing = F.col("ahead") == 0
    versions = boundaries.groupBy("customerkey", version_no.alias("version_no")).agg(
        F.max(F.when(is_opening, F.col("state"))).alias("state"),
        F.max(F.when(is_opening, F.col("changedat"))).alias("valid_from"),
        F.min(F.when(is_closing, F.col("changedat"))).alias("valid_to"),
    )
    return versions.filter(has_state).select(
        "customerkey",
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def publish_history(extract: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table with the output of `build_scd2_history`, and return it."""
    versions = build_scd2_history(extract, changes)
    sink_parquet(versions, path)
    return scan_parquet(extract.sparkSession, path, versions.schema)
