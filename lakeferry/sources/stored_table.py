"""A partitioned Parquet dataset with incremental batch updates and crash recovery.

A commit stages its partitions once, in their final layout, in the dataset's hidden ``_journal``
directory, and then writes a commit plan. Whole partition directories are then swapped into place.
An interrupted swap is resumed until it succeeds. The dataset itself is readable by any Parquet
reader. Only one job may write to it at a time.

A job deletes only partitions that it wrote itself. Replaced partitions from earlier jobs remain
under ``_journal/changes`` and are never read, so set a retention policy on that directory.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.scratch import cached
from lakeferry.schemas import as_schema
from lakeferry.sources import files, parquet


class _CommitPlan(NamedTuple):
    """The batches in a commit and the partition directories it replaces."""

    batches: list[str]
    replaced: list[str]


class StoredTable:
    """The dataset at ``path``, partitioned by the month, day or layer column ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.partition_by = partition_by
        self._batches = CompletionLedger(spark, f"{path}/_journal/batches")
        self._appends = CompletionLedger(spark, f"{path}/_journal/appends")
        self._changes_path = f"{path}/_journal/changes"
        self._own_folders: set[str] = set()

    @classmethod
    def existing(cls, spark: SparkSession, path: str, partition_by: str) -> Self:
        """Open an existing dataset, merging the schemas of all its files."""
        data_schema = (
            spark.read.parquet(path, mergeSchema=True).drop(partition_by).schema
        )
        return cls(
            spark, path, f"{data_schema.toDDL()}, `{partition_by}` string", partition_by
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        if not self.folders():
            return parquet.empty_dataframe(self.spark, self.schema)
        return parquet.scan_parquet(self.spark, self.path, self.schema)

    def folders(self) -> set[str]:
        """Return the names of the partition directories."""
        return self._folders_in(self.path)

    def is_in(self, partitions: Collection[object]) -> Column:
        """Return a partition-pruning predicate for these values, which may include null."""
        column = F.col(self.partition_by)
        predicate = column.isin([value for value in partitions if value is not None])
        return predicate | column.isNull() if None in partitions else predicate

    def merged_batches(self) -> CompletionLedger:
        """Recover any interrupted commit, then return the ledger of merged batches."""
        self.recover()
        return self._batches

    def merge(
        self,
        batches: Sequence[str],
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        moving_keys: Sequence[str] = (),
        cache: bool = False,
    ) -> None:
        """Merge the changes from the given batches, unless they have already been merged.

        Only affected partitions are rewritten: ``combine`` receives the union of their rows and
        the changes, and returns their new contents. Pass the table's key columns as
        ``moving_keys`` if a change can move a row to another partition. ``combine`` then receives
        only the rows of changed keys, and the rest are copied without a shuffle.
        The changes are read several times, so set ``cache`` if they are expensive to compute.
        """
        ledger = self.merged_batches()
        already_merged = [batch for batch in batches if batch in ledger]
        if len(already_merged) == len(batches):
            return
        if already_merged:
            raise ValueError(
                f"the changes mix new batches with merged ones: {already_merged}"
            )
        if not self.folders():
            merged_df = combine(
                changes.unionByName(self.read(), allowMissingColumns=True)
            )
            self.rewrite(batches, self._clustered(merged_df), ())
            return
        with ExitStack() as stack:
            changes = stack.enter_context(cached(changes)) if cache else changes
            partitions, affected_df, unchanged_df = self._affected(changes, moving_keys)
            merged_df = combine(
                changes.unionByName(affected_df, allowMissingColumns=True)
            )
            self.rewrite(
                batches, self._clustered(merged_df).union(unchanged_df), partitions
            )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not in the target partitions, leaving existing files as is.

        Retrying with the same rows adds only those that an interrupted run did not write.
        """
        self.recover()
        if self.folders():
            existing_df = self.read().filter(self.is_in(self._partitions_of(df)))
            df = df.join(existing_df, list(keys), "left_anti")
        self._append(df)

    def append_batch(self, batch: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append a batch that shares no rows with others. Only a retry has to read the table."""
        if batch in self._appends:
            self.append_new(df, keys)
        else:
            self.recover()
            self._appends.record(batch)
            self._append(df)

    def rewrite(
        self,
        batches: Sequence[str],
        df: DataFrame,
        partitions: Collection[object],
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, add any new partitions and record the batches.

        Call `recover` before deriving ``df`` from this table.
        """
        partition_by = self.partition_by
        existing = self.folders()
        commit_dir = f"{self._changes_path}/{self._last_change() + 1}"
        writer = parquet.partitioned_writer(df, partition_by).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(f"{commit_dir}/new")
        replaced = existing & {
            parquet.partition_folder(partition_by, value) for value in partitions
        }
        written = self._folders_in(f"{commit_dir}/new")
        if conflicts := (written & existing) - replaced:
            raise ValueError(
                f"rows fall into partitions that were not read: {sorted(conflicts)}"
            )
        plan = _CommitPlan(list(batches), sorted(replaced))
        files.create_text(
            self.spark, f"{commit_dir}/plan.json", json.dumps(plan._asdict())
        )
        self._publish(commit_dir, plan)
        if replaced <= self._own_folders:
            files.remove_working_folder(self.spark, commit_dir)
        self._own_folders = (self._own_folders - replaced) | written

    def recover(self) -> None:
        """Complete the latest commit if its plan was saved but not fully applied."""
        commit_dir = f"{self._changes_path}/{self._last_change()}"
        if files.exists(self.spark, f"{commit_dir}/plan.json"):
            plan = _CommitPlan(
                **json.loads(files.read_text(self.spark, f"{commit_dir}/plan.json"))
            )
            if not all(batch in self._batches for batch in plan.batches):
                self._publish(commit_dir, plan)

    def _publish(self, commit_dir: str, plan: _CommitPlan) -> None:
        old_dir = f"{commit_dir}/old"
        new_dir = f"{commit_dir}/new"
        files.move_folders(
            self.spark,
            set(plan.replaced) - self._folders_in(old_dir),
            self.path,
            old_dir,
        )
        files.move_folders(self.spark, self._folders_in(new_dir), new_dir, self.path)
        self._batches.record(*plan.batches)

    def _last_change(self) -> int:
        return max(map(int, files.names(self.spark, self._changes_path)), default=0)

    def _affected(
        self, changes: DataFrame, moving_keys: Sequence[str]
    ) -> tuple[set[object], DataFrame, DataFrame]:
        """Return the affected partitions, their rows that may change, and their remaining rows."""
        stored_df = self.read()
        if not moving_keys:
            partitions = self._partitions_of(changes)
            return (
                partitions,
                stored_df.filter(self.is_in(partitions)),
                stored_df.limit(0),
            )
        keys_df = changes.select(
            *(F.col(key).alias(f"_{key}") for key in moving_keys)
        ).distinct()
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_{key}")) for key in moving_keys
        ]
        matched_df = stored_df.join(keys_df, join_condition, "left_semi").select(
            self.partition_by
        )
        partitions = self._partitions_of(
            matched_df.union(changes.select(self.partition_by))
        )
        pruned_df = stored_df.filter(self.is_in(partitions))
        return (
            partitions,
            pruned_df.join(keys_df, join_condition, "left_semi"),
            pruned_df.join(keys_df, join_condition, "left_anti"),
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).hint("rebalance", self.partition_by)

    def _append(self, df: DataFrame) -> None:
        self._clustered(df).write.parquet(
            self.path,
            mode="append",
            partitionBy=self.partition_by,
            compression="snappy",
        )

    def _partitions_of(self, df: DataFrame) -> set[object]:
        return {value for (value,) in df.select(self.partition_by).distinct().collect()}

    def _folders_in(self, path: str) -> set[str]:
        prefix = f"{self.partition_by}="
        return {
            name for name in files.names(self.spark, path) if name.startswith(prefix)
        }
