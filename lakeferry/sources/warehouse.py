"""The warehouse interface used by the jobs, and an implementation backed by the Spark catalog."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.filters import KeyRanges
from lakeferry.plans.scratch import materialize
from lakeferry.schemas import as_schema
from lakeferry.sources.catalog import replace_table

# The catalog moves partition columns to the end, so store the declared order as a table property.
_COLUMN_ORDER_PROPERTY = "lakeferry.columns"


class Warehouse(Protocol):
    """Interface for reading and writing warehouse tables.

    Writes match columns by name, case-insensitively, and create the table if it does not exist.
    """

    def qualified(self, table: str) -> str:
        """Return the qualified table name for use in SQL statements."""

    def read(
        self,
        table: str,
        split_on: str | Sequence[str] = (),
        within: KeyRanges | None = None,
    ) -> DataFrame:
        """Read all rows, or those ``within`` the key ranges, with columns in declared order.

        ``split_on`` names an integer column used to partition a large read. Additional columns
        subdivide the rows of skewed values.
        """

    def query(self, statement: str) -> DataFrame:
        """Run a query in the warehouse, using its native SQL dialect, and return the result."""

    def declare(self, table: str, columns: str, replaced_by: str | None = None) -> None:
        """Create an empty table from DDL like ``key int, name varchar(50)``, unless it exists.

        ``replaced_by`` names the column that `replace_where` will be called with.
        """

    def create(self, df: DataFrame, table: str) -> None:
        """Create the table from ``df``, unless it exists.

        Unlike the other writes, this one does not guard against duplicates from task retries.
        """

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace all rows. A declared table keeps its column types."""

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows. Not idempotent: appending the same rows again creates duplicates."""

    def replace_where(self, df: DataFrame, table: str, column: str, value: str) -> None:
        """Replace rows where ``column`` equals ``value``. Every row of ``df`` must match too."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse of Parquet tables in one database of the Spark catalog."""

    spark: SparkSession
    database: str

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

    def read(
        self,
        table: str,
        split_on: str | Sequence[str] = (),
        within: KeyRanges | None = None,
    ) -> DataFrame:
        df = self.spark.table(self.qualified(table)).select(
            self._declared_order(table) or "*"
        )
        return df.filter(within.condition()) if within else df

    def query(self, statement: str) -> DataFrame:
        return self.spark.sql(statement)

    def declare(self, table: str, columns: str, replaced_by: str | None = None) -> None:
        partition_clause = f"PARTITIONED BY (`{replaced_by}`)" if replaced_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) USING parquet "
            f"{partition_clause} TBLPROPERTIES ('{_COLUMN_ORDER_PROPERTY}' = :names)",
            args={"names": json.dumps(as_schema(columns).names)},
        )

    def create(self, df: DataFrame, table: str) -> None:
        df.write.saveAsTable(self.qualified(table), "parquet", "ignore")

    def overwrite(self, df: DataFrame, table: str) -> None:
        if self.spark.catalog.tableExists(
            self.qualified(table)
        ) and self._declared_order(table):
            self._insert(df, table, overwrite=True)
        else:
            replace_table(df, self.qualified(table))

    def append(self, df: DataFrame, table: str) -> None:
        self.declare(table, df.schema.toNullable().toDDL())
        self._insert(df, table)

    def replace_where(self, df: DataFrame, table: str, column: str, value: str) -> None:
        self.declare(table, df.schema.toNullable().toDDL(), replaced_by=column)
        columns = self.spark.catalog.listColumns(self.qualified(table))
        if [col.name.lower() for col in columns if col.isPartition] == [column.lower()]:
            self.spark.sql(
                f"INSERT OVERWRITE {self.qualified(table)} PARTITION (`{column}` = :value) "
                "SELECT * FROM {rows}",
                args={"value": value},
                rows=df.select(*(col.name for col in columns if not col.isPartition)),
            )
        else:
            # The table is not partitioned by this column alone, so it needs a full rewrite.
            unchanged_df = self.read(table).filter(~F.col(column).eqNullSafe(value))
            self._insert(
                materialize(unchanged_df.unionByName(df)), table, overwrite=True
            )

    def _insert(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        name = self.qualified(table)
        df.select(*self.spark.table(name).columns).write.insertInto(name, overwrite)

    def _declared_order(self, table: str) -> list[str]:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )
        return json.loads(properties.get(_COLUMN_ORDER_PROPERTY, "[]"))
