"""Jobs that refresh the warehouse's dimensions from the staging zone."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.dimensions import targets
from lakeferry.dimensions.transforms import (
    dim_account,
    dim_customer,
    dim_employee,
    dim_product,
)
from lakeferry.operators.conform import (
    conform_to_schema,
    find_length_violations,
    split_conforming,
)
from lakeferry.plans.ledger import CompletionLedger
from lakeferry.plans.scratch import materialize
from lakeferry.plans.steps import run_steps
from lakeferry.sources.catalog import replace_table
from lakeferry.sources.parquet import scan_parquet, sink_parquet
from lakeferry.sources.tables import read_table
from lakeferry.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """Configuration for loading the extract ``stg_<name>`` into the table ``dim_<name>``."""

    name: str
    transform: Callable[[DataFrame], DataFrame]
    target: str
    kept_in_catalog: bool = True

    @property
    def key(self) -> str:
        return f"{self.name}key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    def read_extract(self, spark: SparkSession, staging_root: str) -> DataFrame:
        return read_table(spark, staging_root, f"stg_{self.name}")


CUSTOMER = Dimension("customer", dim_customer, targets.CUSTOMER_SCHEMA)
EMPLOYEE = Dimension("employee", dim_employee, targets.EMPLOYEE_SCHEMA)
ACCOUNT = Dimension(
    "account", dim_account, targets.ACCOUNT_SCHEMA, kept_in_catalog=False
)
PRODUCT = Dimension("product", dim_product, targets.PRODUCT_SCHEMA)

LOAD_ORDER = (CUSTOMER, EMPLOYEE, ACCOUNT, PRODUCT)


def load_dimension(
    spark: SparkSession,
    dimension: Dimension,
    staging_root: str,
    warehouse: Warehouse,
    catalog_root: str | None = None,
    declared_types: bool = False,
) -> None:
    """Overwrite a warehouse dimension with its transformed extract.

    Dimensions that lake users also query are first saved as the catalog table ``dim_<name>_tgt``,
    with files under ``catalog_root`` if given, and are published from there.

    With ``declared_types``, a missing table is created with the lengths and types of the
    dimension's ``target`` schema, and any nonconforming value fails the load.
    """
    df = dimension.transform(dimension.read_extract(spark, staging_root))
    if dimension.kept_in_catalog:
        table_name = f"{dimension.table}_tgt"
        df = replace_table(
            df, table_name, catalog_root and f"{catalog_root}/{table_name}"
        )
    if declared_types:
        # Materialize first so a schema violation fails the load before the table is modified.
        df = materialize(conform_to_schema(df, dimension.target))
        warehouse.declare(dimension.table, dimension.target)
    warehouse.overwrite(df, dimension.table)


def refresh_dimensions(
    spark: SparkSession,
    staging_root: str,
    warehouse: Warehouse,
    run_dir: str,
    catalog_root: str | None = None,
    stop_after: str | None = None,
    declared_types: bool = False,
) -> None:
    """Load the customer, employee, account and product dimensions, in that order.

    ``run_dir`` identifies the run. Rerunning with the same directory resumes after the last
    completed load, whether the job failed, was killed or ended early because of ``stop_after``.
    """
    steps = {
        dimension.name: partial(
            load_dimension,
            spark,
            dimension,
            staging_root,
            warehouse,
            catalog_root,
            declared_types,
        )
        for dimension in LOAD_ORDER
    }
    run_steps(steps, CompletionLedger(spark, run_dir), stop_after)


def publish_conforming(
    rows: DataFrame, target: str, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write and return the rows that conform to the target schema, and quarantine the rest.

    ``target`` is a DDL string such as ``key bigint, name varchar(50)``, matched by position.
    """
    valid_df, rejected_df = split_conforming(rows, target)
    sink_parquet(rejected_df, quarantine_dir)
    sink_parquet(valid_df, output_dir)
    return scan_parquet(rows.sparkSession, output_dir, valid_df.schema)


def find_overlong_values(spark: SparkSession, staging_root: str) -> DataFrame:
    """Find staged values that exceed their warehouse column's length, as a pre-load check."""
    violations = (
        find_length_violations(
            dimension.read_extract(spark, staging_root), dimension.key, dimension.target
        ).select(F.lit(dimension.name).alias("dimension"), "*")
        for dimension in (CUSTOMER, EMPLOYEE, PRODUCT)
    )
    return reduce(DataFrame.union, violations)
