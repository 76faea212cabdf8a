"""Access to the raw input tables that the queries read."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.schemas import RAW_TABLES
from lakeferry.sources.parquet import scan_parquet


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), RAW_TABLES[name])
