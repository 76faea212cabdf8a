"""Helpers for catalog tables and session-scoped temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Overwrite a catalog table with ``df`` and return the table.

    The location defaults to the table's standard directory in its database. The path is always
    passed explicitly, because a session without a persistent metastore would otherwise
    refuse to overwrite files from a previous run.
    """
    catalog = df.sparkSession.catalog
    if location is None:
        database, _, table = name.rpartition(".")
        database_uri = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        location = f"{database_uri}/{table.lower()}"
    df.write.saveAsTable(name, "parquet", "overwrite", path=location)
    return df.sparkSession.table(name)


def sql_over_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register DataFrames as temporary views and run a SQL statement against them.

    The views are session-scoped and replace existing views of the same name. Parameters are bound
    to the statement's ``:name`` markers as values and are never parsed as SQL.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
