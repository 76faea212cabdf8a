"""Scratch space on shared storage, and intermediate results that survive executor loss.

All scratch directories are under ``spark.checkpoint.dir``. DataFrames are lazy and keep reading
from them after a function returns, so only directories created within `temporary_scratch` are
cleaned up. Set a retention policy on the checkpoint directory.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeferry.sources import files

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path accessible to all executors."""
    root = _temporary_root.get() or _shared_root(spark).rstrip("/")
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary directory that is deleted when the context exits."""
    temp_dir = scratch_dir(spark, "temporary")
    token = _temporary_root.set(temp_dir)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        files.remove_working_folder(spark, temp_dir)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics, so that it
    broadcasts the result only when it is small.
    """
    spark = df.sparkSession
    path = path or scratch_dir(spark, "rows")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed, path), observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes, and unpersist it when the context exits."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks run inside the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{Path(_single_machine_root().name).as_posix()}"


@functools.cache
def _single_machine_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lakeferry-", ignore_cleanup_errors=True)
