"""Helpers for small control files and listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, *folders: str) -> None:
    """Raise ValueError if any directory equals or is nested inside another."""
    paths = (f"{qualified(spark, folder).rstrip('/')}/" for folder in folders)
    for inner, outer in permutations(paths, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must not lie within {outer}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def names(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return set()
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def move_folders(
    spark: SparkSession, folders: Iterable[str], source: str, target: str
) -> None:
    """Move each named directory with a single rename. None may already exist in ``target``."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path)
    for name in sorted(folders):
        if not file_system.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {source}/{name} to {target}")


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory. Use only on one this run created and populated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    # Use the session's Hadoop configuration, which includes storage keys set through spark.conf.
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
