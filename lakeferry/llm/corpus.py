"""Shared definitions for the corpus operators: word boundaries, document keys and table readers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.joins import HOT_KEY_ROWS_SETTING, skew_join
from lakeferry.sources.parquet import scan_parquet
from lakeferry.sources.tables import table_path

WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_SCHEMA = "key struct<doc_id: bigint, variant: bigint>"

_COPIES_PER_BATCH = 500

_SPARK_CONF = {
    # Without this, shuffle files remain until the next garbage collection, and a job that
    # shuffles the corpus twice needs disk space for both copies.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Without this, AQE never splits skewed partitions in a join followed by deduplication.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Joined rows can contain a full text, so it takes far fewer than usual to overload a task.
    HOT_KEY_ROWS_SETTING: "200",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return scan_parquet(spark, table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and a ``quality`` of 0 or 1."""
    return scan_parquet(spark, table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a null-safe join ``key`` that sorts by id and distinguishes texts with the same id."""
    return F.struct(document_id(), F.xxhash64(text_or_empty()).alias("variant")).alias(
        "key"
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and nest its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` in ``keys``, spreading hot keys across tasks."""
    matched = corpus_join(
        pack_rows_with_key(docs), keys.select("key").distinct(), ["key"], "left_semi"
    )
    return matched.dropDuplicates(["key"]).select("row.*")


def repeat_rows(df: DataFrame, max_copies: int | None) -> DataFrame:
    """Replicate each row ``copies`` times (must be positive), adding a zero-based ``copy`` index.

    Copies are generated in batches of bounded size. If ``max_copies`` exceeds one batch, the
    batches are first repartitioned by ``key`` and start index to spread them across tasks.
    """
    batch_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_BATCH))
    batches = df.withColumn("first", F.explode(batch_starts))
    if (max_copies or 0) > _COPIES_PER_BATCH:
        # Without an explicit count, AQE would coalesce the partitions while they are still small.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.repartition(num_partitions, "key", "first")
    last = F.least(F.col("first") + _COPIES_PER_BATCH, "copies") - 1
    return batches.withColumn("copy", F.explode(F.sequence("first", last))).drop(
        "copies", "first"
    )


def corpus_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two corpus-scale DataFrames, handling skewed keys on the left side."""
    with corpus_settings(left.sparkSession):
        return skew_join(left, right.hint("merge"), on, how)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow, one-row-per-text DataFrame to avoid sorting texts."""
    return df.hint("shuffle_hash")


def is_held_out(num_folds: int = 5) -> Column:
    """Return true for ids in the holdout fold (1 of ``num_folds``), which no model may train on."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


@contextmanager
def corpus_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark defaults for full-text workloads, keeping the caller's overrides."""
    defaults = {
        name: value
        for name, value in _SPARK_CONF.items()
        if not spark.conf.get(name, None)
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)
