"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import table
from tests.comparing import collect_rows


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts with sequential IDs starting at zero."""
    return table(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(collect_rows(df.select("doc_id", *columns)), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def generate_unique_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a negligible probability of collision."""
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]
