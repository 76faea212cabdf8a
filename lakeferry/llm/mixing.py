"""Mix sources to target weights using Sainte-Laguë apportionment, without Python UDFs.

1. Split a word budget across sources by weight. Each target is capped at ``max_repeats`` times the
   source size, and the excess is redistributed to the other sources by weight.
2. Divide the budget into equal-sized blocks and allocate them to sources by highest quotient.
3. Hash-partition each source into shards of bounded size and allocate its blocks the same way.
4. Arrange each shard's documents in a ring in seeded random order, and read its quota of blocks
   from a seeded offset. Because the order is random, contiguous blocks are as unbiased as scattered
   ones. They split at most two documents, and no document repeats until all have been sampled.

Sources and shards stay in DataFrames throughout, so there is no limit on their number.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.corpus import (
    WORD_PATTERN,
    corpus_join,
    document_key,
    pack_rows_with_key,
    repeat_rows,
    text_or_empty,
)
from lakeferry.operators.joins import skew_join
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize, materialize_measured

_BLOCKS_IN_LEAST_TARGET = 200


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling granularity of a data mix.

    ``budget`` is the output size as a multiple of the corpus word count. The block size is
    ``block_words``, reduced if the smallest target would otherwise be off by more than about 0.5%.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 1_024
    shard_documents: int = 1_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_documents) < 1
        ):
            raise ValueError(
                "the budget must not be negative and all sizes must be positive"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select(_source()).distinct().withColumn("unnamed", F.isnull("source"))
    )
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], {"place": (F.sum, F.lit(1))}
    )
    cycle_index = (F.coalesce("place", F.lit(0)) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how much of each document to sample, given weights per ``source``.

    Each row has its ``key``, ``doc_id`` and ``source``; its ``size`` in words; its source's
    ``source_size`` and ``target``; ``taken``, the sampled word count including repeats; and
    ``copies``, which rounds that to whole documents. Null is treated as a regular source. Sources
    without a positive weight and texts without words are not sampled. If a source has multiple
    weights, the maximum is used. Duplicate rows count as separate documents. The result is
    deterministic regardless of input partitioning.
    """
    doc_sizes = _compute_document_sizes(docs)
    sources, max_source_rows = _compute_source_quotas(doc_sizes, weights, rules)

    row_hash = F.xxhash64(F.lit(rules.seed), "key").bitwiseXOR(F.col("copy"))
    shard_window = Window.partitionBy("origin", "shard").orderBy(
        F.xxhash64(row_hash), "key"
    )
    cumulative_size = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_docs = materialize(
        skew_join(
            doc_sizes,
            sources.select("origin", "shards"),
            ["origin"],
            "inner",
            max_source_rows,
        )
        .withColumn("shard", F.pmod(row_hash, F.col("shards")))
        .select(
            "key",
            "origin",
            "shard",
            "size",
            (cumulative_size - F.col("size")).alias("position"),
        )
    )
    shards = sharded_docs.groupBy("origin", "shard").agg(F.sum("size").alias("ring"))
    shards = materialize(
        skew_join(shards, sources, ["origin"], "inner", max_source_rows)
    )
    share = F.col("ring") / F.greatest("source_size", F.lit(1))
    quotas = apportion(
        shards, ["origin"], "shard", share, F.col("blocks"), F.col("shards")
    )

    ring_size = F.greatest("ring", F.lit(1))
    block_size = F.col("block_words")
    start = block_size * F.pmod(
        F.xxhash64(F.lit(rules.seed), "origin", "shard"), F.ceil(ring_size / block_size)
    )
    length = F.least(F.col("seats") * block_size, rules.max_repeats * F.col("ring"))
    sample_ranges = materialize(
        quotas.withColumns({"ring": ring_size, "start": start, "stop": start + length})
    )
    midpoint = F.col("position") + F.shiftright("size", 1)
    return sharded_docs.join(sample_ranges, ["origin", "shard"]).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        _circular_overlap(F.col("position"), F.col("size")).alias("taken"),
        _circular_overlap(midpoint, F.least("size", F.lit(1))).alias("copies"),
        "origin.source",
        "key",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, rules: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate whole documents by their `plan_mix` copy counts, preserving all columns."""
    plan = plan_mix(docs, weights, rules).filter("copies > 0")
    copy_counts, metrics = materialize_measured(
        plan.groupBy("key", _source_join_key()).agg(F.sum("copies").alias("copies")),
        most=F.max("copies"),
    )
    rows = (
        pack_rows_with_key(docs)
        .select("*", "row.source")
        .withColumn("origin", _source_join_key())
    )
    sampled = corpus_join(rows, copy_counts, ["key", "origin"]).dropDuplicates(
        ["key", "origin"]
    )
    return repeat_rows(sampled, metrics["most"]).select("row.*")


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    share: Column,
    total_seats: Column,
    max_group_size: Column,
) -> DataFrame:
    """Add the ``seats`` allocated to each row by highest quotient, ``share / (2 * won + 1)``.

    Seats are allocated within each group of ``group_cols``, which must have shares that sum to 1
    and at most ``max_group_size`` rows. Ties go to the lowest ``id_col``. The final divisor always
    corresponds to a seat count within ``max_group_size / 2`` of ``total_seats``, so most seats are
    guaranteed. Only the few remaining seats are ranked, regardless of the total.
    """
    min_seats = F.greatest(
        F.floor(share * (total_seats - max_group_size / 2) - 0.5), F.lit(0)
    )
    max_seats = F.floor(share * (total_seats + max_group_size / 2) + 0.5)

    def build_candidate(seats: Column, seat_index: Column, quotient: Column) -> Column:
        return F.struct(
            seats.alias("seats"), seat_index.alias("won"), (-quotient).alias("turn")
        )

    marginal_seats = F.transform(
        F.sequence(min_seats, max_seats),
        lambda idx: build_candidate(F.lit(1), idx, share / (2 * idx + 1)),
    )
    guaranteed_seats = build_candidate(min_seats, F.lit(-1), F.lit(float("inf")))
    candidates = df.select(
        "*", F.inline(F.concat(F.array(guaranteed_seats), marginal_seats))
    )
    ranked = with_running_aggregates(
        candidates, group_cols, ["turn", id_col, "won"], {"given": (F.sum, "seats")}
    )
    allocated = F.when(
        F.coalesce("given", F.lit(0)) < total_seats, F.col("seats")
    ).otherwise(0)
    return ranked.groupBy(*df.columns).agg(F.sum(allocated).alias("seats"))


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(_source()).alias("origin")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``origin`` and ``size``, with a ``copy`` index for duplicates."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    grouped_docs = docs.groupBy(document_key(), _source_join_key(), size.alias("size"))
    copy_counts, metrics = materialize_measured(
        grouped_docs.agg(F.count("*").alias("copies")), most=F.max("copies")
    )
    return repeat_rows(copy_counts, metrics["most"])


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, rules: MixConfig
) -> tuple[DataFrame, int]:
    """Return per-source sizes, targets, shard and block counts, and the maximum rows per source."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, metrics = materialize_measured(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0))),
        words=F.sum("source_size"),
        sources=F.count("*"),
        most_rows=F.max("rows"),
    )
    target = _compute_target_size(
        sources, rules.budget * (metrics["words"] or 0), rules.max_repeats
    )
    sources = sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.ceil(F.col("rows") / rules.shard_documents).alias("shards"),
    )
    total_target, min_target = (
        sources.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    block_words = min(
        max(int((min_target or 0) / _BLOCKS_IN_LEAST_TARGET), 1), rules.block_words
    )
    # Round so that the result does not depend on floating-point summation order.
    total_target = float(f"{total_target or 0:.12g}")
    share = F.col("target") / (total_target or 1)
    num_blocks = F.lit(round(total_target / block_words))
    quotas = apportion(
        sources, [], "origin", share, num_blocks, F.lit(metrics["sources"])
    )
    quotas = quotas.withColumn("block_words", F.lit(block_words))
    return (
        materialize(quotas.withColumnRenamed("seats", "blocks")),
        metrics["most_rows"] or 0,
    )


def _compute_target_size(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute target word counts by water-filling, redistributing capped sources' excess."""
    cap = (max_repeats * F.col("source_size")).cast("double")
    rate = 0.0
    while True:
        is_capped = cap <= rate * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return F.least(cap, rate * F.col("weight"))
        rate = next_rate


def _circular_overlap(position: Column, size: Column) -> Column:
    """Count a span's words in the circular range from ``start`` to ``stop``, including repeats."""

    def cumulative_overlap(offset: Column) -> Column:
        full_cycles = F.call_function("div", offset, F.col("ring"))
        remainder = F.greatest(offset % F.col("ring") - position, F.lit(0))
        return full_cycles * size + F.least(remainder, size)

    return cumulative_overlap(F.col("stop")) - cumulative_overlap(F.col("start"))
