"""Exact deduplication that uses Patricia tries to select a canonical row for each distinct text.

A text's trie key is its length, a short hash and then all of its bytes. The length and hash only
determine its partition and subtree; equality is checked on the full bytes.

1. Each map task deduplicates its texts in a trie and emits one representative per distinct text,
   so a heavily duplicated text does not cause partition skew.
2. Each shuffle partition inserts its representatives into a trie. Spark's external sort delivers
   them in subtree order and keeps pending subtrees on disk, while completed subtrees are flushed
   to the output. The trie therefore stays small regardless of partition size.
3. The remaining duplicates (``followers``) are joined to their representative's result.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.chunks import map_partitions, iter_chunk_slices
from lakeferry.llm.corpus import (
    KEY_SCHEMA,
    WHITESPACE,
    document_key,
    select_documents_by_key,
    text_bytes,
)
from lakeferry.llm.patricia import PatriciaTrie
from lakeferry.plans.scratch import materialize

_DUPLICATE_KEYS_SCHEMA = "followers array<struct<doc_id: bigint, variant: bigint>>"
_REPRESENTATIVE_SCHEMA = f"{KEY_SCHEMA}, {_DUPLICATE_KEYS_SCHEMA}, subtree binary, text binary, rank bigint, copies bigint"
_RESULT_SCHEMA = f"{KEY_SCHEMA}, {_DUPLICATE_KEYS_SCHEMA}, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"

_CHUNK_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 600
_ROWS_PER_BATCH = 1_000


@dataclass
class _DuplicateGroup:
    """A terminal trie node's value: the canonical row, the row count and the duplicates' keys."""

    owner: dict
    copies: int = 0
    others: list[dict] = field(default_factory=list)


def find_exact_duplicates(
    docs: DataFrame,
    rank: Column | None = None,
    ignored_chars: bytes = WHITESPACE,
    trie_bytes: int = 1 << 25,
    hash_bytes: int = 4,
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored_chars``.

    Each group keeps the row with the lowest integer ``rank``, breaking ties by lowest id. The
    result has each row's ``key`` and ``doc_id``, the ``keep_id`` of the retained row,
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalized text. Null and empty texts
    form one group, and a null rank is treated as 0. Identical rows count as duplicates, so at most
    one of them is kept.

    ``trie_bytes`` is how much text a map task buffers before flushing its representatives.
    """
    rank = F.lit(0) if rank is None else F.coalesce(rank, F.lit(0))
    texts = docs.select(document_key(), text_bytes(), rank.cast("long").alias("rank"))
    # Sort for determinism, so a retried task selects the same representatives.
    texts = texts.sortWithinPartitions("key", "rank")

    def select_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[dict]]:
        trie, buffered_bytes = PatriciaTrie(), 0
        for rows in _iter_row_chunks(batches):
            for row in rows:
                text = row["text"].translate(None, ignored_chars)
                subtree = (
                    len(text).to_bytes(4) + hashlib.sha256(text).digest()[:hash_bytes]
                )
                group = _add_to_group(
                    trie, row | {"subtree": subtree, "text": text, "copies": 1}
                )
                buffered_bytes += _ROW_OVERHEAD_BYTES + (
                    0 if group.others else len(text)
                )
            if buffered_bytes > trie_bytes:
                yield from _batch_rows(_iter_representative_rows(trie.spill()))
                buffered_bytes = 0
        yield from _batch_rows(_iter_representative_rows(trie.spill()))

    # Duplicate-key lists have no subtree. They pass through, partitioned by representative key.
    partition_key = F.xxhash64(
        "subtree", F.when(F.col("subtree").isNull(), F.col("key"))
    )
    shuffled = map_partitions(
        texts, select_representatives, _REPRESENTATIVE_SCHEMA
    ).repartition(partition_key)
    resolved = materialize(
        map_partitions(
            shuffled.sortWithinPartitions("subtree"), _name_owners, _RESULT_SCHEMA
        )
    )
    representatives = resolved.filter("followers IS NULL").drop("followers")
    duplicates = (
        resolved.filter("followers IS NOT NULL")
        .select("key", "followers")
        .join(representatives.drop("kept").distinct(), "key")
        .withColumn("key", F.explode("followers"))
        .withColumn("kept", F.lit(False))
    )
    return representatives.unionByName(duplicates.drop("followers")).select(
        "key.doc_id", "*"
    )


def drop_exact_duplicates(docs: DataFrame, rank: Column | None = None) -> DataFrame:
    """Return the documents retained by `find_exact_duplicates`, with all their columns."""
    return select_documents_by_key(
        docs, find_exact_duplicates(docs, rank).filter("kept")
    )


def _name_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    trie = PatriciaTrie()
    for rows in _iter_row_chunks(batches):
        yield [row for row in rows if row["followers"]]
        for row in rows:
            if not row["followers"]:
                _add_to_group(trie, row)
        yield from _batch_rows(
            _iter_result_rows(trie.spill(keeping=rows[-1]["subtree"]))
        )
    yield from _batch_rows(_iter_result_rows(trie.spill()))


def _add_to_group(trie: PatriciaTrie, row: dict) -> _DuplicateGroup:
    node = trie.terminal(row["subtree"] + row["text"])
    if node.value is None:
        node.value = _DuplicateGroup(row)
    else:
        node.value.owner, duplicate = sorted((node.value.owner, row), key=_priority_key)
        node.value.others.append(duplicate["key"])
    node.value.copies += row["copies"]
    return node.value


def _priority_key(row: dict) -> tuple:
    doc_id, variant = row["key"].values()
    return row["rank"], doc_id is not None, doc_id, variant


def _iter_representative_rows(groups: Iterator[_DuplicateGroup]) -> Iterator[dict]:
    for group in groups:
        yield group.owner | {"copies": group.copies}
        if group.others:
            yield {"key": group.owner["key"], "followers": group.others}


def _iter_result_rows(groups: Iterator[_DuplicateGroup]) -> Iterator[dict]:
    for group in groups:
        group_fields = {
            "keep_id": group.owner["key"]["doc_id"],
            "group_size": group.copies,
            "text_sha256": hashlib.sha256(group.owner["text"]).hexdigest(),
        }
        yield group_fields | {"key": group.owner["key"], "kept": True}
        yield from (group_fields | {"key": key, "kept": False} for key in group.others)


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        yield from (
            batch[row_slice].to_pylist()
            for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
        )


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    return map(list, batched(rows, _ROWS_PER_BATCH))
