"""Corpus-wide line deduplication: winnowing for long runs, per-line matching for the rest.

See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). The minimum
line hash in each window is a fingerprint, and a window is as long as the shortest qualifying run.
Both copies of such a run are therefore guaranteed to have a fingerprint on the same line.

Positions that share a fingerprint are never compared pairwise. Each is extended in both directions
and compared with the first occurrence of the same lines. This removes the same lines as extending
every pair would, in time linear in the number of copies of a line.

A duplicate shorter than a window may have no fingerprint, so each line is also compared with the
first occurrence of its hash. That lookup is partially aggregated in each task before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.chunks import map_chunks
from lakeferry.llm.corpus import (
    KEY_SCHEMA,
    WORD_PATTERN,
    corpus_join,
    corpus_settings,
    document_key,
    pack_rows_with_key,
    hint_shuffle_hash,
    text_bytes,
)
from lakeferry.llm.expressions import (
    bind,
    total_span_length,
    slice_array,
    find_gaps,
    merge_spans,
    span,
    total,
)
from lakeferry.plans.scratch import materialize

_HASH_BYTES = 16

# A line's hash, line number and word count are stored at index `at`. Only fingerprinted lines
# also include the values for their surrounding lines.
_POSITION_SCHEMA = f"{KEY_SCHEMA}, fingerprint bigint, at int, hashes binary, lines array<int>, words array<int>"


def find_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return the ``key`` and duplicate ``runs`` (line number spans) of each affected document.

    A line of any length is a duplicate if it occurs in a document with a lower id or earlier in
    the same document. Leading and trailing whitespace is ignored. Blank lines are skipped when
    matching, and are included only inside a fully duplicated run of ``min_lines`` lines or
    ``min_words`` words. Copies of an input row do not match each other and all get the same result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be positive")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list[dict]:
        return [
            {"key": row["key"], **position}
            for row in chunk.to_pylist()
            for position in _iter_line_fingerprints(row["text"], min_lines, min_words)
        ]

    with corpus_settings(docs.sparkSession):
        texts = docs.select(document_key(), text_bytes())
        positions = materialize(map_chunks(texts, fingerprint_chunk, _POSITION_SCHEMA))
        fingerprints = positions.filter("fingerprint IS NOT NULL")
        shared_fingerprints = (
            fingerprints.groupBy("fingerprint").count().filter("count > 1")
        )
        matches = corpus_join(
            fingerprints, shared_fingerprints, ["fingerprint"], "left_semi"
        )
        single_lines = positions.select(*_run(F.col("at"), F.col("at")))
        runs = materialize(_extend_matches(matches, min_lines, min_words)).union(
            single_lines
        )
        occurrence_bounds = runs.groupBy("content").agg(
            F.min("place").alias("earliest"), F.max("place").alias("latest")
        )
        repeated_runs = corpus_join(
            runs, occurrence_bounds.filter("earliest < latest"), ["content"]
        )
        spans = F.collect_set(span(F.col("place.start"), F.col("stop")))
        duplicates_by_doc = repeated_runs.filter("place > earliest").groupBy(
            "place.key"
        )
        return materialize(duplicates_by_doc.agg(merge_spans(spans).alias("runs")))


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return each ``doc_id`` with deduplicated ``text``, ``n_lines``, ``n_removed`` and ``runs``.

    Null text stays null and counts as zero lines.
    """
    return _remove_repeated_runs(docs, min_lines, min_words).select(
        "key.doc_id",
        "text",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        total_span_length(F.col("runs")).alias("n_removed"),
        "runs",
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank, preserving all columns."""
    deduplicated = _remove_repeated_runs(docs, min_lines, min_words)
    remaining = deduplicated.filter(
        (F.size("runs") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    rows = remaining.select(F.col("row").withField("text", F.col("text")).alias("row"))
    return rows.select("row.*")


def _iter_line_fingerprints(
    text: bytes, min_lines: int, min_words: int
) -> Iterator[dict]:
    lines = {
        idx: line
        for idx, line in enumerate(map(bytes.strip, text.split(b"\n")))
        if line
    }
    line_numbers = list(lines)
    hashes = [xxhash.xxh3_128_digest(line) for line in lines.values()]
    # Limit the split, since words beyond min_words do not affect the result.
    word_counts = [len(line.split(None, min_words)) for line in lines.values()]
    min_indices = set()
    for start in range(len(hashes)):
        for stop in range(start + 1, min(start + min_lines, len(hashes)) + 1):
            if stop - start == min_lines or sum(word_counts[start:stop]) >= min_words:
                min_indices.add(min(range(start, stop), key=hashes.__getitem__))
                break
    for idx, line_hash in enumerate(hashes):
        radius = _extension_radius(min_lines) if idx in min_indices else 0
        context = slice(max(idx - radius, 0), idx + radius + 1)
        yield {
            "fingerprint": (
                int.from_bytes(line_hash[-8:], signed=True)
                if idx in min_indices
                else None
            ),
            "at": idx - context.start,
            "hashes": b"".join(hashes[context]),
            "lines": line_numbers[context],
            "words": word_counts[context],
        }


def _extension_radius(min_lines: int) -> int:
    """Return how many lines a match must extend to qualify and overlap the next match."""
    return max(min_lines - 1, 1)


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Expand each match into all candidate runs that meet ``min_lines`` or ``min_words``."""
    first, last = F.col("first"), F.col("last")
    max_last = F.least(first + _extension_radius(min_lines), F.size("lines") - 1)
    length = last - first + 1
    return (
        matches.withColumn("first", F.explode(F.sequence(F.lit(0), "at")))
        .withColumn("last", F.explode(F.sequence("at", max_last)))
        .filter(
            (length >= min_lines)
            | (total(F.slice("words", first + 1, length)) >= min_words)
        )
        .select(*_run(first, last))
    )


def _run(first: Column, last: Column) -> tuple[Column, ...]:
    """Build the ``content``, ``place`` and ``stop`` columns for an inclusive line index range."""
    length = last - first + 1
    return (
        F.substring("hashes", first * _HASH_BYTES + 1, length * _HASH_BYTES).alias(
            "content"
        ),
        F.struct("key", F.get("lines", first).alias("start")).alias("place"),
        (F.get("lines", last) + 1).alias("stop"),
    )


def _remove_repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    duplicates = find_repeated_lines(docs, min_lines, min_words)
    rows = pack_rows_with_key(docs).join(hint_shuffle_hash(duplicates), "key", "left")
    runs = F.col("runs")
    retained_segments = bind(
        F.split("row.text", "\n"),
        lambda lines: F.transform(
            find_gaps(runs, F.size(lines)), lambda gap: slice_array(lines, gap)
        ),
    )
    text = F.when(runs.isNull(), F.col("row.text")).otherwise(
        F.array_join(F.flatten(retained_segments), "\n")
    )
    return rows.withColumns({"text": text, "runs": F.coalesce(runs, F.array())})
