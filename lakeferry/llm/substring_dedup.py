"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A window is a substring of the minimum match length. Identical windows are adjacent in suffix
order, but a global suffix array would be many times the size of the corpus. The corpus is
therefore parsed twice: coarsely to partition the suffixes, then finely to sort them in each task.

1. A window's anchor is its minimizer (the substring with the smallest rolling hash), so identical
   windows have the same anchor. A new phrase starts whenever the anchor changes. Phrases overlap
   so that each window is contained in exactly one.
2. A phrase with a unique anchor has no duplicates. The remaining phrases are deduplicated into a
   dictionary. If a phrase occurs more than once in the parse, all of its windows are duplicates.
3. The dictionary is repartitioned by anchor. This gives each task highly repetitive text, which
   `prefix_free` suffix-sorts to find the windows shared by different phrases.
4. Skewed anchors with too many phrases for one task, such as at the edge of a very common passage,
   are reprocessed with longer anchors, up to the full window length.

Phrases are compared by 128-bit hash, and windows byte for byte.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import merge_overlaps, rolling_hashes, find_run_starts
from lakeferry.llm.chunks import Columns, map_chunks, map_partitions, unpack_strings
from lakeferry.llm.corpus import (
    KEY_SCHEMA,
    corpus_join,
    corpus_settings,
    document_key,
    hint_shuffle_hash,
    text_bytes,
)
from lakeferry.llm.expressions import (
    slice_bytes,
    total_span_length,
    find_gaps,
    merge_spans,
    span,
)
from lakeferry.llm.prefix_free import find_repeated_windows
from lakeferry.plans.scratch import materialize, materialize_measured

# A text is a document or a slice of one starting at `offset`. Spans are relative to that offset.
_SPAN_SCHEMA = f"{KEY_SCHEMA}, offset int, start int, stop int"
_PARSE_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, phrase binary"
_LOCATION_COLUMNS = ("key", "offset", "start", "stop")

_WINDOW_BATCH_SIZE = 1 << 15
_SHARD_BYTES = 1 << 17


def find_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, phrases_per_anchor: int = 1_000
) -> DataFrame:
    """Return the ``key`` and merged byte ``spans`` of each document with repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also starts at any other position,
    even an overlapping one. All occurrences are reported, including the first, and duplicate rows
    match each other. Matches never cross document boundaries. ``phrases_per_anchor`` limits how
    many phrases a task must sort together and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(document_key(), F.lit(0).alias("offset"), text_bytes())
    span_dfs, slack = [], min_bytes // 2
    with corpus_settings(docs.sparkSession):
        while True:
            parsed_df = materialize(_parse_texts(texts, min_bytes, min_bytes - slack))
            duplicates_df, candidates_df = _build_phrase_dictionary(
                parsed_df.filter("anchor IS NOT NULL")
            )
            is_skewed = (F.col("phrases") > phrases_per_anchor) & F.lit(slack > 0)
            phrases_df, metrics = materialize_measured(
                _extract_phrase_texts(candidates_df, texts),
                crowded=F.count_if(is_skewed),
            )
            shared_windows_df = _find_shared_windows(
                phrases_df.filter(~is_skewed), min_bytes
            )
            span_dfs += [
                parsed_df.filter("anchor IS NULL"),
                duplicates_df,
                shared_windows_df,
            ]
            if not metrics["crowded"]:
                break
            texts, slack = (
                phrases_df.filter(is_skewed).select("key", "offset", "text"),
                slack // 16,
            )
        spans_df = reduce(
            DataFrame.union, (df.select(*_LOCATION_COLUMNS) for df in span_dfs)
        )
        doc_span = span(
            F.col("offset") + F.col("start"), F.col("offset") + F.col("stop")
        )
        merged_spans = merge_spans(F.collect_set(doc_span))
        return materialize(spans_df.groupBy("key").agg(merged_spans.alias("spans")))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, phrases_per_anchor: int = 1_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the remaining text.

    ``kept_bytes`` holds the exact remaining bytes. In ``text``, partial characters become U+FFFD.
    """
    repeats_df = find_repeated_substrings(docs, min_bytes, phrases_per_anchor)
    text = F.col("text")
    spans = F.coalesce("spans", F.array())
    gaps = find_gaps(spans, F.length(text))
    deduped = F.array_join(
        F.transform(gaps, lambda gap: slice_bytes(text, gap).cast("string")), ""
    )
    return (
        docs.select(document_key(), text_bytes())
        .join(hint_shuffle_hash(repeats_df), "key", "left")
        .select(
            "key.doc_id",
            F.length(text).cast("long").alias("n_bytes"),
            total_span_length(spans).alias("n_removed"),
            spans.alias("spans"),
            deduped.cast("binary").alias("kept_bytes"),
            F.make_valid_utf8(deduped).alias("text"),
        )
    )


def _parse_texts(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Split texts into phrases and return each one's location, ``anchor`` and ``phrase`` hash.

    Phrases are deduplicated within each chunk, and the merged spans of all occurrences of repeated
    phrases are emitted with a null anchor. Otherwise periodic text would yield a row per period.
    """

    def parse_chunk(chunk: pa.RecordBatch) -> Columns:
        data, offsets = unpack_strings(chunk["text"])
        starts, stops, anchors = _find_phrases(data, offsets, width, anchor_bytes)
        view = memoryview(data)
        bounds = zip(starts.tolist(), stops.tolist(), strict=True)
        hashes = [xxhash.xxh3_128_digest(view[start:stop]) for start, stop in bounds]
        encoded = pa.array(hashes, pa.binary()).dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        _, first_idx, counts = np.unique(
            phrase_ids, return_index=True, return_counts=True
        )
        is_duplicate = counts[phrase_ids] > 1
        run_starts, run_stops = merge_overlaps(
            starts[is_duplicate], stops[is_duplicate]
        )
        spans = np.append(starts[first_idx], run_starts), np.append(
            stops[first_idx], run_stops
        )
        cols = {
            "anchor": pa.array(anchors[first_idx].view(np.int64)),
            "phrase": encoded.dictionary,
        }
        return _to_local_spans(chunk, offsets, *spans) | {
            name: pa.concat_arrays([values, pa.nulls(len(run_starts), values.type)])
            for name, values in cols.items()
        }

    return map_chunks(texts, parse_chunk, _PARSE_SCHEMA)


def _find_phrases(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and anchor of each run of windows sharing an anchor within a text."""
    triggers = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + width).bit_length()) - 1)
    for start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        # Overlap batches by one window to detect anchor changes at batch boundaries.
        hashes = rolling_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + width], anchor_bytes
        )
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minima(packed_hashes, width - anchor_bytes + 1)
        changes = find_run_starts(minimizers)[1 if start else 0 :]
        triggers.append(start + changes)
        anchors.append(hashes[minimizers[changes] & position_mask])
    triggers = np.concatenate(triggers)
    anchors = np.concatenate(anchors)
    bounds = np.union1d(triggers, offsets)
    starts = bounds[:-1]
    stops = np.minimum(
        bounds[1:] + width - 1, offsets[np.searchsorted(offsets, starts, "right")]
    )
    has_full_window = stops - starts >= width
    starts = starts[has_full_window]
    stops = stops[has_full_window]
    return starts, stops, anchors[np.searchsorted(triggers, starts, "right") - 1]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_phrase_dictionary(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of duplicate phrases, and one occurrence of each phrase to sort."""
    shared_anchors_df = parsed_df.groupBy("anchor").count().filter("count > 1")
    occurrences_df = materialize(
        corpus_join(parsed_df, shared_anchors_df, ["anchor"], "left_semi")
    )
    entries_df = materialize(
        occurrences_df.groupBy("anchor", "phrase").agg(
            F.count("*").alias("uses"),
            F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"),
        )
    )
    duplicates_df = corpus_join(
        occurrences_df, entries_df.filter("uses > 1"), ["phrase"], "left_semi"
    )
    multi_phrase_df = (
        entries_df.groupBy("anchor")
        .agg(F.count("*").alias("phrases"))
        .filter("phrases > 1")
    )
    candidates_df = corpus_join(entries_df, multi_phrase_df, ["anchor"])
    return duplicates_df, candidates_df.select("anchor", "phrases", "place.*")


def _extract_phrase_texts(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each candidate phrase from its source text, returning one row per phrase."""
    join_keys = ["key", "offset"]
    grouped_df = candidates_df.groupBy(*join_keys).agg(
        F.collect_list(F.struct("anchor", "phrases", "start", "stop")).alias("wanted")
    )

    def extract_phrase(phrase: Column) -> Column:
        return F.struct(
            phrase["anchor"].alias("anchor"),
            phrase["phrases"].alias("phrases"),
            (F.col("offset") + phrase["start"]).alias("offset"),
            slice_bytes(F.col("text"), phrase).alias("text"),
        )

    joined_df = texts.join(hint_shuffle_hash(grouped_df), join_keys).dropDuplicates(
        join_keys
    )
    return joined_df.select("key", F.inline(F.transform("wanted", extract_phrase)))


def _find_shared_windows(phrases_df: DataFrame, width: int) -> DataFrame:
    def find_repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            data, offsets = unpack_strings(shard["text"])
            starts = find_repeated_windows(data, offsets, width)
            yield _to_local_spans(
                shard, offsets, *merge_overlaps(starts, starts + width)
            )

    partitioned_df = (
        phrases_df.drop("phrases").repartition("anchor").sortWithinPartitions("anchor")
    )
    return map_partitions(partitioned_df, find_repeated_spans, _SPAN_SCHEMA)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted phrases into small shards, keeping rows with the same anchor together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(rows["anchor"].to_numpy())
        _, offsets = unpack_strings(rows["text"])
        bounds = group_starts[
            find_run_starts(offsets[group_starts] // _SHARD_BYTES)
        ].tolist()
        yield from (
            rows[start:stop]
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True)
        )
        pending = [rows[tail_start:] for tail_start in bounds[-1:]]
    yield from pending


def _to_local_spans(
    texts: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert spans in the concatenated byte buffer to spans relative to their source text."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "key": texts["key"].take(row_indices),
        "offset": texts["offset"].take(row_indices),
        "start": starts - offsets[row_indices],
        "stop": stops - offsets[row_indices],
    }
