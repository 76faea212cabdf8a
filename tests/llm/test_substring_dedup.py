"""Test suffix sorting via prefix-free parsing and substring deduplication against brute force."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import queries
from lakeferry.llm.chunks import unpack_strings
from lakeferry.llm.prefix_free import sort_by_suffix
from lakeferry.llm.substring_dedup import remove_repeated_substrings
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import remove_repeated_bytes
from tests.llm.corpora import documents, collect_by_doc_id


def noise(rng, length):
    return rng.randbytes(length).hex()[:length]


def collect_span_counts_and_kept_bytes(result):
    return [
        (len(spans), kept_bytes)
        for spans, kept_bytes in collect_by_doc_id(result, "spans", "kept_bytes")
    ]


@pytest.mark.parametrize("seed", range(12))
def test_prefix_free_suffix_sort_matches_naive_sort(seed):
    rng = random.Random(seed)
    parts = [bytes(rng.choices(b"\0ab\xff", k=rng.randrange(1, 90))) for _ in range(4)]
    strings = [b"".join(rng.choices(parts, k=count)) for count in (7, 0, 1, 5, 9)] + [
        b"a" * 70
    ]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    order = sort_by_suffix(*unpack_strings(pa.array(strings)), np.arange(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_query_matches_brute_force(spark, small_corpus, small_texts):
    sizes = [len(text.encode()) for text in small_texts]
    expected = [
        (
            size,
            size - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (span_count, kept_bytes) in zip(
            sizes, remove_repeated_bytes(small_texts, 400)
        )
    ]
    result = queries.substring_dedup(spark, small_corpus)
    assert (
        collect_by_doc_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize(
    ("width", "phrases_per_anchor"), [(1, 9), (12, 1_000), (40, 2)]
)
def test_handles_dense_repeats_and_skewed_anchors(
    spark, as_if_large, width, phrases_per_anchor
):
    rng = random.Random(width)
    parts = ["".join(rng.choices("abé", k=rng.randrange(3, 40))) for _ in range(9)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(50)] + ["z"]
    result = remove_repeated_substrings(
        documents(spark, texts), width, phrases_per_anchor
    )
    assert collect_span_counts_and_kept_bytes(result) == remove_repeated_bytes(
        texts, width
    )


def test_repeat_detection_boundary_cases(spark):
    rng = random.Random(2)
    at_threshold, below_threshold, split_text, long_text = (
        noise(rng, size) for size in (400, 399, 600, 300_000)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        split_text[:300],
        split_text[300:],
        split_text,
        "x" * 400,
        "y" * 401,
        None,
        "",
    ]
    texts += [f"{long_text}|{long_text[65_000:66_000]}|{'ab' * 100_000}"]
    result = remove_repeated_substrings(documents(spark, texts))
    assert collect_by_doc_id(result, "n_removed") == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
        0,
        0,
        202_000,
    ]
    assert collect_span_counts_and_kept_bytes(result) == remove_repeated_bytes(
        texts, 400
    )


def test_duplicate_rows_count_as_repeats_and_partial_utf8_is_replaced(spark):
    rows = [(1, "same"), (1, "same"), (1, "other"), (None, "abcdé"), (None, "abcdè")]
    result = remove_repeated_substrings(
        table(spark, "doc_id bigint, text string", rows), 4
    )
    expected = [(1, ""), (1, ""), (1, "other"), (None, "�"), (None, "�")]
    assert_rows_equal(result.select("doc_id", "text"), expected)
