"""Test BagMinHash estimates and near-duplicate clusters against exact pairwise similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import near_dedup, queries
from lakeferry.llm.bag_minhash import (
    hash_shingle_occurrences,
    build_shingle_bags,
    compute_signatures,
)
from lakeferry.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import (
    cluster_near_duplicates,
    count_shingles,
    weighted_jaccard,
)
from tests.llm.corpora import documents, generate_unique_words, collect_by_doc_id


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = generate_unique_words(
            rng, rng.randrange(2)
        )
    return words


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 100 + "b", "a " + "b " * 100),
        ("a " * 700 + "b c", "a " * 300 + "b d"),
        ("a a a b", "a a b b"),
        ("a b c d e f g h", "a b c d e f g"),
        ("a", "b"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    left, right = (count_shingles(text, 1) for text in texts)
    bags = build_shingle_bags(pa.array(texts), 1)
    match_rate = np.mean(
        [np.equal(*compute_signatures(*bags, 128, seed)) for seed in range(60)]
    )
    assert match_rate == pytest.approx(weighted_jaccard(left, right), abs=0.02)
    tokens = np.split(hash_shingle_occurrences(*bags), bags[1][1:-1])
    assert len(np.intersect1d(*tokens)) == (left & right).total()


def test_signature_is_independent_of_other_texts_in_chunk(small_texts):
    texts = pa.array([*small_texts[:20], "", "one"])
    signatures = compute_signatures(*build_shingle_bags(texts, 5), 128)
    for i, signature in enumerate(signatures):
        assert (
            compute_signatures(*build_shingle_bags(texts[i : i + 1], 5), 128)
            == signature
        ).all()


def test_query_matches_brute_force(spark, small_corpus, small_texts):
    cluster_ids = cluster_near_duplicates(small_texts)
    expected = [
        (cluster_id, cluster_ids.count(cluster_id), cluster_id == i)
        for i, cluster_id in enumerate(cluster_ids)
    ]
    result = queries.near_dedup(spark, small_corpus)
    assert collect_by_doc_id(result, "class_id", "class_size", "kept") == expected


def test_handles_transitive_matches_thresholds_weights_and_short_texts(spark):
    rng = random.Random(3)
    chain_words, boundary_words, long_doc_words = (
        generate_unique_words(rng, count) for count in (200, 104, 100_000)
    )
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    texts += [
        " ".join(words)
        for words in (
            boundary_words,
            boundary_words[:84],
            boundary_words[21:],
            long_doc_words,
            long_doc_words[50:],
        )
    ]
    texts += ["ha " * 100, "ha " * 90, "ha " * 20, None, " ", "a b", "a\tb", "b a"]
    result = find_near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(result, "class_id") == cluster_near_duplicates(texts)


def test_clusters_correctly_when_all_documents_share_one_bucket(
    spark, monkeypatch, as_if_large
):
    def assign_single_bucket(*args, original_fn=near_dedup._signed):
        return original_fn(*args).withColumn("buckets", F.lit([0]))

    monkeypatch.setattr(near_dedup, "_signed", assign_single_bucket)
    rng = random.Random(4)
    passage = generate_unique_words(rng, 40)
    originals = [
        passage + generate_unique_words(rng, rng.randrange(30)) for _ in range(12)
    ]
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randrange(5)))
        for words in originals * 8
    ]
    expected = cluster_near_duplicates(texts, width=2)
    assert 5 < len(set(expected)) < 60
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_by_doc_id(result, "class_id") == expected


def test_comparisons_are_bounded_for_large_clusters_and_common_passages(
    spark, monkeypatch
):
    pair_counts = []

    def verify_spy(pairs, *args, original_fn=near_dedup._verified):
        pair_counts.append(pairs.distinct().count())
        return original_fn(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    rng = random.Random(5)
    original = generate_unique_words(rng, 150)
    passage = generate_unique_words(rng, 60)
    texts = [" ".join(original + generate_unique_words(rng, 3)) for _ in range(1_000)]
    texts += [" ".join(passage + generate_unique_words(rng, 20)) for _ in range(1_000)]
    result = find_near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(result, "class_id") == [0] * 1_000 + list(
        range(1_000, 2_000)
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_cluster(spark):
    rows = [(3, "a b"), (3, "a b"), (4, "a  b"), (3, "other"), (7, "c"), (None, "c")]
    deduplicated = drop_near_duplicates(
        table(spark, "doc_id bigint, text string", rows)
    )
    assert_rows_equal(deduplicated, [(3, "a b"), (3, "other"), (None, "c")])
