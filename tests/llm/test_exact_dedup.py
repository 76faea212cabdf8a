"""Test exact deduplication against SQL, and its trie against built-in collections."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeferry.llm import queries, sql
from lakeferry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lakeferry.llm.patricia import PatriciaTrie
from tests.building import table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, collect_by_doc_id

KEYS = st.text("ab", max_size=7).map(str.encode)


@settings(deadline=None, database=None)
@given(st.lists(KEYS.filter(bool)), KEYS)
def test_trie_stores_each_key_once_and_spills_all_but_one_path(keys, path):
    trie = PatriciaTrie()
    for i, key in enumerate(keys):
        assert trie.terminal(key).value == (key if key in keys[:i] else None)
        trie.terminal(key).value = key
    keys_on_path = {key for key in keys if key.startswith(path) or path.startswith(key)}
    assert sorted(trie.spill(keeping=path)) == sorted(set(keys) - keys_on_path)
    assert sorted(trie.spill()) == sorted(keys_on_path)


def test_query_matches_reference_sql(spark, tmp_path, small_texts):
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "a b",
        "ab",
        "a\nb",
        "a b",
        "é é",
        "éé ",
        "éé",
        "x" * 3_000_000,
    ]
    documents(spark, [*small_texts, *edge_cases, *edge_cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    source_cte = f"WITH documents AS (FROM '{tmp_path}/documents.parquet/*.parquet')"
    statement = f"{source_cte} FROM ({sql.EXACT_DUPLICATE_GROUPS})"
    assert_matches_sql(
        queries.exact_dedup(spark, str(tmp_path)), str(tmp_path), statement
    )


@pytest.mark.parametrize("hash_bytes", [0, 4])
def test_hash_collisions_and_frequent_spills_do_not_affect_results(
    spark, configure, hash_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(6))) for _ in range(300)]
    result = find_exact_duplicates(
        documents(spark, texts), trie_bytes=1, hash_bytes=hash_bytes
    )
    expected = [(texts.index(text), texts.count(text)) for text in texts]
    assert collect_by_doc_id(result, "keep_id", "group_size") == expected


def test_handles_skewed_duplicate_group(spark):
    text = F.when(F.col("id") % 3 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    result = find_exact_duplicates(
        spark.range(30_000).select("id", text).toDF("doc_id", "text")
    )
    duplicate_counts = (
        result.filter("group_size > 1").groupBy("keep_id", "group_size", "kept").count()
    )
    assert_rows_equal(
        duplicate_counts, [(1, 10_000, True, 1), (1, 10_000, False, 9_999)]
    )


def test_keeps_one_row_per_group_with_null_ids_first(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (2, "c"), (None, "c")]
    docs = table(spark, "doc_id bigint, text string", rows)
    expected = [(5, 5, 2, True), (5, 5, 2, False), (5, 5, 1, True)]
    expected += [(2, None, 2, False), (None, None, 2, True)]
    assert_rows_equal(find_exact_duplicates(docs).drop("key", "text_sha256"), expected)
    assert_rows_equal(drop_exact_duplicates(docs), [(5, "a"), (5, "b"), (None, "c")])
