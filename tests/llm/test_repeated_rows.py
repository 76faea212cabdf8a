"""Test skew handling: a heavily duplicated row is spread across tasks and counted correctly."""

import pytest
from pyspark.sql import functions as F

from lakeferry.llm.corpus import (
    corpus_settings,
    select_documents_by_key,
    pack_rows_with_key,
    hint_shuffle_hash,
)
from lakeferry.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from lakeferry.plans.scratch import materialize
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def docs(spark):
    doc_ids = spark.range(0, 3_000, 1, 6).select(
        F.expr("IF(id % 3 = 0, NULL, id) AS doc_id")
    )
    return doc_ids.selectExpr(
        "doc_id", "concat_ws(' ', 'text', doc_id) AS text", "'a' AS source"
    )


def test_salted_selection_keeps_one_row_per_key(docs, as_if_large):
    selected = select_documents_by_key(docs, materialize(pack_rows_with_key(docs)))
    assert "_salt" in get_physical_plan(selected)
    assert_rows_equal(selected, collect_rows(docs.distinct()))


def test_duplicate_rows_are_salted_by_default(docs):
    assert "_salt" in get_physical_plan(
        select_documents_by_key(docs, pack_rows_with_key(docs))
    )


@pytest.mark.parametrize("mix", [plan_mix, mix_documents])
def test_mixing_spreads_duplicate_rows_across_partitions(spark, mix, as_if_large):
    duplicates = spark.range(20_000).selectExpr(
        "7 AS doc_id", "'two words' AS text", "'a' AS source"
    )
    mixed = mix(duplicates, assign_cyclic_weights(duplicates, [1]))
    partition_sizes = [
        row["count"] for row in mixed.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 10_000


def test_mixing_matches_planned_copy_counts(docs, as_if_large):
    weights = assign_cyclic_weights(docs, [1])
    mixed = mix_documents(docs, weights)
    assert "_salt" in get_physical_plan(mixed)
    planned_counts = (
        plan_mix(docs, weights).filter("copies > 0").groupBy("doc_id").sum("copies")
    )
    assert_rows_equal(mixed.groupBy("doc_id").count(), collect_rows(planned_counts))


def test_aqe_splits_skewed_join_followed_by_deduplication(spark, docs, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    # Add random data, since identical rows would compress too well to register as skew.
    keyed_rows = pack_rows_with_key(
        docs.withColumn("noise", F.sha2(F.rand(0).cast("string"), 512))
    )
    distinct_keys = materialize(keyed_rows.select("key").distinct())
    with corpus_settings(spark):
        joined = keyed_rows.join(
            hint_shuffle_hash(distinct_keys), "key"
        ).dropDuplicates(["key"])
        assert len(joined.collect()) == 2_001
    assert "skew=true" in get_physical_plan(joined)
