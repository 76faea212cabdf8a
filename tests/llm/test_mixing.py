"""Test apportionment against sequential Sainte-Lague, and source mixes against their targets."""

import random

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import queries
from lakeferry.llm.mixing import (
    MixConfig,
    apportion,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.building import table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.brute_force import allocate_sainte_lague, split_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_apportion_matches_sainte_lague(spark, as_if_large):
    rng = random.Random(1)
    party_rows = []
    expected = []
    cases = [([4, 4, 4, 4], 6), ([1, 0], 3), ([5, 3], 0), ([10**6] + [9_001] * 40, 50)]
    for _ in range(30):
        votes = [rng.randrange(1, 10**5) ** 2 for _ in range(rng.randrange(1, 20))]
        cases.append((votes, rng.randrange(2_000)))
    for case_id, (votes, seats) in enumerate(cases):
        for party, allocated_seats in enumerate(allocate_sainte_lague(votes, seats)):
            party_rows.append(
                (case_id, party, votes[party] / sum(votes), seats, len(votes))
            )
            expected.append((case_id, party, allocated_seats))
    parties = table(
        spark, "house int, party int, share double, size bigint, rivals int", party_rows
    )
    allocation = apportion(
        parties, ["house"], "party", *map(F.col, ("share", "size", "rivals"))
    )
    assert_rows_equal(allocation.select("house", "party", "seats"), expected)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(spark, "source string", zip(["b", None, "😀", "B", "Ａ", "", "b"]))
    expected = [("", 5), ("B", 2), ("b", 1), ("Ａ", 5), ("😀", 2), (None, 1)]
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_query_meets_per_source_targets(spark, small_corpus, small_texts):
    plan = queries.source_mix(spark, small_corpus).toPandas().sort_values("doc_id")
    assert list(plan["size"]) == [len(split_words(text)) for text in small_texts]
    assert plan.taken.between(0, 3 * plan["size"]).all()
    source_totals = plan.groupby("source").agg({"taken": "sum", "target": "max"})
    assert source_totals.target.sum() == pytest.approx(plan["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.01
    )


def test_plan_redistributes_excess_from_capped_sources_and_is_deterministic(
    spark, as_if_large
):
    doc_counts = {"tiny": 1, "small": 9, None: 40, "large": 50, "unweighted": 5}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(doc_id, "word " * 100, source) for doc_id, source in enumerate(sources)]
    docs = table(
        spark, DOCUMENTS_SCHEMA, [*rows, (998, None, "empty"), (999, " ", "large")]
    )
    weight_rows = [
        ("tiny", 9),
        ("small", 2),
        (None, 2),
        ("large", 1),
        ("empty", 5),
        ("absent", 5),
    ]
    weights = table(spark, WEIGHTS_SCHEMA, weight_rows)
    config = MixConfig(shard_documents=8)
    plan = plan_mix(docs, weights, config).drop("key")
    totals = plan.groupBy("source", "target").agg(F.sum("taken"))
    targets = {"tiny": 300, "small": 2_700, None: 5_000, "large": 2_500}
    targets |= {"unweighted": 0, "empty": 0}
    assert_rows_equal(
        totals,
        [
            (source, float(word_count), word_count)
            for source, word_count in targets.items()
        ],
    )
    assert plan.where("source IS NULL AND taken NOT BETWEEN 100 AND 200").count() == 0
    assert_rows_equal(
        plan_mix(docs.repartition(7), weights, config).drop("key"), collect_rows(plan)
    )


def test_mix_upsamples_whole_rows_and_sample_depends_on_seed(spark):
    rows = [(doc_id, "a b", "many") for doc_id in range(58)] + [(99, "c d", "few")] * 2
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    weights = table(spark, WEIGHTS_SCHEMA, [("many", 1), ("few", 1)])
    first_mix, second_mix = (
        collect_rows(mix_documents(docs, weights, MixConfig(0.5, seed=seed)))
        for seed in (0, 1)
    )
    assert (
        len(first_mix) == 30
        and first_mix.count(rows[-1]) == 6
        and len(set(first_mix)) == 25
    )
    assert set(first_mix) != set(second_mix) and set(first_mix) < set(rows)
