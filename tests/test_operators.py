"""Test relational operators on skewed inputs against Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeferry.operators.conform import conform_to_schema, split_conforming
from lakeferry.operators.diff import snapshot_diff
from lakeferry.operators.joins import join_dimensions, skew_join
from lakeferry.operators.pairs import frequent_pairs
from lakeferry.operators.profile import profile_columns, stage_counts
from lakeferry.operators.quantiles import exact_quantiles
from lakeferry.operators.records import flatten_struct
from lakeferry.operators.running import with_running_aggregates
from tests.building import table
from tests.comparing import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_KEYS = [1] * 60 + [None] * 20 + [2, 3, 3, 4]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = table(
        spark, "k int, v int", [(key, 0) for key in SKEWED_KEYS]
    ).repartition(4)
    right_df = table(spark, "k bigint, w string", zip([1, 1, 3, None, 9], "abcde"))
    assert_rows_equal(
        skew_join(left_df, right_df, ["k"], how),
        collect_rows(left_df.join(right_df, "k", how)),
    )


def test_join_dimensions_spreads_duplicate_fact_rows_across_partitions(spark):
    fact_df = spark.range(0, 400, numPartitions=4).select(F.lit(1).alias("k"))
    joined_df = join_dimensions(
        fact_df, {"k": table(spark, "k int, w int", [(1, 5), (1, 5)])}
    )
    rows_per_partition = dict(
        joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == 400
    assert len(rows_per_partition) > 1


@pytest.mark.parametrize("own_blocks", [True, False])
def test_running_aggregates_accumulate_across_blocks(spark, own_blocks):
    rng = random.Random(1)
    rows = [
        (key, time, rng.choice([None, -2, 5, 9]))
        for time, key in enumerate(SKEWED_KEYS)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, time, value in rows:
        preceding = values_by_key[key]
        aggregates = (sum(preceding), max(preceding)) if preceding else (None, None)
        expected.append((key, time, value, *aggregates))
        preceding.extend([] if value is None else [value])
    result_df = with_running_aggregates(
        table(spark, "k int, t int, v int", rows),
        ["k"],
        ["t"],
        {"total": (F.sum, "v"), "peak": (F.max, "v")},
        F.floor(F.col("t") / 7) if own_blocks else None,
    )
    assert_rows_equal(result_df, expected)


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(2)
    values = [0, -1, -(10**12), 10**12, 10**12 + 1, 10**12 + 2, 7, 7, 7, 8]
    rows = [(key, rng.choice(values)) for key in SKEWED_KEYS]
    quantiles = {f"q{decile}": Fraction(decile, 10) for decile in range(11)}
    expected = []
    for key in set(SKEWED_KEYS):
        sorted_values = sorted(value for row_key, value in rows if row_key == key)
        ranks = (max(math.ceil(len(sorted_values) * q), 1) for q in quantiles.values())
        expected.append(
            (key, len(sorted_values), *(sorted_values[rank - 1] for rank in ranks))
        )
    input_df = table(spark, "k int, v bigint", [*rows, (1, None), (5, None)])
    assert_rows_equal(exact_quantiles(input_df, ["k"], "v", quantiles), expected)


@pytest.mark.parametrize(("minimum", "small_basket"), [(3, 64), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_large_baskets(spark, minimum, small_basket):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(30), size))
        for size in [30, 20, 12, 12, 9] + [3, 1] * 25
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = table(spark, "basket int, item int", rows)
    result_df = frequent_pairs(items_df, minimum, small_basket)
    assert_rows_equal(
        result_df,
        [(*pair, count) for pair, count in counts.items() if count >= minimum],
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(100_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets_df = table(
        spark, "basket int, item bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    )
    pairs_df = frequent_pairs(large_basket_df.union(small_baskets_df), 3)
    assert_rows_equal(pairs_df, [(5, 6, 3)])


def test_nonconforming_rows_are_rejected_with_offending_columns(spark):
    rows = [
        (Decimal("1.9"), "ab"),
        (Decimal(2**31), "abc"),
        (None, "a b"),
        (None, None),
    ]
    input_df = table(spark, "a decimal(19,4), b string", rows)
    valid_df, rejected_df = split_conforming(input_df, "n int, code varchar(2)")
    assert valid_df.dtypes == [("n", "int"), ("code", "string")]
    assert_rows_equal(valid_df, [(1, "ab"), (None, None)])
    assert_rows_equal(rejected_df, [(*rows[1], "n,code"), (*rows[2], "code")])
    with pytest.raises(PySparkException, match="do not fit"):
        conform_to_schema(input_df, "n int, code varchar(2)").collect()
    with pytest.raises(ValueError, match="1 columns"):
        split_conforming(input_df, "n int")


def test_snapshot_diff_distinguishes_null_from_empty_string(spark):
    schema = "k int, z string, a string"
    old_df = table(
        spark,
        schema,
        [(1, None, None), (2, None, "x"), (2, None, "x"), (3, None, None)],
    )
    new_df = table(spark, schema, [(1, None, None), (2, "", "X"), (4, None, None)])
    expected = [(2, "changed", "a,z"), (3, "removed", None), (4, "added", None)]
    assert_rows_equal(snapshot_diff(old_df, new_df, "k"), expected)


def test_stage_counts_and_profile_columns_handle_empty_input(spark):
    empty_df = table(spark, "a string, b int", [])
    stages = {"all": F.lit(True), "set": F.col("a").isNotNull()}
    assert_rows_equal(
        stage_counts(empty_df, stages), [(1, "all", 0, 0), (2, "set", 0, 0)]
    )
    assert_rows_equal(
        profile_columns(empty_df),
        [("a", 0, 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None, None)],
    )


def test_flatten_struct_extracts_and_optionally_renames_fields(spark):
    nested_df = table(
        spark, "n int, s struct<a: int, b: string>", [(1, (2, "x")), (3, None)]
    )
    assert_rows_equal(flatten_struct(nested_df, "s"), [(1, 2, "x"), (3, None, None)])
    assert flatten_struct(nested_df, "s", ["b"]).columns == ["n", "b"]
    renamed_df = flatten_struct(nested_df, "s", {"b": "letter"})
    assert_rows_equal(renamed_df.select("n", "letter"), [(1, "x"), (3, None)])


def test_skew_join_handles_struct_keys_with_different_nullability(spark, as_if_large):
    left_df = spark.range(20).selectExpr("named_struct('part', 1) AS key", "id")
    right_df = table(
        spark, "key struct<part: int>, name string", [((1,), "one"), ((None,), "none")]
    )
    joined_df = skew_join(left_df, right_df, ["key"]).select("id", "name")
    assert_rows_equal(joined_df, [(row_id, "one") for row_id in range(20)])
