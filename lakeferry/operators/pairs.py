"""Exact frequent item pair counts that avoid exploding very large baskets into all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.joins import skew_join
from lakeferry.operators.latest import top_per_key
from lakeferry.plans.scratch import materialize, materialize_measured

_PAIR_COLUMNS = ["item_a", "item_b"]


def frequent_pairs(
    items: DataFrame, min_baskets: int, size_threshold: int = 64
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose ``baskets`` count is at least ``min_baskets``.

    ``items`` must hold distinct ``basket`` and ``item`` rows and is scanned several times. Baskets
    of up to ``size_threshold`` items are exploded into all pairs, at a bounded cost per row.
    Larger baskets are only checked for candidate pairs that can still reach the minimum support.
    """
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets, metrics = materialize_measured(
        basket_sizes.filter(F.col("size") > size_threshold), large=F.count("*")
    )
    if metrics["large"]:
        small_counts = materialize(
            _count_all_pairs(skew_join(items, large_baskets, ["basket"], "left_anti"))
        )
        large_basket_items = materialize(skew_join(items, large_baskets, ["basket"]))
        candidates = small_counts.select(*_PAIR_COLUMNS).union(
            _large_basket_candidates(large_basket_items, min_baskets, size_threshold)
        )
        counts = small_counts.unionByName(
            _count_candidate_pairs(candidates.distinct(), large_basket_items)
        )
        counts = counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
    else:
        counts = _count_all_pairs(items)
    return counts.filter(F.col("baskets") >= min_baskets)


def _count_all_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("index", "item_a"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    pairs = exploded.select("item_a", F.explode(later_items).alias("item_b"))
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _large_basket_candidates(
    items: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Use prefix filtering to find pairs that may reach minimum support in large baskets alone.

    The smallest basket that such a pair shares cannot be among either item's ``min_baskets - 1``
    largest baskets. Each item is therefore pruned from those, which empties the very largest
    baskets. The remaining items are self-joined by tile to spread each basket across tasks.
    """
    size_order = [F.desc("size"), "basket"]
    excluded = top_per_key(items, ["item"], size_order, min_baskets - 1, "size_rank")
    remaining = items.join(excluded, ["basket", "item"], "left_anti")
    num_tiles = F.ceil(F.col("size") / tile_size)

    def build_join_side(item_col: str, tile_col: str, other_tile_col: str) -> DataFrame:
        return remaining.select(
            "basket",
            F.col("item").alias(item_col),
            F.pmod(F.xxhash64("item"), num_tiles).alias(tile_col),
            F.explode(_index_sequence(num_tiles)).alias(other_tile_col),
        )

    joined = build_join_side("item_a", "tile_a", "tile_b").join(
        build_join_side("item_b", "tile_b", "tile_a"), ["basket", "tile_a", "tile_b"]
    )
    return joined.filter("item_a < item_b").select(*_PAIR_COLUMNS)


def _count_candidate_pairs(candidates: DataFrame, items: DataFrame) -> DataFrame:
    baskets_with_a = items.select("basket", F.col("item").alias("item_a"))
    baskets_with_b = items.select("basket", F.col("item").alias("item_b"))
    baskets_with_both = skew_join(candidates, baskets_with_a, ["item_a"]).join(
        baskets_with_b, ["basket", "item_b"], "left_semi"
    )
    return baskets_with_both.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _index_sequence(length: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), length - 1)
