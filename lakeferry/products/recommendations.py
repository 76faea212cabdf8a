"""Product recommendations based on customer clusters.

Customers and products are co-clustered by label propagation, and each customer is recommended
the most popular products in their cluster. No step cross joins customers with products or
self-joins a customer's purchases, so the cost is linear in purchases even for the guest account.

A typical customer's purchases are collected into one basket row and compared only with the
top-ranked products. Customers who exceed the basket size keep one row per product, which bounds
the row size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.joins import skew_join
from lakeferry.operators.latest import top_per_key
from lakeferry.operators.running import with_running_aggregates
from lakeferry.plans.scratch import materialize, materialize_measured
from lakeferry.products.versions import PRODUCT, filter_identified_versions
from lakeferry.sales.facts import customer_sales

# Group ID for all customers. Cluster IDs are non-negative hashes, so they cannot collide with it.
_GLOBAL_GROUP = -1

_RANKING_ORDER = ("rarity", PRODUCT)
_RANK_SENTINEL = 1 << 48
_RANKS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class _CustomerPurchases:
    """Purchases split into per-customer arrays (``baskets``) and overflow rows (``loose``)."""

    baskets: DataFrame
    loose: DataFrame
    basket_size: int
    customers: int
    wide_customers: int
    widest: int

    def wide(self, customers: DataFrame) -> DataFrame:
        """Return the overflow customers: those with more than ``basket_size`` products."""
        return customers.filter(F.col("links") > self.basket_size)

    def joined_to(self, customers: DataFrame) -> DataFrame:
        """Join purchases to ``customers``, returning one row per customer and product."""
        baskets = self.baskets.join(customers, "customerkey")
        overflow_customers = self.wide(customers)
        overflow = skew_join(
            self.loose, overflow_customers, ["customerkey"], largest_group=self.widest
        )
        return baskets.select(*customers.columns, F.inline("basket")).unionByName(
            overflow
        )


def get_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``customerkey``, product and ``order_date`` for dated sales of known products."""
    lines = customer_sales(sales).select("customerkey", "productkey", "order_date")
    joined = skew_join(lines, filter_identified_versions(products), ["productkey"])
    return joined.select("customerkey", PRODUCT, "order_date")


def recommend(
    history: DataFrame, top_n: int = 5, passes: int = 2, basket_size: int = 256
) -> DataFrame:
    """Recommend ``top_n`` unpurchased products per customer, given the `get_purchases` output.

    Products are ranked by buyer count within the customer's cluster. If the cluster has too few
    candidates, the rest come from the products with the most buyers overall. ``basket_size``
    limits the purchases collected into one row and does not affect the result.
    """
    interactions = materialize(
        history.groupBy("customerkey", PRODUCT).agg(F.count("*").alias("times"))
    )
    buyer_counts = materialize(
        interactions.groupBy(PRODUCT).agg(F.count("*").alias("links"))
    )
    purchases = _group_purchases(interactions, basket_size)
    clusters = _cluster_customers(purchases, buyer_counts, passes)
    scores = materialize(
        _count_buyers_by_group(purchases.joined_to(clusters), buyer_counts)
    )
    recommendations = _recommend_for_baskets(purchases, clusters, scores, top_n)
    if not purchases.wide_customers:
        return recommendations
    return recommendations.union(
        _recommend_for_overflow(purchases, clusters, scores, top_n)
    )


def _group_purchases(interactions: DataFrame, basket_size: int) -> _CustomerPurchases:
    is_overflow = F.col("breadth") > basket_size
    product_counts, metrics = materialize_measured(
        interactions.groupBy("customerkey").agg(F.count("*").alias("breadth")),
        customers=F.count("*"),
        wide_customers=F.count_if(is_overflow),
        widest=F.coalesce(F.max("breadth"), F.lit(0)),
    )
    overflow_keys = materialize(
        product_counts.filter(is_overflow).select("customerkey")
    )
    overflow, basket_rows = (
        skew_join(interactions, overflow_keys, ["customerkey"], how, metrics["widest"])
        for how in ("left_semi", "left_anti")
    )
    # A customer's rows are spread across partitions, so map-side aggregation would not help.
    by_customer = basket_rows.repartition("customerkey").groupBy("customerkey")
    baskets = by_customer.agg(
        F.collect_list(F.struct(PRODUCT, "times")).alias("basket")
    )
    return _CustomerPurchases(
        materialize(baskets), materialize(overflow), basket_size, **metrics
    )


def _recommend_for_baskets(
    purchases: _CustomerPurchases, clusters: DataFrame, scores: DataFrame, top_n: int
) -> DataFrame:
    """Recommend from the first k + ``top_n`` ranks, which suffice for a basket of k products."""
    sorted_products = F.sort_array(F.collect_list(F.struct("place", PRODUCT)))[PRODUCT]
    ranked = top_per_key(
        scores, ["taste"], _RANKING_ORDER, purchases.basket_size + top_n, "place"
    )
    top_products = materialize(
        ranked.groupBy("taste").agg(sorted_products.alias("top"))
    )
    global_top = top_products.filter(F.col("taste") == _GLOBAL_GROUP).select(
        F.col("top").alias("overall")
    )
    customers = purchases.baskets.join(clusters, "customerkey")
    customers = skew_join(
        customers, top_products, ["taste"], largest_group=purchases.customers
    )
    purchased = F.col("basket")[PRODUCT]
    candidates = F.concat(
        *(F.slice(name, 1, F.size(purchased) + top_n) for name in ("top", "overall"))
    )
    top_candidates = F.slice(F.array_except(candidates, purchased), 1, top_n)
    recommendations = customers.crossJoin(F.broadcast(global_top)).select(
        "customerkey", F.posexplode(top_candidates).alias("index", PRODUCT)
    )
    return recommendations.select(
        "customerkey", (F.col("index") + 1).alias("rec_rank"), PRODUCT
    )


def _recommend_for_overflow(
    purchases: _CustomerPurchases, clusters: DataFrame, scores: DataFrame, top_n: int
) -> DataFrame:
    """Compute equivalent recommendations for overflow customers from gaps in purchased ranks."""
    group_ids = F.explode(F.array("taste", F.lit(_GLOBAL_GROUP)))
    memberships = purchases.wide(clusters).withColumn("taste", group_ids)
    num_customers = purchases.wide_customers
    joined = skew_join(
        purchases.loose, memberships, ["customerkey"], largest_group=purchases.widest
    )
    rankings = materialize(
        _rank_products(scores, materialize(memberships.select("taste").distinct()))
    )
    purchased = skew_join(
        joined, rankings, ["taste", PRODUCT], largest_group=num_customers
    )

    unpurchased_ranks = _find_unpurchased_ranks(purchased, memberships, top_n)
    top_ranks = top_per_key(
        unpurchased_ranks, ["customerkey", "taste"], ["place"], top_n, "choice"
    )
    candidates = skew_join(
        top_ranks, rankings, ["taste", "place"], largest_group=num_customers
    )
    priority = F.min(F.struct(F.col("taste") == _GLOBAL_GROUP, "place")).alias("merit")
    deduplicated = candidates.groupBy("customerkey", PRODUCT).agg(priority)
    ranked = top_per_key(deduplicated, ["customerkey"], ["merit"], top_n, "rec_rank")
    return ranked.select("customerkey", "rec_rank", PRODUCT)


def _find_unpurchased_ranks(
    purchased: DataFrame, memberships: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` ranks of each gap in a customer's purchased ranks, per group."""
    keys = ["customerkey", "taste"]
    rank = F.col("place")
    sentinels = memberships.select(*keys, F.lit(_RANK_SENTINEL))
    boundaries = materialize(purchased.select(*keys, "place").union(sentinels))
    block = F.floor(rank / _RANKS_PER_BLOCK)
    gaps = with_running_aggregates(
        boundaries, keys, ["place"], {"previous": (F.max, rank)}, block
    )
    gap_start = F.coalesce("previous", F.lit(0)) + 1
    gap_ranks = F.sequence(gap_start, F.least(gap_start + top_n, rank) - 1)
    return gaps.filter(gap_start < rank).select(
        *keys, F.explode(gap_ranks).alias("place")
    )


def _cluster_customers(
    purchases: _CustomerPurchases, buyer_counts: DataFrame, passes: int
) -> DataFrame:
    """Return each customer's cluster label (``taste``) and distinct product count (``links``).

    Every product starts with its own label. Customers then take the label with the highest
    weighted vote among their products, and products do the same among their buyers. Bestsellers
    and customers with many products are down-weighted because they carry little signal.
    """
    frequency_weight = 1 + F.log("times")
    item_id = F.shiftrightunsigned(F.xxhash64(PRODUCT), 1)
    basket_rows = purchases.baskets.select("customerkey", F.inline("basket"))

    def assign_labels(votes: DataFrame, key: str, weight: Column) -> DataFrame:
        # Integer sums do not depend on row order, which keeps tie-breaking deterministic.
        total = F.sum(F.ceil(weight * 10_000)).alias("votes")
        label_scores = votes.groupBy(key, "taste").agg(
            total, F.count("*").alias("links")
        )
        top_label = F.max_by("taste", F.struct("votes", "taste")).alias("taste")
        return label_scores.groupBy(key).agg(top_label, F.sum("links").alias("links"))

    def label_customers(products: DataFrame) -> DataFrame:
        def join_product_labels(df: DataFrame, num_customers: int) -> DataFrame:
            by_item = df.select("customerkey", item_id.alias("item"), "times")
            return skew_join(by_item, products, ["item"], largest_group=num_customers)

        weight = frequency_weight * F.log1p(purchases.customers / F.col("links"))
        # Baskets are small, so both aggregations can share a single shuffle by customer.
        basket_votes = join_product_labels(
            basket_rows, purchases.customers
        ).repartition("customerkey")
        labels = assign_labels(basket_votes, "customerkey", weight)
        if purchases.wide_customers:
            overflow_votes = join_product_labels(
                purchases.loose, purchases.wide_customers
            )
            labels = labels.union(assign_labels(overflow_votes, "customerkey", weight))
        return materialize(labels)

    customers = label_customers(
        buyer_counts.select(item_id.alias("item"), item_id.alias("taste"), "links")
    )
    for _ in range(passes):
        buyer_votes = purchases.joined_to(customers).withColumn("item", item_id)
        products = materialize(
            assign_labels(buyer_votes, "item", frequency_weight / F.sqrt("links"))
        )
        customers = label_customers(products)
    return customers


def _count_buyers_by_group(
    labeled_purchases: DataFrame, buyer_counts: DataFrame
) -> DataFrame:
    """Return each product's negated buyer count (``rarity``), per cluster and globally."""
    by_cluster = labeled_purchases.groupBy("taste", PRODUCT).agg(
        (-F.count("*")).alias("rarity")
    )
    return by_cluster.union(
        buyer_counts.select(F.lit(_GLOBAL_GROUP), PRODUCT, -F.col("links"))
    )


def _rank_products(scores: DataFrame, group_ids: DataFrame) -> DataFrame:
    """Rank products within each given group by descending buyer count, as a 1-based ``place``."""
    group_scores = skew_join(scores, group_ids, ["taste"], "left_semi")
    aggregates = {"ahead": (F.sum, F.lit(1).cast("long"))}
    ordered = with_running_aggregates(
        group_scores, ["taste"], _RANKING_ORDER, aggregates
    )
    return ordered.select(
        "taste", PRODUCT, (F.coalesce("ahead", F.lit(0)) + 1).alias("place")
    )
