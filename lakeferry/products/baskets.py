"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.joins import skew_join
from lakeferry.operators.pairs import frequent_pairs
from lakeferry.plans.scratch import materialize, materialize_measured
from lakeferry.products.versions import PRODUCT, filter_identified_versions


def basket_pairs(
    sales: DataFrame, products: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their ``lift``.

    A lift of 2 means twice as many shared orders as expected by chance. Returns and order lines
    without a quantity are excluded, and all versions of a product count as one product.
    """
    valid_sales = sales.filter("orderquantity > 0").select(
        "salesordernumber", "productkey"
    )
    order_lines = skew_join(
        valid_sales, filter_identified_versions(products), ["productkey"]
    )
    items = materialize(
        order_lines.select("salesordernumber", PRODUCT)
        .toDF("basket", "item")
        .distinct()
    )
    total_orders = items.select("basket").distinct().count()
    # Products in fewer than min_orders orders cannot form a frequent pair, so prune them first.
    order_counts, item_metrics = materialize_measured(
        items.groupBy("item").count().filter(F.col("count") >= min_orders),
        most=F.max("count"),
    )
    frequent_items = materialize(
        skew_join(items, order_counts, ["item"], "left_semi", item_metrics["most"] or 0)
    )
    pairs, pair_metrics = materialize_measured(
        frequent_pairs(frequent_items, min_orders).toDF(
            "product_a", "product_b", "pair_orders"
        ),
        rows=F.count("*"),
    )
    for side in "ab":
        join_key = f"product_{side}"
        side_counts = order_counts.toDF(join_key, f"{side}_orders")
        pairs = skew_join(
            pairs, side_counts, [join_key], largest_group=pair_metrics["rows"]
        )
    lift = F.col("pair_orders") / F.col("a_orders") * total_orders / F.col("b_orders")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "a_orders",
        "b_orders",
        lift.alias("lift"),
    )
