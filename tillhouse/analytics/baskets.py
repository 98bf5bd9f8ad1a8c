"""Market basket analysis. A basket is the set of products in one order, with no size limit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.operators.companions import top_cooccurring_items
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def build_basket_items(history: DataFrame) -> DataFrame:
    """Return one row per order (`basket`) and product (`item`), materialized because callers read it repeatedly."""
    return materialize(
        history.selectExpr("order_id AS basket", "product_id AS item")
        .dropna()
        .distinct()
    )


def find_top_product_pairs(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top `limit` co-occurring products, requiring at least two shared orders.

    `confidence` is the fraction of the product's orders that contain the other product. `lift` is that
    confidence divided by the other product's share of all orders.
    """
    basket_items = build_basket_items(history)
    order_counts = basket_items.groupBy("item").agg(count("*").alias("orders"))
    pairs = lookup(top_cooccurring_items(basket_items, limit), order_counts, "item")
    return lookup(
        pairs, order_counts.toDF("other", "other_orders"), "other"
    ).selectExpr(
        "item AS product_id",
        "rank AS pair_rank",
        "other AS other_product_id",
        "shared AS shared_orders",
        "shared / orders AS confidence",
        f"shared / orders * {_count_baskets(basket_items)} / other_orders AS lift",
    )


def frequent_product_sets(
    history: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more products found in at least `min_orders` orders and `min_support` of all orders."""
    basket_items = build_basket_items(history)
    num_baskets = _count_baskets(basket_items)
    itemsets = frequent_itemsets(
        basket_items, max(min_orders, math.ceil(num_baskets * min_support))
    )
    return itemsets.filter("size(items) > 1").selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "baskets AS orders",
        f"try_divide(baskets, {num_baskets}) AS support",
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
