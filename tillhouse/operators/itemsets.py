"""Frequent itemset mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, count, sort_array

from tillhouse.operators.frames import union_all
from tillhouse.session import materialize, release


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets found in at least `min_baskets` baskets, as sorted `items` and a `baskets` count.

    `basket_items` has one row per `basket` and `item`. Itemsets grow by one item per iteration: within a basket,
    two frequent itemsets that differ only in their last item form a candidate. Infrequent items are pruned before
    baskets are collected into arrays. If `min_baskets` is a fraction s of all baskets, at most
    (mean basket size / s) items are frequent, which bounds the work per basket regardless of basket or table size.
    """
    empty_prefix = array().cast(
        f"array<{basket_items.schema['item'].dataType.simpleString()}>"
    )
    candidates = basket_items.select("basket", empty_prefix.alias("prefix"), "item")
    itemset_dfs, previous_groups = [], None
    while True:
        counts = candidates.groupBy("prefix", "item").agg(count("*").alias("baskets"))
        frequent = materialize(counts.filter(col("baskets") >= min_baskets))
        itemset_dfs.append(
            frequent.selectExpr("array_append(prefix, item) AS items", "baskets")
        )

        prefix_groups = materialize(
            candidates.join(frequent, ["prefix", "item"], "left_semi")
            .groupBy("basket", "prefix")
            .agg(sort_array(collect_list("item")).alias("endings"))
            .filter("size(endings) > 1")
        )
        if previous_groups is not None:
            release(previous_groups)
        if (previous_groups := prefix_groups).isEmpty():
            return union_all(itemset_dfs)
        candidates = prefix_groups.selectExpr(
            "*", "posexplode(endings) AS (position, ending)"
        ).selectExpr(
            "basket",
            "array_append(prefix, ending) AS prefix",
            "slice(endings, position + 2, size(endings)) AS later",
        )
        candidates = candidates.selectExpr("basket", "prefix", "explode(later) AS item")
