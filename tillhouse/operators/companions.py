"""Exact top-k item co-occurrence for baskets of any size.

Counting every pair in a basket is quadratic, and a single order can contain the whole catalogue. Pairs are
therefore enumerated only for small baskets, whose size is bounded. Large baskets are never collected into
arrays or exploded into all their pairs. They contribute in two ways:

1. A pair found in a small basket is looked up in the large baskets of whichever item has fewer. The pair
   is pruned if even sharing all of those baskets could not put it in either item's top k.
2. Any other pair co-occurs only in large baskets, so it can be in an item's top k only if it is also in
   the top k over large baskets alone. `_top_large_basket_pairs` finds those pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    max_by,
    sort_array,
    struct,
)

from tillhouse.functions.sketches import row_set_fingerprint
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import materialize

MAX_SMALL_BASKET_SIZE = 400


def top_cooccurring_items(
    basket_items: DataFrame,
    limit: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """For each `item`, return up to `limit` `other` items that co-occur with it in at least two baskets.

    `basket_items` has one row per `basket` and `item`, and is read several times. `shared` is the co-occurrence
    count, and `rank` orders by it descending, then by `other`. `max_small_basket_size` affects only performance.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(col("size") > max_small_basket_size)
    )
    if not large_baskets.isEmpty():
        large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
        profiles = materialize(_build_item_profiles(large_basket_items))
        small_basket_pairs = materialize(
            _count_pairs(basket_items.join(large_baskets, "basket", "left_anti"))
        )
        initial_top_k = materialize(
            _merge_top_pairs(
                limit,
                _symmetrize_pairs(small_basket_pairs),
                _top_large_basket_pairs(
                    large_basket_items, profiles, limit, max_small_basket_size
                ),
            )
        )
        candidates = materialize(
            _candidate_pairs(
                small_basket_pairs, profiles, initial_top_k.filter(col("rank") == limit)
            )
        )
        return _merge_top_pairs(
            limit,
            initial_top_k.drop("rank"),
            _symmetrize_pairs(_add_large_basket_counts(candidates, large_basket_items)),
        )
    return _rank_pairs(_symmetrize_pairs(_count_pairs(basket_items)), limit)


def _rank_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return top_per_group(pairs, ["item"], [desc("shared"), "other"], limit, "rank")


def _merge_top_pairs(limit: int, *lower_bounds: DataFrame) -> DataFrame:
    """Return the top pairs by maximum count across the inputs, reducing each input to its own top k first."""
    pairs = union_all(_rank_pairs(pairs, limit) for pairs in lower_bounds).groupBy(
        "item", "other"
    )
    return _rank_pairs(pairs.agg(F.max("shared").alias("shared")), limit)


def _count_pairs(small_basket_items: DataFrame) -> DataFrame:
    """Count `shared` baskets per pair with `item` < `other`. Pairs are partially aggregated before the shuffle."""
    baskets = small_basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return (
        baskets.selectExpr("items", "posexplode(items) AS (position, item)")
        .selectExpr("item", "explode(slice(items, position + 2, size(items))) AS other")
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("shared > 1").selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )


def _build_item_profiles(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's large-basket count (`degree`), `largest` basket and 128-bit basket set `signature`."""
    return large_basket_items.groupBy("item").agg(
        count("*").alias("degree"),
        max_by("basket", struct("size", "basket")).alias("largest"),
        row_set_fingerprint("basket").alias("signature"),
    )


def _candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, kth_pairs: DataFrame
) -> DataFrame:
    """Keep pairs whose upper bound reaches either item's top-k threshold, with the lower-degree one as `item`."""
    thresholds = profiles.join(kth_pairs, "item", "left").selectExpr(
        "item", "degree", "coalesce(shared, 2) AS bar"
    )
    thresholds = materialize(thresholds)
    pairs = lookup(pairs, thresholds, "item", "inner", spread=["other"])
    pairs = lookup(
        pairs,
        thresholds.toDF("other", "other_degree", "other_bar"),
        "other",
        "inner",
        spread=["item"],
    )
    pair_exprs = (
        "IF(degree <= other_degree, item, other) AS item",
        "IF(degree <= other_degree, other, item) AS other",
    )
    return pairs.filter(
        "shared + least(degree, other_degree) >= least(bar, other_bar)"
    ).selectExpr(*pair_exprs, "shared")


def _add_large_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    probes = lookup(
        pairs,
        large_basket_items.select("item", "basket"),
        "item",
        "inner",
        spread=["other"],
    )
    matches = probes.join(
        large_basket_items.selectExpr("basket", "item AS other"),
        ["basket", "other"],
        "left_semi",
    )
    return matches.groupBy("item", "other").agg(
        expr("max(shared) + count(*) AS shared")
    )


def _top_large_basket_pairs(
    large_basket_items: DataFrame, profiles: DataFrame, limit: int, items_per_slice: int
) -> DataFrame:
    """Return at least each item's top `limit` co-occurring items and their counts, over large baskets only.

    Items in exactly the same large baskets are equivalent apart from their IDs, so each such group needs only
    one representative on the probe side and its first `limit` + 1 items as candidates. Because a pair must share
    two baskets, the self-join skips the item's largest basket and only checks the resulting matches against it.
    """
    eligible = profiles.filter("degree > 1")
    representatives = large_basket_items.join(
        top_per_group(eligible, ["signature"], ["item"], limit + 1, "seat"), "item"
    )
    representatives = materialize(
        representatives.withColumn("slices", ceil(col("size") / items_per_slice))
    )

    # Salt each basket's probe rows across slices so that no single task self-joins an entire basket.
    probes = representatives.filter("seat = 1 AND basket <> largest")
    probes = probes.selectExpr(
        "signature", "largest", "basket", "pmod(xxhash64(item), slices) AS slice"
    )
    slices = probes.select("basket", "slice").distinct()
    candidates = representatives.selectExpr("basket", "item AS other").join(
        slices, "basket"
    )
    num_partitions = large_basket_items.sparkSession.sparkContext.defaultParallelism * 4
    matches = probes.repartition(num_partitions, "basket", "slice").join(
        candidates.hint("merge"), ["basket", "slice"]
    )
    matches = matches.groupBy("signature", "largest", "other").agg(
        count("*").alias("shared")
    )

    in_largest = representatives.selectExpr(
        "basket AS largest", "item AS other", "1 AS bonus"
    )
    matches = matches.join(in_largest, ["largest", "other"], "left")
    matches = matches.selectExpr(
        "signature", "other", "shared + coalesce(bonus, 0) AS shared"
    ).filter("shared > 1")
    top_matches = top_per_group(
        matches, ["signature"], [desc("shared"), "other"], limit + 1, "rank"
    )
    return (
        lookup(eligible, top_matches, "signature", "inner")
        .filter("item <> other")
        .select("item", "other", "shared")
    )
