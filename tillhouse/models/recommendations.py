"""Top-k recommendations of products that each customer has not yet purchased.

A product's score is the probability that the customer's next new product is from its category, times the
product's share of that category's buyers. The category probability is estimated from the customer's own
purchases, smoothed towards the global distribution when they have few.

The top-k results are exact without scoring any customer against the whole catalogue. The score is monotonic
in popularity within a category, and also across all categories that a customer has not purchased from.
Candidates can therefore be limited to the customer's top unpurchased products in a few popularity rankings.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from tillhouse.analytics.customers import filter_identified_customers
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.timelines import Timelines, count_before
from tillhouse.session import materialize

# Number of purchased products at which a customer's own preferences and the global prior have equal weight.
POPULARITY_WEIGHT = 20

_OVERALL_RANKING = "overall"
_POSITION_KEYS = ["chart", "position"]

# Number of zero-based ranking positions that fit in a 64-bit mask.
_TOP_POSITIONS = 64

# Approximate upper bound on the number of candidates ranked by one task.
CANDIDATES_PER_TASK = 1_000_000


class Recommender:
    """Recommends `limit` products to each customer in the training history, which ends at `trained_until`."""

    def __init__(self, history: DataFrame, trained_until: date, limit: int = 5):
        self.limit = limit
        order_lines = filter_identified_customers(history).dropna(subset="product_id")
        self._later = order_lines.filter(col("order_date") > trained_until)
        training = order_lines.filter(col("order_date") <= trained_until)

        purchases = materialize(training.select("customer_id", "product_id").distinct())
        rankings = _build_popularity_rankings(training, purchases)
        positions = rankings.select("product_id", "chart", "position")
        purchased_positions = lookup(
            purchases, positions, "product_id", "inner", spread=["customer_id"]
        )
        self._offers = materialize(
            _rank_candidates(
                _generate_candidates(purchased_positions, rankings, limit),
                purchases.count(),
                limit,
            )
        )

    def picks(self) -> DataFrame:
        """Return the recommendations as `customer_id`, one-based `pick_rank`, `product_id` and `score`."""
        recommendations = self._offers.filter(col("pick_rank") <= self.limit)
        return recommendations.select("customer_id", "pick_rank", "product_id", "score")

    def evaluate(self) -> DataFrame:
        """Return one row counting customers with a holdout hit, for the model and for the popularity baseline."""
        holdout_purchases = self._later.select("customer_id", "product_id").distinct()
        hits = self._offers.join(
            holdout_purchases, ["customer_id", "product_id"], "left_semi"
        ).groupBy("customer_id")
        hits = hits.agg(
            F.min("pick_rank").alias("model"), F.min("popular_rank").alias("baseline")
        )
        return hits.selectExpr(
            *(
                f"count_if({name} <= {self.limit}) AS {name}_hits"
                for name in ("model", "baseline")
            )
        )


def _build_popularity_rankings(training: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each product's `position` by buyer count, both overall and within its most frequent category."""
    category_counts = training.groupBy(
        "product_id", expr("'category:' || coalesce(category, '') AS shelf")
    ).count()
    primary_categories = top_per_group(
        category_counts, ["product_id"], [desc("count"), "shelf"], 1, "place"
    ).drop("count", "place")
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    products = materialize(buyer_counts.join(primary_categories, "product_id"))

    entries = products.selectExpr(
        "*", "-buyers AS lead", f"explode(array(shelf, '{_OVERALL_RANKING}')) AS chart"
    )
    ranked = Timelines(entries, "chart", ["lead", "product_id"]).annotate(
        entries, position=count_before()
    )
    category_totals = products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    return materialize(lookup(ranked.drop("lead"), category_totals, "shelf"))


def _generate_candidates(
    purchased_positions: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Generate candidates covering each customer's top `limit` unpurchased products per ranking they purchased from.

    For nearly all customers these are within the top positions and can be read from a bitmask of their purchases.
    """
    purchased_mask = expr(
        f"bit_or(IF(position < {_TOP_POSITIONS}, shiftleft(1L, int(position)), 0)) AS taken"
    )
    profiles = materialize(
        purchased_positions.groupBy("customer_id", "chart").agg(
            count("*").alias("bought"), purchased_mask
        )
    )
    fits_in_mask = bit_count("taken") <= _TOP_POSITIONS - limit
    top_positions = profiles.filter(fits_in_mask).selectExpr(
        "*", f"explode(sequence(0, bit_count(taken) + {limit - 1})) AS position"
    )
    candidates = _join_rankings(
        top_positions.filter("getbit(taken, position) = 0"),
        rankings.filter(f"position < {_TOP_POSITIONS}"),
    )
    overflow_profiles = profiles.filter(~fits_in_mask)
    if overflow_profiles.isEmpty():
        return candidates
    return union_all(
        [
            candidates,
            _join_rankings(
                _unpurchased_positions(purchased_positions, overflow_profiles, limit),
                rankings,
            ),
        ]
    )


def _join_rankings(positions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join positions to rankings. The top overall positions are hot keys shared by most customers, so they are salted."""
    positions, rankings = (
        df.withColumn("place", to_json(struct(*_POSITION_KEYS)))
        for df in (positions, rankings)
    )
    return lookup(
        positions,
        rankings.drop(*_POSITION_KEYS),
        "place",
        "inner",
        spread=["customer_id"],
    ).drop("place")


def _unpurchased_positions(
    purchased_positions: DataFrame, profiles: DataFrame, limit: int
) -> DataFrame:
    """Find the first `limit` unpurchased positions for customers who purchased most or all of a ranking's top products.

    These lie within `limit` positions after the start of the ranking or after a purchased product near the top.
    Generating them from each purchase distributes a heavy buyer's work across many tasks.
    """
    keys = ["customer_id", "chart", "bought"]
    near_top = purchased_positions.join(profiles, ["customer_id", "chart"]).filter(
        col("position") < col("bought") + limit
    )
    start_positions = near_top.select(*keys, "position").union(
        profiles.select(*keys, lit(-1))
    )
    expanded = start_positions.selectExpr(
        *keys, "position", f"explode(sequence(0, {limit})) AS step"
    )
    expanded = expanded.groupBy(*keys, expr("position + step AS position")).agg(
        F.min("step").alias("step")
    )
    return top_per_group(
        expanded.filter("step > 0"), keys, ["position"], limit, "place"
    ).drop("step", "place")


def _rank_candidates(
    candidates: DataFrame, total_purchases: int, limit: int
) -> DataFrame:
    """Return each customer's top `limit` candidates by `score` and, as a baseline, by popularity.

    Candidates compress so well that partitions sized by shuffle bytes would each hold millions of rows, so they are
    sized by row count. Each purchase appears in two rankings and adds at most `limit` + 1 candidates to each.
    """
    max_candidates = 2 * (limit + 1) * total_purchases
    num_partitions = max(
        max_candidates // CANDIDATES_PER_TASK + 1,
        candidates.sparkSession.sparkContext.defaultParallelism,
    )
    is_overall = col("chart") == _OVERALL_RANKING
    preference_weight = when(is_overall, 0).otherwise(
        col("bought") / col("shelf_buyers")
    )
    weight = col("buyers") * (
        preference_weight + POPULARITY_WEIGHT / max(total_purchases, 1)
    )
    products = candidates.repartition(num_partitions, "customer_id").groupBy(
        "customer_id", "product_id", "buyers"
    )
    products = products.agg(
        F.max(weight).alias("weight"), F.max("bought").alias("bought")
    )

    customer_window = Window.partitionBy("customer_id")
    weight_window = customer_window.orderBy(desc("weight"), "product_id")
    purchase_count = F.max("bought").over(
        weight_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = products.select(
        "customer_id",
        "product_id",
        (col("weight") / (purchase_count + POPULARITY_WEIGHT)).alias("score"),
        row_number().over(weight_window).alias("pick_rank"),
        row_number()
        .over(customer_window.orderBy(desc("buyers"), "product_id"))
        .alias("popular_rank"),
    )
    return ranked.filter(least("pick_rank", "popular_rank") <= limit)
