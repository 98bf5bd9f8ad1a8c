"""Approximate reports that accept a documented error in exchange for bounded-size summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tillhouse.analytics.sales import aggregate_by_grains
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.kpis import with_day_column

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def build_reach_sketches(history: DataFrame) -> DataFrame:
    """Return the line count and HLL sketches of distinct customers and orders per day and country."""
    return (
        with_day_column(history)
        .groupBy("day", "country")
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch("order_id").alias("orders"),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders at four grains using only the output of `build_reach_sketches`.

    Unlike exact daily counts, sketches are mergeable: a customer seen on several days still counts once.
    """
    grains = {
        "day_country": ["month", "day", "country"],
        "month_country": ["month", "country"],
        "month": ["month"],
        "total": [],
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_est")
        for name in ("customers", "orders")
    ]
    measures = [F.sum("line_count").alias("line_count"), *estimates]
    return aggregate_by_grains(
        sketches.withColumn("month", truncate_to_month("day")), grains, measures
    ).selectExpr(
        "grain",
        "coalesce(day, month) AS period",
        "country",
        "line_count",
        "customers_est",
        "orders_est",
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 order amounts per currency and payment type.

    Each quantile is an observed amount, with a rank error of at most 0.01% of the order count.
    """
    summary = (
        transactions.dropna(subset="amount")
        .groupBy("currency", "payment_type")
        .agg(
            count("*").alias("orders"),
            F.min("amount").alias("min_amount"),
            percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
            F.max("amount").alias("max_amount"),
        )
    )
    return summary.selectExpr(
        "currency",
        "payment_type",
        "orders",
        "min_amount",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
        "max_amount",
    )


def find_best_sellers(history: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return products that account for at least 1 / `share_denominator` of a month's units (0.5% by default).

    At most `share_denominator` products can meet the threshold, so only that many rows per month, plus the
    monthly total, are kept after aggregation. Summing per product is cheap, so `units_est` is exact.
    """
    lines = history.dropna(subset="product_id").withColumn(
        "month", truncate_to_month("order_date")
    )
    units = lines.groupingSets(
        [["month", "product_id"], ["month"]], "month", "product_id"
    )
    units = units.agg(F.sum("quantity").alias("units_est"))
    candidates = top_per_group(
        units, ["month"], [desc("units_est")], share_denominator + 1, "place"
    )
    return (
        candidates.withColumn(
            "month_units", F.max("units_est").over(Window.partitionBy("month"))
        )
        .filter(
            f"product_id IS NOT NULL AND units_est > (month_units - 1) DIV {share_denominator}"
        )
        .select("month", "product_id", "units_est", "month_units")
    )
