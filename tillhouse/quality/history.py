"""Sales history checks for issues the quality rules cannot detect: gaps, duplicates and price outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    lead,
    lit,
    size,
    sort_array,
    weekday,
    when,
)

from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.joins import lookup
from tillhouse.plans.kpis import with_day_column

_WEEKS_COMPARED = 8


def month_region_counts(history: DataFrame) -> DataFrame:
    """Count rows as `c` by month and the history's `region` column, keeping groups with more than one row."""
    return (
        history.groupBy(truncate_to_month("order_date").alias("month"), "region")
        .agg(count("*").alias("c"))
        .filter("c > 1")
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows that are duplicated across all columns, with their occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies")).filter("copies > 1")


def price_outliers(history: DataFrame, factor: int = 10) -> DataFrame:
    """Find valid order lines priced more than `factor` times above or below their product's median price.

    The quality rules only check ranges, so a price sent in cents passes them and inflates every KPI. `usual_price`
    is the lower median of the positive prices. `reason` is too_high, too_low, or free for a price of 0.
    """
    lines = history.select(
        "order_id", "order_date", "product_id", "unit_price", "revenue"
    )
    price_counts = (
        lines.filter("unit_price > 0").groupBy("product_id", "unit_price").count()
    )
    product_key = ["product_id"]
    running_window = Window.partitionBy(product_key).orderBy("unit_price")
    product_window = Window.partitionBy(product_key)
    upper_half = price_counts.withColumn(
        "is_upper",
        2 * F.sum("count").over(running_window) >= F.sum("count").over(product_window),
    )
    median_prices = (
        upper_half.filter("is_upper")
        .groupBy(product_key)
        .agg(F.min("unit_price").alias("usual_price"))
    )
    reason = (
        when(col("unit_price") == 0, "free")
        .when(col("unit_price") > factor * col("usual_price"), "too_high")
        .when(factor * col("unit_price") < col("usual_price"), "too_low")
    )
    joined_df = lookup(
        lines, median_prices, "product_id", "inner", spread=["order_id", "order_date"]
    )
    return joined_df.withColumn("reason", reason).dropna(subset="reason")


def daily_order_anomalies(history: DataFrame) -> DataFrame:
    """Compare each country's daily `orders` with `usual_orders`, the same-weekday median of the prior eight weeks.

    `flag` is high above twice the median, low below half of it, and normal otherwise. Days without sales between
    a country's first and last sale count as 0. The window runs over daily counts, so the date range bounds its size.
    """
    daily_orders = (
        with_day_column(history).dropna(subset="country").groupBy("country", "day")
    )
    daily_orders = daily_orders.agg(count_distinct("order_id").alias("orders"))

    # Fill date gaps by generating zero-order rows between each day with sales and the next.
    next_day = lead("day").over(Window.partitionBy("country").orderBy("day"))
    spans = daily_orders.withColumn("span", coalesce(datediff(next_day, "day"), lit(1)))
    filled_df = spans.selectExpr("*", "explode(sequence(0, span - 1)) AS step")
    filled_df = filled_df.selectExpr(
        "country", "date_add(day, step) AS day", "IF(step = 0, orders, 0) AS orders"
    )

    lookback_window = (
        Window.partitionBy("country", weekday("day"))
        .orderBy("day")
        .rowsBetween(-_WEEKS_COMPARED, -1)
    )
    midpoint = _WEEKS_COMPARED // 2
    return (
        filled_df.withColumn(
            "earlier", sort_array(collect_list("orders").over(lookback_window))
        )
        .filter(size("earlier") == _WEEKS_COMPARED)
        .selectExpr(
            "country",
            "day",
            "orders",
            f"(earlier[{midpoint - 1}] + earlier[{midpoint}]) / 2 AS usual_orders",
        )
        .selectExpr(
            "*",
            "CASE WHEN orders > 2 * usual_orders THEN 'high' WHEN orders < usual_orders / 2 THEN 'low'"
            " ELSE 'normal' END AS flag",
        )
    )
