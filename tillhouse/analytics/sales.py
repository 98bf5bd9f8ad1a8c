"""Sales reports over longer periods and across feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    get,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    trim,
    unix_date,
    upper,
    when,
)

from tillhouse.functions.numbers import cast_to_money, money_sum, money_sum_or_zero
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.kpis import (
    with_day_column,
    distinct_order_and_customer_ids,
    order_value,
    sales_amounts,
)

# Partner order statuses excluded from net revenue.
LOST_STATUSES = ("CANCELLED", "RETURNED")


def aggregate_by_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate `measures` at several named grains in one pass. The first grain must list every grouping column.

    The `grain` column distinguishes subtotal nulls from nulls in the data.
    """
    group_cols = next(iter(grains.values()))
    grouped = df.groupingSets([list(keys) for keys in grains.values()], *group_cols)
    grain = lit(None)
    for name, keys in grains.items():
        grouping_mask = sum(
            1 << bit
            for bit, column in enumerate(reversed(group_cols))
            if column not in keys
        )
        grain = when(grouping_id() == grouping_mask, name).otherwise(grain)
    totals = grouped.agg(*measures, grain.alias("grain"))
    return totals.select("grain", *totals.columns[:-1])


def monthly_subtotals(history: DataFrame) -> DataFrame:
    """Roll up sales by month, category and subcategory. Distinct counts are exact at every grain.

    Two distinct counts at four grains would expand each line into twelve rows. Instead, sort the groups each
    order or customer appears in, and tag each with the coarsest grain at which it is that id's first occurrence.
    First-occurrence counts are additive, and no window partition has more rows than the report.
    """
    group_cols = ["month", "category", "subcategory"]
    grains = {
        "subcategory": group_cols,
        "category": group_cols[:2],
        "month": group_cols[:1],
        "total": [],
    }
    lines = history.withColumn("month", truncate_to_month("order_date"))

    previous_group = lag(struct(*group_cols)).over(
        Window.partitionBy("order_id", "customer_id").orderBy(*group_cols)
    )
    first_seen_depth = F.expr(
        "CASE WHEN previous IS NULL THEN 0 WHEN previous.month <> month THEN 1"
        " WHEN NOT previous.category <=> category THEN 2 ELSE 3 END AS first_at"
    )
    first_seen_counts = (
        distinct_order_and_customer_ids(lines, group_cols)
        .withColumn("previous", previous_group)
        .groupBy(*group_cols, first_seen_depth)
    )
    first_seen_counts = first_seen_counts.agg(
        count("order_id").alias("orders"), count("customer_id").alias("customers")
    )
    totals = lines.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("quantity", "revenue", "cogs"))
    )

    def count_distinct_at_grain(name: str) -> Column:
        counts_by_depth = array(
            *(
                F.sum(when(col("first_at") <= depth, col(name)))
                for depth in range(len(grains))
            )
        )
        return get(counts_by_depth, len(group_cols) - bit_count(grouping_id())).alias(
            name
        )

    return aggregate_by_grains(
        union_all([first_seen_counts, totals]),
        grains,
        [
            count_distinct_at_grain("orders"),
            count_distinct_at_grain("customers"),
            *sales_amounts(),
        ],
    )


def rolling_country_sales(history: DataFrame, days: int = 28) -> DataFrame:
    """Compute exact orders, customers, units and revenue over the trailing `days` per country and day with sales.

    Exploding each line into every window that contains it would multiply the row count by `days`. Instead, each
    order or customer emits +1 on an active day and -1 when it is next active or leaves the window, whichever
    comes first. The running sum of these deltas is the distinct count. Every window partition has at most one
    row per day, so its size is bounded by the date range.
    """
    lines = with_day_column(history)
    next_active_day = lead("day").over(
        Window.partitionBy("country", "order_id", "customer_id").orderBy("day")
    )
    intervals = distinct_order_and_customer_ids(lines, ["country", "day"]).withColumn(
        "until", least(next_active_day, date_add("day", days))
    )
    count_deltas = intervals.selectExpr(
        "*", "stack(2, day, 1, until, -1) AS (step_day, step)"
    ).selectExpr(
        "country",
        "step_day AS day",
        "nvl2(order_id, step, 0) AS orders",
        "nvl2(customer_id, step, 0) AS customers",
    )

    sales = lines.selectExpr("country", "day", "quantity AS units", "revenue")
    daily = union_all([count_deltas, sales]).groupBy("country", "day")
    daily = daily.agg(
        *(
            F.sum(name).alias(name)
            for name in ("orders", "customers", "units", "revenue")
        )
    )

    cumulative_window = Window.partitionBy("country").orderBy("day_no")
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    measures = {
        f"orders_{days}d": F.sum("orders").over(cumulative_window),
        f"customers_{days}d": F.sum("customers").over(cumulative_window),
        f"units_{days}d": F.sum("units").over(trailing_window),
        f"revenue_{days}d": cast_to_money(F.sum("revenue").over(trailing_window)),
    }
    rolling_totals = daily.withColumn("day_no", unix_date("day")).withColumns(measures)
    return rolling_totals.filter("units IS NOT NULL").select(
        "day", "country", *measures
    )


def top_products_per_region_month(
    sales_view: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` products by revenue per month and region, with product names and revenue share.

    Each group's total is included as a row with a null `product_id` that sorts first. This way history is
    scanned once, and no window partition has more than `limit` + 1 rows.
    """
    group_cols = ["month", "region"]
    lines = sales_view.dropna(subset="product_id").withColumn(
        "month", truncate_to_month("day")
    )
    totals = lines.groupingSets(
        [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
    )
    totals = totals.agg(
        F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue")
    )
    sort_order = [isnotnull("product_id"), desc("revenue"), "product_id"]
    top_products = top_per_group(totals, group_cols, sort_order, limit + 1, "place")
    top_products = top_products.withColumn(
        "whole", min_by("revenue", "place").over(Window.partitionBy(*group_cols))
    ).filter("place > 1")
    return top_products.join(
        products.selectExpr("sku AS product_id", "product_name"), "product_id", "left"
    ).selectExpr(
        *group_cols,
        "place - 1 AS sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(whole)) AS revenue_share",
    )


def daily_revenue_all_feeds(
    transactions: DataFrame, history: DataFrame, partner_orders: DataFrame
) -> DataFrame:
    """Compute daily orders and revenue for each of the three sales feeds. Orders are not matched across feeds."""
    feeds = {
        "tx": (
            transactions,
            truncate_to_day("order_ts"),
            count("order_id"),
            col("amount"),
        ),
        "history": (
            history,
            col("order_date"),
            count_distinct("order_id"),
            col("revenue"),
        ),
        "partner": (
            partner_orders,
            truncate_to_day("event_ts"),
            count("partner_order_id"),
            order_value(),
        ),
    }
    daily_dfs, measures = [], []
    for feed, (df, day, order_count, amount) in feeds.items():
        orders_col = f"{feed}_orders"
        revenue_col = f"{feed}_revenue"
        daily_dfs.append(
            df.groupBy(day.alias("day")).agg(
                order_count.alias(orders_col), F.sum(amount).alias(revenue_col)
            )
        )
        measures += [
            coalesce(F.sum(orders_col), lit(0)).alias(orders_col),
            money_sum_or_zero(revenue_col).alias(revenue_col),
        ]
    return union_all(daily_dfs).dropna(subset="day").groupBy("day").agg(*measures)


def daily_payment_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate payments and refunds separately by day, currency and payment type, for statement reconciliation."""
    return (
        transactions.dropna(subset="order_ts")
        .groupBy(truncate_to_day("order_ts").alias("day"), "currency", "payment_type")
        .agg(
            count_if(col("amount") >= 0).alias("payments"),
            count_if(col("amount") < 0).alias("refunds"),
            money_sum(F.expr("greatest(amount, 0)")).alias("paid"),
            money_sum(F.expr("greatest(-amount, 0)")).alias("refunded"),
        )
    )


def partner_net_sales(partner_orders: DataFrame) -> DataFrame:
    """Compute daily partner revenue, gross and net of currently cancelled or returned orders, which the KPIs include.

    Unlike other string columns, `status` is trimmed and matched case-insensitively.
    """
    is_lost = upper(trim("status")).isin(*LOST_STATUSES)
    return (
        partner_orders.dropna(subset=["partner_order_id", "event_ts"])
        .groupBy(truncate_to_day("event_ts").alias("day"), "partner")
        .agg(
            count("*").alias("orders"),
            count_if(is_lost).alias("lost_orders"),
            money_sum_or_zero(order_value()).alias("gross_revenue"),
            money_sum_or_zero(when(is_lost, 0).otherwise(order_value())).alias(
                "net_revenue"
            ),
        )
    )


def revenue_bridge(history: DataFrame) -> DataFrame:
    """Split year-over-year changes in monthly category revenue into volume, price, and products gained and lost.

    `volume_effect` is a product's change in units times its prior-year average price, rounded to cents, and
    `price_effect` is the remaining change. Products sold in only one of the months count as gained or lost. Months
    are compared only if both have sales. They are paired by aggregation rather than a join, so null keys match.
    """
    keys = ["month", "category", "product_id"]
    monthly = history.groupBy(truncate_to_month("order_date").alias("month"), *keys[1:])
    monthly = monthly.agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    stack_expr = "stack(2, month, units, revenue, NULL, NULL, add_months(month, 12), NULL, NULL, units, revenue)"
    measures = ["units", "revenue", "prior_units", "prior_revenue"]
    yoy_sales = monthly.selectExpr(
        *keys[1:], f"{stack_expr} AS (month, {', '.join(measures)})"
    )
    yoy_sales = yoy_sales.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in measures)
    )

    # Use whole cents and integer division, because a decimal quotient would be rounded twice.
    numerator_cents = "cast(units - prior_units AS decimal(19,0)) * cast(prior_revenue * 100 AS decimal(24,0))"
    abs_volume_effect = f"((2 * abs({numerator_cents}) + prior_units) DIV (2 * cast(prior_units AS decimal(19,0)))) * 0.01"
    yoy_sales = yoy_sales.withColumn(
        "volume", F.expr(f"IF(units < prior_units, -1, 1) * {abs_volume_effect}")
    )
    components = {
        "prior_revenue": "prior_revenue",
        "volume_effect": "volume",
        "price_effect": "revenue - prior_revenue - volume",
        "gained_revenue": "IF(prior_units IS NULL, revenue, NULL)",
        "lost_revenue": "IF(units IS NULL, prior_revenue, NULL)",
        "revenue": "revenue",
    }
    bridge = yoy_sales.groupBy(keys[:2]).agg(
        *(
            money_sum_or_zero(F.expr(expr)).alias(name)
            for name, expr in components.items()
        ),
        *(count(name).alias(name) for name in ("units", "prior_units")),
    )
    both_months_have_sales = (
        least(
            *(
                F.sum(name).over(Window.partitionBy("month"))
                for name in ("units", "prior_units")
            )
        )
        > 0
    )
    return (
        bridge.withColumn("both_sold", both_months_have_sales)
        .filter("both_sold")
        .select(*keys[:2], *components)
    )
