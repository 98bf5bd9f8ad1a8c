"""Transformations for the final layer: the sales view and the KPI tables.

Null grouping keys form their own group. Currencies are not converted, and partner orders count regardless of status.

Only region KPIs need the customer table, so the others are computed directly from sales history. Distinct counts
are exact; Spark shuffles them by grouping key and ID, so a skewed day or product is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
)

from tillhouse.functions.numbers import cast_to_money, money_sum
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.joins import lookup


def sales_amounts() -> list[Column]:
    """Return aggregate expressions for the additive measures: `units`, `revenue`, `cogs` and `gross_margin`."""
    return [
        F.sum("quantity").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("cogs"),
        cast_to_money(F.sum("revenue") - F.sum("cogs")).alias("gross_margin"),
    ]


def sales_totals(
    sales_lines: DataFrame, keys: Sequence[Column | str], count_customers: bool = False
) -> DataFrame:
    """Aggregate sales lines by `keys` into distinct `orders`, optionally distinct `customers`, and `sales_amounts`."""
    count_exprs = [count_distinct("order_id").alias("orders")]
    if count_customers:
        count_exprs.append(count_distinct("customer_id").alias("customers"))
    return sales_lines.groupBy(*keys).agg(*count_exprs, *sales_amounts())


def distinct_order_and_customer_ids(
    sales_lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct `order_id` and one per distinct `customer_id` in each group, with the other ID null."""
    ids = sales_lines.selectExpr(
        *keys, "stack(2, order_id, NULL, NULL, customer_id) AS (order_id, customer_id)"
    )
    return ids.dropna("all", subset=["order_id", "customer_id"]).distinct()


def partner_totals(orders: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate `orders`, `units` and `revenue` by `day` (a date), partner and `dimensions`, skipping null `event_ts`.

    The input has one row per order, so a plain count avoids the extra shuffle of a distinct count.
    """
    return (
        orders.filter("event_ts IS NOT NULL")
        .groupBy(truncate_to_day("event_ts").alias("day"), "partner", *dimensions)
        .agg(
            count("partner_order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            money_sum(order_value()).alias("revenue"),
        )
    )


def order_value() -> Column:
    """Return the value of a partner order: quantity times unit price."""
    return expr("quantity * unit_price")


def with_day_column(history: DataFrame) -> DataFrame:
    """Rename `order_date` to `day` to match the KPI tables."""
    return history.withColumnRenamed("order_date", "day")


def hist_sales_day(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the sales view: valid sales lines with gross margin and customer region. `country` is the country of sale."""
    regions = customers.select("customer_id", "region")
    sales_lines = lookup(
        with_day_column(history).drop("region"),
        regions,
        "customer_id",
        spread=["order_id", "day", "revenue"],
    )
    return sales_lines.selectExpr(
        "day",
        "order_id",
        "customer_id",
        "region",
        "product_id",
        "category",
        "subcategory",
        "country",
        "quantity",
        "revenue",
        "cogs",
        "revenue - cogs AS gross_margin",
    )


def daily_region_sales(sales_view: DataFrame) -> DataFrame:
    """Aggregate sales by day and customer region."""
    return sales_totals(sales_view, ["day", "region"], count_customers=True)


def daily_country_sales(history: DataFrame) -> DataFrame:
    """Aggregate sales by day and country of sale."""
    return sales_totals(
        with_day_column(history), ["day", "country"], count_customers=True
    )


def daily_product_sales(history: DataFrame) -> DataFrame:
    """Aggregate sales by day and product."""
    return sales_totals(with_day_column(history), ["day", "product_id"])


def daily_category_sales(history: DataFrame) -> DataFrame:
    """Aggregate sales by day and by the category and subcategory recorded at the time of sale.

    Measures and order IDs go in separate rows, so measures are pre-aggregated per group and IDs shuffle without them.
    """
    keys = ["day", "category", "subcategory"]
    stack_expr = "stack(2, order_id, NULL, NULL, NULL, NULL, quantity, revenue, cogs) AS (order_id, quantity, revenue, cogs)"
    return sales_totals(with_day_column(history).selectExpr(*keys, stack_expr), keys)


def top_products(history: DataFrame) -> DataFrame:
    """Compute all-time totals per product. Stored tables are unordered, so consumers must sort by revenue."""
    return sales_totals(history, ["product_id"]).drop("cogs")


def daily_product_sales_enriched(
    product_sales: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich daily product KPIs with catalog name, category and brand, falling back to the sales history category.

    The join fans out to one row per category a product has in history, so summing this table can double count.
    Product attributes are combined first, so the large KPI table is joined only once.
    """
    history_categories = history.selectExpr(
        "product_id", "category AS filed_under"
    ).distinct()
    catalog = products.selectExpr(
        "sku AS product_id", "product_name", "category", "brand"
    )
    product_attrs = history_categories.join(catalog, "product_id", "left").selectExpr(
        "product_id",
        "product_name",
        "coalesce(category, filed_under) AS category",
        "brand",
    )
    measures = [
        name for name in product_sales.columns if name not in ("day", "product_id")
    ]
    return lookup(product_sales, product_attrs, "product_id").select(
        "day", *product_attrs.columns, *measures
    )


def daily_partner_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by day and partner, with `day` as a midnight timestamp."""
    return _cast_day_to_timestamp(partner_totals(orders))


def partner_totals_by_brand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `partner_totals` by catalog category and brand, which are null for unmatched SKUs.

    Orders are pre-aggregated to one row per day, partner and SKU, so high-volume SKUs do not skew the join.
    """
    sku_totals = lookup(
        partner_totals(orders, "sku"),
        products.select("sku", "category", "brand"),
        "sku",
    )
    return sku_totals.groupBy("day", "partner", "category", "brand").agg(
        *(F.sum(measure).alias(measure) for measure in ("orders", "units", "revenue"))
    )


def daily_partner_sales_enriched(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by day, partner, category and brand, with `day` as a midnight timestamp."""
    return _cast_day_to_timestamp(partner_totals_by_brand(orders, products))


def filter_last_days(history: DataFrame, num_days: int = 10) -> DataFrame:
    """Filter to the latest `num_days` dates with sales, which is enough for `most_recent` to return that many KPI rows."""
    latest_dates = (
        history.select("order_date")
        .distinct()
        .orderBy(desc("order_date"))
        .limit(num_days)
    )
    return history.join(broadcast(latest_dates), "order_date", "left_semi")


def most_recent(
    kpi_df: DataFrame, keys: Sequence[str], num_rows: int = 10
) -> DataFrame:
    """Return the first `num_rows` KPI rows, ordered by day descending, then by `keys` ascending with nulls last."""
    return kpi_df.orderBy(desc("day"), *map(asc_nulls_last, keys)).limit(num_rows)


def _cast_day_to_timestamp(kpi_df: DataFrame) -> DataFrame:
    return kpi_df.withColumn("day", col("day").cast("timestamp_ntz"))
