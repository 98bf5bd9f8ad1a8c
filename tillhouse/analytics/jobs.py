"""Job entry points for reports over the source tables or warehouse in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, estimates, sales, versions
from tillhouse.clock import today
from tillhouse.plans.datasets import Datasets
from tillhouse.sources.warehouse import Warehouse


def kpi_monthly_subtotals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute monthly sales by category and subcategory, with subtotals and exact distinct counts."""
    return sales.monthly_subtotals(Datasets(spark, data_dir, as_of).history)


def kpi_rolling_country_sales(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute trailing 28-day orders, active customers, units and revenue for each country and day."""
    return sales.rolling_country_sales(Datasets(spark, data_dir, as_of).history)


def top_products_per_region_month(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the top ten products by revenue for each customer region and month."""
    datasets = Datasets(spark, data_dir, as_of)
    return sales.top_products_per_region_month(datasets.sales_view, datasets.products)


def daily_revenue_all_feeds(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare daily orders and revenue across the transaction, history and partner feeds."""
    datasets = Datasets(spark, data_dir, as_of)
    return sales.daily_revenue_all_feeds(
        datasets.sales_tx, datasets.history, datasets.partner_orders
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Split year-over-year changes in monthly category revenue into volume, price, and products gained and lost."""
    return sales.revenue_bridge(Datasets(spark, data_dir, as_of).history)


def kpi_daily_payment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payments and refunds by currency and payment type."""
    return sales.daily_payment_sales(Datasets(spark, data_dir).sales_tx)


def kpi_partner_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily partner revenue, gross and net of cancellations and returns."""
    return sales.partner_net_sales(Datasets(spark, data_dir).partner_orders)


def customer_sales_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute lifetime orders, revenue, margin and revenue rank for each customer."""
    datasets = Datasets(spark, data_dir, as_of)
    return customers.sales_summary(datasets.history, datasets.customers)


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first purchase."""
    return customers.cohort_retention(Datasets(spark, data_dir, as_of).history)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids whose orders share email addresses."""
    return customers.identity_groups(Datasets(spark, data_dir).sales_tx)


def products_bought_together(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find the five products most often ordered together with each product."""
    return baskets.find_top_product_pairs(Datasets(spark, data_dir, as_of).history)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find all frequent itemsets of two or more products ordered together."""
    return baskets.frequent_product_sets(Datasets(spark, data_dir, as_of).history)


def sales_tx_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of re-sent sales transactions, showing what changed in each version."""
    return versions.transaction_corrections(
        Datasets(spark, data_dir).source("sales_tx_raw")
    )


def product_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the catalogue's full history as SCD Type 2 validity periods."""
    periods = versions.build_product_history(Datasets(spark, data_dir).product_versions)
    return Warehouse(spark, warehouse_dir).replace(
        "ref/product_version_history", periods
    )


def partner_orders_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partner order's price with the catalogue price known at the time of the order."""
    datasets = Datasets(spark, data_dir)
    return versions.orders_at_list_price(
        datasets.partner_orders, datasets.product_versions
    )


def partner_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and out-of-order counts for each partner's order versions."""
    return versions.late_arrivals(Datasets(spark, data_dir).partner_order_changes)


def partner_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between partner order versions in arrival order."""
    return versions.status_transitions(Datasets(spark, data_dir).partner_order_changes)


def partner_kpi_restatements(
    spark: SparkSession, data_dir: str, closed_on: date | None = None
) -> DataFrame:
    """Report partner KPIs restated by data loaded after a month-end close (the latest close by default)."""
    closed_on = closed_on or today().replace(day=1)
    return versions.kpi_restatements(
        Datasets(spark, data_dir).partner_order_changes, closed_on
    )


def approx_customer_reach(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write daily sketches per country, and estimate distinct customers and orders from them at four grains."""
    sketches = estimates.build_reach_sketches(Datasets(spark, data_dir, as_of).history)
    return estimates.estimate_customer_reach(
        Warehouse(spark, warehouse_dir).replace("final/daily_reach_sketches", sketches)
    )


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order amounts for each currency and payment type."""
    return estimates.estimate_amount_quantiles(Datasets(spark, data_dir).sales_tx)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find products that account for at least 0.5% of a month's units sold."""
    return estimates.find_best_sellers(Datasets(spark, data_dir, as_of).history)
