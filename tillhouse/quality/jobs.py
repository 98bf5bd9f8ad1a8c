"""Named data quality jobs that run against the source tables or warehouse in `data_dir`."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.documents import extract_strict, find_parse_errors
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.rules import count_violations, passes_rules
from tillhouse.plans import kpis, refined
from tillhouse.plans.datasets import Datasets
from tillhouse.quality import checks, consistency, deliveries, history
from tillhouse.schemas import DOCUMENT_FEEDS, LINEAGE, RAW_TABLES
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.warehouse import Warehouse


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four raw tables."""
    read_source = Datasets(spark, data_dir).source
    return checks.row_counts({name: read_source(name) for name in RAW_TABLES})


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys, before and after deduplication."""
    return checks.duplicate_keys(*_raw_and_latest_keys(Datasets(spark, data_dir)))


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null business key, before and after deduplication."""
    return checks.null_keys(*_raw_and_latest_keys(Datasets(spark, data_dir)))


def dq_negative_revenue(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count rows with negative revenue in the product and partner KPI tables."""
    datasets = Datasets(spark, data_dir, as_of)
    tables = {
        "kpi_daily_product_sales": datasets.product_sales,
        "kpi_daily_partner_sales": datasets.partner_sales,
    }
    return checks.negative_revenue(tables)


def dq_month_region_counts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count valid history rows by month and the history's `region` column."""
    return history.month_region_counts(Datasets(spark, data_dir, as_of).history)


def dq_repeated_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate history rows. The warehouse does not deduplicate them, so every copy is counted."""
    return history.find_duplicate_rows(
        Datasets(spark, data_dir).source("hist_sales_raw")
    )


def dq_price_outliers(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find valid history rows priced at zero, or more than 10 times above or below the product's median."""
    return history.price_outliers(Datasets(spark, data_dir, as_of).history)


def dq_unusual_days(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return daily order counts per country, flagging large deviations from the rolling median."""
    return history.daily_order_anomalies(Datasets(spark, data_dir, as_of).history)


def dq_revenue_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Reconcile monthly revenue from raw history through the quality rules to each daily KPI table."""
    datasets = Datasets(spark, data_dir, as_of)
    is_valid = passes_rules(refined.history_rules(as_of)).alias("is_valid")
    daily_df = (
        datasets.source("hist_sales_raw")
        .groupBy("order_date", is_valid)
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily_df = materialize(kpis.with_day_column(daily_df))
    if not datasets.is_warehouse:
        datasets.product_sales = materialize(datasets.product_sales)
    return consistency.revenue_by_stage(
        {
            "raw": daily_df,
            "rejected": daily_df.filter("NOT is_valid"),
            "refined": (
                kpis.with_day_column(datasets.history)
                if datasets.is_warehouse
                else daily_df.filter("is_valid")
            ),
            "region": datasets.region_sales,
            "product": datasets.product_sales,
            "category": datasets.category_sales,
            "country": datasets.country_sales,
            "enriched": datasets.enriched_product_sales,
        }
    )


def dq_unmatched_keys(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find countries, customers and SKUs with no lookup match, with the affected row counts and amounts."""
    datasets = Datasets(spark, data_dir, as_of)
    return consistency.unmatched_keys(
        datasets.sales_tx,
        datasets.customers,
        datasets.history,
        datasets.products,
        datasets.partner_orders,
    )


def dq_attribute_conflicts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find products with multiple categories, and customers with multiple emails, countries or regions."""
    datasets = Datasets(spark, data_dir, as_of)
    return consistency.attribute_conflicts(datasets.history, datasets.sales_tx)


def hist_sales_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the history rows rejected by the quality rules, and the violation count for each rule."""
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_df = warehouse.replace(
        "quality/hist_sales_quarantine",
        Datasets(spark, data_dir, as_of).rejected_history,
    )
    warehouse.replace(
        "quality/hist_sales_rule_counts",
        count_violations(rejected_df, refined.history_rules(as_of)),
    )
    return rejected_df


def extract_fields_strict(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the documents that pass strict type validation as typed rows, and return every parse error."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables, errors = {}, {}
    for feed, schema in DOCUMENT_FEEDS.items():
        documents = Datasets(spark, data_dir).source(f"{feed}_raw")
        tables[f"ref/{feed}_strict"] = extract_strict(
            documents, schema, skip_unreadable=True
        )
        errors[feed] = find_parse_errors(documents, schema)
    tables["quality/strict_typing_failures"] = union_with_label("feed", errors)
    run_concurrently(
        spark, *(partial(warehouse.replace, name, df) for name, df in tables.items())
    )
    return warehouse.read("quality/strict_typing_failures")


def parse_event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile timestamp formats by partner and day, including counts of unparseable values."""
    return deliveries.timestamp_format_profile(
        Datasets(spark, data_dir).source("partner_orders_raw")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each JSON feed, with their types and when they first appeared."""
    read_source = Datasets(spark, data_dir).source
    return union_with_label(
        "feed",
        {
            feed: deliveries.field_profile(read_source(f"{feed}_raw"))
            for feed in DOCUMENT_FEEDS
        },
    )


def load_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows from each loaded file that are still current in the refined layer."""
    keys_by_feed = _raw_keys(Datasets(spark, data_dir))
    return union_with_label(
        "feed",
        {
            feed: deliveries.count_current_rows_by_file(df)
            for feed, df in keys_by_feed.items()
        },
    )


def dq_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that mostly duplicate earlier deliveries, under any file name, and may have reverted corrections."""
    read_source = Datasets(spark, data_dir).source
    return union_with_label(
        "feed",
        {
            feed: deliveries.redelivered_files(read_source(f"{feed}_raw"))
            for feed in checks.BUSINESS_KEYS
        },
    )


def dq_load_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's loads, flagging late arrivals and unusually low row counts."""
    read_source = Datasets(spark, data_dir).source
    return union_with_label(
        "feed",
        {
            feed: deliveries.load_cadence(read_source(f"{feed}_raw"))
            for feed in checks.BUSINESS_KEYS
        },
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty-string and approximate distinct counts for every column of the two typed raw tables."""
    tables = {
        name: Datasets(spark, data_dir).source(name)
        for name in ("hist_sales_raw", "sales_tx_raw")
    }
    return union_with_label(
        "table_name",
        {name: deliveries.column_profile(df) for name, df in tables.items()},
    )


def _raw_keys(datasets: Datasets) -> checks.Tables:
    """Return each feed's raw keys and lineage, materializing JSON feeds to avoid parsing documents twice."""

    def extract_keys(feed: str) -> DataFrame:
        keys_df = checks.with_business_key(feed, datasets.source(f"{feed}_raw")).select(
            "key", *LINEAGE.names
        )
        return materialize(keys_df) if feed in DOCUMENT_FEEDS else keys_df

    feeds = list(checks.BUSINESS_KEYS)
    return dict(
        zip(
            feeds,
            run_concurrently(
                datasets.spark, *(partial(extract_keys, feed) for feed in feeds)
            ),
            strict=True,
        )
    )


def _raw_and_latest_keys(datasets: Datasets) -> tuple[checks.Tables, checks.Tables]:
    raw_keys = _raw_keys(datasets)
    if datasets.is_warehouse:
        return raw_keys, {
            "sales_tx": datasets.sales_tx,
            "products": datasets.products,
            "partner_orders": datasets.partner_orders,
        }
    return raw_keys, {
        feed: latest_per_key(keys_df, ["key"]) for feed, keys_df in raw_keys.items()
    }
