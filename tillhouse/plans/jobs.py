"""Named jobs that each build one dataset from `data_dir`, either a directory of source tables or a warehouse.

Jobs that write a table overwrite it in the warehouse at `warehouse_dir`, then read it back and return it.
If `warehouse_dir` is omitted, they write to a new temporary warehouse.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.operators.frames import union_all
from tillhouse.plans import kpis, refined, refresh
from tillhouse.plans.coverage import CoverageLog
from tillhouse.plans.datasets import Datasets
from tillhouse.plans.strict import UnparseableDocumentsError
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild all refined and final tables, and return the row count and revenue of each."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh.refresh_all(warehouse, data_dir, as_of)
    return refresh.stored_summary(warehouse)


def strict_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh with strict parsing, rerun without the quarantined documents, and return table summaries for both runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    if CoverageLog(warehouse).latest() is None:
        # Run a lenient refresh first so consumers have tables to query while the strict refresh is failing.
        refresh.refresh_all(warehouse, data_dir, as_of)

    def attempt_refresh(run_no: int) -> DataFrame:
        outcome, bad_document_count = "done", 0
        try:
            refresh.refresh_all(
                warehouse, data_dir, as_of, strict=True, skip_quarantined=run_no > 1
            )
        except UnparseableDocumentsError as error:
            logger.warning("%s", error)
            outcome, bad_document_count = "stopped", error.count
        run_exprs = (
            f"{run_no} AS run_no",
            "layer",
            "table_name",
            f"'{outcome}' AS outcome",
        )
        metric_exprs = f"{bad_document_count}L AS bad_documents", "row_count", "revenue"
        return materialize(
            refresh.stored_summary(warehouse)
            .selectExpr(*run_exprs, *metric_exprs)
            .repartition(1)
        )

    return union_all([attempt_refresh(1), attempt_refresh(2)])


def extract_fields_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw partner documents into typed columns, setting unparseable values to null."""
    return refined.partner_order_versions(
        Datasets(spark, data_dir).source("partner_orders_raw")
    )


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each order, with its load, file and row lineage."""
    return refined.latest_transactions(Datasets(spark, data_dir).source("sales_tx_raw"))


def ref_sales_tx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each sales transaction with its region, and the region map."""
    return refresh.refresh_transactions(Warehouse(spark, warehouse_dir), data_dir)


def ref_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest catalog document for each SKU, and a list of the documents with an unparseable price."""
    raw_df = Datasets(spark, data_dir).source("products_raw")
    return refresh.refresh_documents(
        Warehouse(spark, warehouse_dir), "products", raw_df
    )


def ref_partner_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each partner order, and a list of the documents with an unparseable number."""
    raw_df = Datasets(spark, data_dir).source("partner_orders_raw")
    return refresh.refresh_documents(
        Warehouse(spark, warehouse_dir), "partner_orders", raw_df
    )


def ref_hist_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the historical sales lines that pass the seven data quality rules."""
    return refresh.refresh_history(Warehouse(spark, warehouse_dir), data_dir, as_of)


def ref_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer table derived from the latest sales transactions."""
    customers_df = refined.customers(Datasets(spark, data_dir).sales_tx)
    return Warehouse(spark, warehouse_dir).replace("ref/ref_customers", customers_df)


def hist_sales_day(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Register a temporary view of valid historical sales with customer region and margin. No data is written."""
    Datasets(spark, data_dir, as_of).sales_view.createOrReplaceTempView(
        refresh.SALES_VIEW
    )
    return spark.table(refresh.SALES_VIEW)


def kpi_daily_region_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write daily orders, customers, units, revenue, cost and margin by customer region."""
    kpi_df = kpis.daily_region_sales(Datasets(spark, data_dir, as_of).sales_view)
    return Warehouse(spark, warehouse_dir).replace(
        "final/kpi_daily_region_sales", kpi_df
    )


def kpi_daily_country_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write daily orders, customers, units, revenue, cost and margin by country of sale."""
    kpi_df = kpis.daily_country_sales(Datasets(spark, data_dir, as_of).history)
    return Warehouse(spark, warehouse_dir).replace(
        "final/kpi_daily_country_sales", kpi_df
    )


def kpi_daily_product_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write daily orders, units, revenue, cost and margin by product."""
    kpi_df = kpis.daily_product_sales(Datasets(spark, data_dir, as_of).history)
    return Warehouse(spark, warehouse_dir).replace(
        "final/kpi_daily_product_sales", kpi_df
    )


def kpi_daily_category_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write daily orders, units, revenue, cost and margin by category and subcategory."""
    return refresh.refresh_category_kpis(
        Warehouse(spark, warehouse_dir), Datasets(spark, data_dir, as_of).history
    )


def kpi_top_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write all-time totals for every product, and return them sorted by revenue descending."""
    kpi_df = kpis.top_products(Datasets(spark, data_dir, as_of).history)
    return (
        Warehouse(spark, warehouse_dir)
        .replace("final/kpi_top_products", kpi_df)
        .orderBy(desc("revenue"))
    )


def kpi_daily_product_sales_enriched(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the daily product KPIs enriched with catalog name, category and brand."""
    datasets = Datasets(spark, data_dir, as_of)
    kpi_df = kpis.daily_product_sales_enriched(
        kpis.daily_product_sales(datasets.history), datasets.history, datasets.products
    )
    return Warehouse(spark, warehouse_dir).replace(
        "final/kpi_daily_product_sales_enriched", kpi_df
    )


def kpi_daily_partner_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily orders, units and revenue by partner, as a full rebuild."""
    kpi_df = kpis.daily_partner_sales(Datasets(spark, data_dir).partner_orders)
    return Warehouse(spark, warehouse_dir).replace(
        "final/kpi_daily_partner_sales", kpi_df
    )


def kpi_daily_partner_sales_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily partner orders, units and revenue by catalog category and brand."""
    datasets = Datasets(spark, data_dir)
    kpi_df = kpis.daily_partner_sales_enriched(
        datasets.partner_orders, datasets.products
    )
    return Warehouse(spark, warehouse_dir).replace(
        "final/kpi_daily_partner_sales_enriched", kpi_df
    )


def preview_sales(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return ten arbitrary rows of the sales view."""
    datasets = Datasets(spark, data_dir, as_of)
    return kpis.hist_sales_day(datasets.history.limit(10), datasets.customers)


def latest_product_kpis(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the ten most recent rows of the daily product KPIs."""
    recent_sales = kpis.filter_last_days(Datasets(spark, data_dir, as_of).history)
    return kpis.most_recent(kpis.daily_product_sales(recent_sales), ["product_id"])


def latest_category_kpis(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the ten most recent rows of the daily category KPIs."""
    recent_sales = kpis.filter_last_days(Datasets(spark, data_dir, as_of).history)
    return kpis.most_recent(
        kpis.daily_category_sales(recent_sales), ["category", "subcategory"]
    )


def latest_partner_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the daily partner KPIs."""
    return kpis.most_recent(
        kpis.daily_partner_sales(Datasets(spark, data_dir).partner_orders), ["partner"]
    )
