"""Entry point for the end-to-end warehouse pipeline: load, refine, aggregate, validate and publish."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tillhouse.governance.row_access import (
    publish_by_role,
    region_kpis_per_role,
    stored_entitlements,
    write_extracts,
)
from tillhouse.plans.refresh import define_sales_view, refresh_all
from tillhouse.quality.checks import store_standard_checks
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.loader import load_new_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.partners import PartnerRefresh


def run_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    loaded_at: datetime | None = None,
    as_of: date | None = None,
) -> Warehouse:
    """Update the warehouse in `warehouse_dir` from the files in `landing_dir`.

    New files are appended to the raw tables with the load timestamp `loaded_at`, and rejected files are logged.
    The refined and final layers are rebuilt with the cutoff date `as_of`, the partner tables are updated
    incrementally, and the standard data quality results are written to `quality/`. Every run also republishes
    country and region KPIs under `sec/` for each role with stored entitlements.

    Loads and merges are applied exactly once and all other steps overwrite their output, so the pipeline is
    safe to rerun, or to restart after an interruption at any point.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def publish_region_kpis() -> None:
        region_kpis = region_kpis_per_role(
            define_sales_view(warehouse), stored_entitlements(warehouse)
        )
        publish_by_role(warehouse, "sec/kpi_daily_region_sales", region_kpis)

    def publish_country_kpis() -> None:
        country_kpis = warehouse.read("final/kpi_daily_country_sales")
        write_extracts(
            warehouse,
            "sec/kpi_daily_country_sales",
            country_kpis,
            stored_entitlements(warehouse),
        )

    def rebuild_check_and_publish() -> None:
        refresh_all(warehouse, as_of=as_of)
        run_concurrently(
            spark,
            lambda: store_standard_checks(warehouse),
            publish_region_kpis,
            publish_country_kpis,
        )

    load_new_files(LandingArea(spark, landing_dir), warehouse, loaded_at)
    run_concurrently(spark, rebuild_check_and_publish, PartnerRefresh(warehouse).drain)
    return warehouse
