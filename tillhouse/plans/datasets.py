"""Warehouse datasets, read from stored tables or derived lazily from the source tables."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import kpis, refined
from tillhouse.plans.regions import Regions, stored_regions
from tillhouse.schemas import STORED_TABLES
from tillhouse.sources.files import Location
from tillhouse.sources.tables import read_source, read_table


class Datasets:
    """Lazy, read-only access to the datasets in `data_dir`.

    If `data_dir` is a directory of source tables, each dataset is derived from them on the fly. If it is a
    refreshed warehouse, its stored tables are read instead, so reports avoid recomputing them and checks
    validate the data that consumers see. Stored history only extends to the cutoff date of its refresh.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.as_of = as_of
        self._root = Location(spark, self.data_dir)
        self.is_warehouse = (self._root / "raw").exists()
        self.source_folder = self._root / "raw" if self.is_warehouse else self._root
        self._sources: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        """Return a raw or access table. Its files are listed once, so all datasets see the same snapshot."""
        if name not in self._sources:
            self._sources[name] = read_source(self.spark, self.source_folder.path, name)
        return self._sources[name]

    @cached_property
    def regions(self) -> Regions:
        return stored_regions(self.source_folder)

    @cached_property
    def sales_tx(self) -> DataFrame:
        return self._stored_or(
            "ref/ref_sales_tx",
            lambda: refined.sales_tx(self.source("sales_tx_raw"), self.regions),
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self._stored_or(
            "ref/ref_customers", lambda: refined.customers(self.sales_tx)
        )

    @cached_property
    def products(self) -> DataFrame:
        return self._stored_or(
            "ref/ref_products", lambda: refined.products(self.source("products_raw"))
        )

    @cached_property
    def product_versions(self) -> DataFrame:
        return refined.product_versions(self.source("products_raw"))

    @cached_property
    def partner_orders(self) -> DataFrame:
        return self._stored_or(
            "ref/ref_partner_orders",
            lambda: refined.partner_orders(self.source("partner_orders_raw")),
        )

    @cached_property
    def partner_order_changes(self) -> DataFrame:
        return refined.partner_order_changes(self.source("partner_orders_raw"))

    @cached_property
    def history(self) -> DataFrame:
        sales_lines = self._stored_or(
            "ref/ref_hist_sales", lambda: self.source("hist_sales_raw")
        )
        return refined.hist_sales(sales_lines, self.as_of)

    @cached_property
    def rejected_history(self) -> DataFrame:
        return refined.rejected_hist_sales(self.source("hist_sales_raw"), self.as_of)

    @cached_property
    def sales_view(self) -> DataFrame:
        return kpis.hist_sales_day(self.history, self.customers)

    @cached_property
    def region_sales(self) -> DataFrame:
        return self._stored_or(
            "final/kpi_daily_region_sales",
            lambda: kpis.daily_region_sales(self.sales_view),
        )

    @cached_property
    def country_sales(self) -> DataFrame:
        return self._stored_or(
            "final/kpi_daily_country_sales",
            lambda: kpis.daily_country_sales(self.history),
        )

    @cached_property
    def category_sales(self) -> DataFrame:
        return self._stored_or(
            "final/kpi_daily_category_sales",
            lambda: kpis.daily_category_sales(self.history),
        )

    @cached_property
    def product_sales(self) -> DataFrame:
        return self._stored_or(
            "final/kpi_daily_product_sales",
            lambda: kpis.daily_product_sales(self.history),
        )

    @cached_property
    def enriched_product_sales(self) -> DataFrame:
        return self._stored_or(
            "final/kpi_daily_product_sales_enriched",
            lambda: kpis.daily_product_sales_enriched(
                self.product_sales, self.history, self.products
            ),
        )

    @cached_property
    def partner_sales(self) -> DataFrame:
        return self._stored_or(
            "final/kpi_daily_partner_sales",
            lambda: kpis.daily_partner_sales(self.partner_orders),
        )

    def _stored_or(self, table: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return (
            read_table(self._root / table, STORED_TABLES[table])
            if self.is_warehouse
            else derive()
        )
