"""Incremental partner KPIs by category and brand, driven by order and product catalogue changes."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.operators.merge import affected_days, written_rows
from tillhouse.operators.pruning import build_pruning_predicate, filter_by_keys
from tillhouse.plans import kpis, refined
from tillhouse.schemas import DATE, INTEGER, PRODUCT, TEXT, TOTAL_MONEY, record
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.feeds import PARTNER_ORDERS, PRODUCTS
from tillhouse.sources.tables import PartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.base import IncrementalRefresh
from tillhouse.streaming.current import DEFAULT_NUM_BUCKETS, CurrentTable
from tillhouse.streaming.partners import get_current_orders_table

_KPI_SCHEMA = record(
    day=DATE,
    partner=TEXT,
    category=TEXT,
    brand=TEXT,
    orders=INTEGER,
    units=INTEGER,
    revenue=TOTAL_MONEY,
)


class BrandRefresh(IncrementalRefresh):
    """Maintains `final/kpi_daily_partner_sales_enriched_inc` from the partner and catalogue streams.

    Orders count under their product's current category and brand, so a catalogue change restates every
    day on which the product was ordered. One query reads both streams, so the KPI table has one writer.
    """

    name = "partner_brand_kpis"

    def __init__(
        self,
        warehouse: Warehouse,
        files_per_batch: int | None = None,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(warehouse, files_per_batch)
        self.orders = get_current_orders_table(
            warehouse, f"ops/state/{self.name}/orders"
        )
        self.products = CurrentTable(
            warehouse, f"ops/state/{self.name}/products", PRODUCT, "sku", "sku", buckets
        )
        location = warehouse.root / "final/kpi_daily_partner_sales_enriched_inc"
        self.kpis = PartitionedTable(location, _KPI_SCHEMA, "day", "partner")

    def new_rows(self) -> DataFrame:
        raw_tables = {
            feed.name: self.warehouse.raw(feed.raw_table)
            for feed in (PARTNER_ORDERS, PRODUCTS)
        }
        return union_with_label(
            "feed",
            {
                name: table.stream(self.files_per_batch)
                for name, table in raw_tables.items()
            },
        )

    def apply_batch(self, batch_df: DataFrame, batch: str) -> None:
        order_changes_df = refined.partner_order_changes(
            batch_df.filter(batch_df.feed == PARTNER_ORDERS.name)
        )
        product_changes_df = refined.product_versions(
            batch_df.filter(batch_df.feed == PRODUCTS.name)
        ).dropna(subset="sku")
        with cached(order_changes_df), cached(product_changes_df), ExitStack() as stack:

            def merge_and_publish(
                table: CurrentTable, changes_df: DataFrame
            ) -> DataFrame:
                merged_df = stack.enter_context(table.staged_merge(changes_df, batch))
                table.publish(merged_df)
                return merged_df

            merged_orders_df, merged_products_df = run_concurrently(
                batch_df.sparkSession,
                lambda: merge_and_publish(self.orders, order_changes_df),
                lambda: merge_and_publish(self.products, product_changes_df),
            )
            affected_day_dfs = [
                affected_days(order_changes_df, merged_orders_df, "event_ts"),
                self._relabelled_days(merged_products_df),
            ]
            days = [
                day
                for (day,) in union_all(affected_day_dfs)
                .select("day")
                .dropna()
                .distinct()
                .collect()
            ]
            orders_df = self.orders.read_days(days)
            products_df = filter_by_keys(self.products.read(), orders_df.select("sku"))
            self.kpis.renew(days, kpis.partner_totals_by_brand(orders_df, products_df))

    def _relabelled_days(self, merged_products_df: DataFrame) -> DataFrame:
        """Return the days with orders for products whose category or brand changed. Price changes are ignored."""
        reclassified_df = written_rows(merged_products_df).filter(
            "NOT (category <=> replaced.category AND brand <=> replaced.brand)"
        )
        # Deduplicate by SKU and day before the join, so a high-volume product contributes only one row per day.
        orders_df = self.orders.read().filter(
            build_pruning_predicate(reclassified_df.select("sku"))
        )
        return (
            orders_df.select("sku", truncate_to_day("event_ts").alias("day"))
            .distinct()
            .join(reclassified_df.select("sku"), "sku")
        )
