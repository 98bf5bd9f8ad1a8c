"""Incremental refresh of the refined and final tables, recomputing only the rows affected by new raw data.

Each table's net changes determine the refresh scope of its downstream tables. For example, a transaction that changes
a customer's region restates that customer's past sales dates, while one that leaves the customer unchanged does not.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import truncate_to_day, is_in_dates
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.operators.pruning import filter_by_keys
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans import kpis, refined, refresh
from tillhouse.plans.coverage import Coverage, CoverageLog
from tillhouse.plans.patches import PatchSet, PatchScope
from tillhouse.plans.regions import stored_regions
from tillhouse.schemas import STORED_TABLES
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.warehouse import Warehouse

_HISTORY = "ref/ref_hist_sales"
_ORDERS = "ref/ref_partner_orders"
_PRODUCTS = "ref/ref_products"
_TRANSACTIONS = "ref/ref_sales_tx"
_CUSTOMERS = "ref/ref_customers"


def refresh_changed(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Incrementally update the tables to match a full refresh with the cutoff `as_of`, and return a change report.

    The report is `stored_summary` without the region map and the view, plus `rows_added` and `rows_removed`.
    The next call resumes an interrupted run with its original input and cutoff. If nothing is new, nothing is written.
    """
    log = CoverageLog(warehouse)
    before = log.latest()
    patches = PatchSet(warehouse, warehouse.root / f"ops/increments/{log.position()}")
    if not (before and before.complete and before.parts):
        raise ValueError(
            "an increment needs a finished full refresh of the warehouse's own raw layer to build on"
        )
    target = Coverage.of_raw_layer(warehouse, as_of)
    plan_location = patches.folder / "coverage"
    if target.as_of < before.as_of:
        raise ValueError(
            f"only a full refresh can move the cut-off back from {before.as_of}"
        )
    if plan_location.exists() or replace(target, complete=True) != before:
        after = Coverage.from_text(plan_location.settle(target.text()))
        _IncrementalRefresh(patches, before, after).run()
        log.add(replace(after, complete=True))
    return _build_change_report(patches)


class _IncrementalRefresh:
    def __init__(self, patches: PatchSet, before: Coverage, after: Coverage):
        self.patches = patches
        self.warehouse = patches.warehouse
        self.before = before
        self.after = after

    def run(self) -> None:
        with_region = partial(
            refined.with_region, regions=stored_regions(self.warehouse.root / "raw")
        )
        run_concurrently(
            self.warehouse.spark,
            self._append_history,
            partial(
                self._merge, _TRANSACTIONS, "sales_tx_raw", "order_id", with_region
            ),
            partial(
                self._merge, _PRODUCTS, "products_raw", "sku", refined.product_versions
            ),
            partial(
                self._merge,
                _ORDERS,
                "partner_orders_raw",
                "partner_order_id",
                refined.partner_order_versions,
            ),
        )
        date_scope = PatchScope(
            _collect_days(self.patches.changes(_HISTORY), "order_date")
        )
        run_concurrently(
            self.warehouse.spark,
            partial(self._renew_regions, date_scope),
            partial(self._renew_products, date_scope),
            partial(
                self._from_history,
                "final/kpi_daily_category_sales",
                date_scope,
                kpis.daily_category_sales,
            ),
            partial(
                self._from_history,
                "final/kpi_daily_country_sales",
                date_scope,
                kpis.daily_country_sales,
            ),
            self._renew_partners,
        )

    def _new_parts(self, raw_table: str) -> list[str]:
        return sorted(
            set(self.after.parts[raw_table]) - set(self.before.parts[raw_table])
        )

    def _append_history(self) -> None:
        """Append new valid sales lines, plus previously loaded lines that now fall within the cutoff."""
        raw = self.warehouse.raw("hist_sales_raw")
        history_table = refresh.stored_history(self.warehouse)
        filter_valid = partial(
            refined.hist_sales, as_of=date.fromisoformat(self.after.as_of)
        )
        new_parts = self._new_parts("hist_sales_raw")
        refined_parts = refresh.refined_history_parts(self.warehouse)
        deferred_df = filter_valid(
            raw.read(
                self.before.parts["hist_sales_raw"]
                if self.after.as_of > self.before.as_of
                else []
            )
        )
        deferred_df = deferred_df.filter(
            col("order_date") > date.fromisoformat(self.before.as_of)
        )
        self.patches.record(
            _HISTORY,
            lambda: filter_valid(raw.read(new_parts))
            .union(deferred_df)
            .withColumn("copies", lit(1)),
        )
        for part in sorted(set(new_parts) - refined_parts):
            history_table.append(part, filter_valid(raw.read([part])))
        if self.after.as_of > self.before.as_of:
            history_table.append(f"due-{self.after.as_of}", deferred_df)

    def _merge(
        self,
        table: str,
        raw_table: str,
        key: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert the latest row per key. Refined rows lack their in-load position, so affected loads are reread in full."""
        raw = self.warehouse.raw(raw_table)
        load_times = raw.read(self._new_parts(raw_table)).select("_loaded_at")
        with cached(
            latest_per_key(transform(filter_by_keys(raw.read(), load_times)), [key])
        ) as updates_df:

            def merge_updates(existing_df: DataFrame) -> DataFrame:
                return latest_per_key(
                    union_all([existing_df, updates_df]), [key]
                ).select(*existing_df.columns)

            self.patches.replace(
                table,
                PatchScope(keys=self._settled(f"keys/{table}", updates_df.select(key))),
                merge_updates,
            )

    def _settled(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot `df` once per increment and read it back, so a resumed run sees the same rows."""
        location = self.patches.folder / name
        location.create_once(df.write.parquet)
        return df.sparkSession.read.schema(df.schema).parquet(location.pattern)

    def _from_history(
        self, table: str, scope: PatchScope, aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.patches.replace(
            table, scope, lambda _: aggregate(scope.read(self.warehouse, _HISTORY))
        )

    def _renew_regions(self, date_scope: PatchScope) -> None:
        customer_scope = PatchScope(
            keys=self.patches.net(_TRANSACTIONS)
            .select("customer_id")
            .dropna()
            .distinct()
        )
        read_transactions = partial(customer_scope.read, self.warehouse, _TRANSACTIONS)
        self.patches.replace(
            _CUSTOMERS, customer_scope, lambda _: refined.customers(read_transactions())
        )

        region_changed_ids = (
            self.patches.net(_CUSTOMERS, "customer_id", "region")
            .dropna()
            .select("customer_id")
        )
        days = {
            *date_scope.days,
            *_collect_days(
                PatchScope(keys=region_changed_ids).read(self.warehouse, _HISTORY),
                "order_date",
            ),
        }

        def aggregate_by_region(history: DataFrame) -> DataFrame:
            return kpis.daily_region_sales(
                kpis.hist_sales_day(history, self.warehouse.read(_CUSTOMERS))
            )

        self._from_history(
            "final/kpi_daily_region_sales",
            PatchScope(sorted(days)),
            aggregate_by_region,
        )

    def _renew_products(self, date_scope: PatchScope) -> None:
        new_lines = self.patches.changes(_HISTORY)
        product_scope = PatchScope(keys=new_lines.select("product_id").distinct())
        self._from_history(
            "final/kpi_daily_product_sales", date_scope, kpis.daily_product_sales
        )
        self._from_history("final/kpi_top_products", product_scope, kpis.top_products)

        # A (product, category) pair is new if all of its sales lines were added by this increment.
        signed_lines = union_all(
            [
                product_scope.read(self.warehouse, _HISTORY).withColumn(
                    "copies", lit(-1)
                ),
                new_lines,
            ]
        )
        new_pairs = (
            signed_lines.groupBy("product_id", "category")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies = 0")
        )
        changed_skus = self.patches.net(
            _PRODUCTS, "sku", "product_name", "category", "brand"
        ).select("sku")
        scope = PatchScope(
            date_scope.days,
            self._settled(
                "keys/labels", new_pairs.select("product_id").union(changed_skus)
            ),
        )

        def enrich_product_sales(_: DataFrame) -> DataFrame:
            sales = scope.read(self.warehouse, "final/kpi_daily_product_sales")
            return kpis.daily_product_sales_enriched(
                sales, *map(self.warehouse.read, (_HISTORY, _PRODUCTS))
            )

        self.patches.replace(
            "final/kpi_daily_product_sales_enriched", scope, enrich_product_sales
        )

    def _renew_partners(self) -> None:
        orders = self.warehouse.read(_ORDERS)
        products = self.warehouse.read(_PRODUCTS)

        def recompute_days(
            table: str, days: list[date], aggregate: Callable[[DataFrame], DataFrame]
        ) -> None:
            self.patches.replace(
                table,
                PatchScope(days),
                lambda _: aggregate(orders.filter(is_in_dates("event_ts", days))),
            )

        days = _collect_days(self.patches.net(_ORDERS), "event_ts")
        recompute_days("final/kpi_daily_partner_sales", days, kpis.daily_partner_sales)
        changed_skus = (
            self.patches.net(_PRODUCTS, "sku", "category", "brand")
            .select("sku")
            .dropna()
        )
        days = sorted(
            {*days, *_collect_days(filter_by_keys(orders, changed_skus), "event_ts")}
        )
        aggregate_by_brand = partial(
            kpis.daily_partner_sales_enriched, products=products
        )
        recompute_days(
            "final/kpi_daily_partner_sales_enriched", days, aggregate_by_brand
        )


def _collect_days(df: DataFrame, time_col: str) -> list[date]:
    return sorted(
        day
        for (day,) in df.select(truncate_to_day(time_col)).dropna().distinct().collect()
    )


def _build_change_report(patches: PatchSet) -> DataFrame:
    signs = {"rows_added": "", "rows_removed": "-"}
    count_exprs = [
        f"coalesce(sum(greatest({sign}copies, 0)), 0) AS {name}"
        for name, sign in signs.items()
    ]
    tables = [table for table in STORED_TABLES if table != "ref/country_region_map"]
    change_counts = union_with_label(
        "table_name",
        {
            table.partition("/")[2]: patches.net(table).selectExpr(*count_exprs)
            for table in tables
        },
    )
    summary = refresh.stored_summary(patches.warehouse)
    return summary.join(change_counts, "table_name").select(*summary.columns, *signs)
