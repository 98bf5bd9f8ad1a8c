"""Incremental refresh of current partner orders and their daily KPIs from the raw change stream."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.merge import affected_days
from tillhouse.plans import kpis, refined
from tillhouse.schemas import DATE, INTEGER, PARTNER_ORDER, TEXT, TOTAL_MONEY, record
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.consumer import REFRESH_INTERVAL
from tillhouse.sources.feeds import PARTNER_ORDERS
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.loader import FeedLoader
from tillhouse.sources.tables import PartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.base import IncrementalRefresh
from tillhouse.streaming.current import DailyCurrentTable
from tillhouse.streaming.run_log import RunLog

# Status messages written to the run log.
STATUS_STREAM_EMPTY = "NOOP - stream empty"
STATUS_NO_KEYED_ROWS = "NOOP - stream rows = 0"
STATUS_REFRESHED = "OK - stream_rows={} affected_days={}"

_KPI_SCHEMA = record(
    day=DATE, partner=TEXT, orders=INTEGER, units=INTEGER, revenue=TOTAL_MONEY
)


def get_current_orders_table(
    warehouse: Warehouse, name: str = "ref/partner_orders_current"
) -> DailyCurrentTable:
    """Return the table that stores the latest version of each partner order."""
    return DailyCurrentTable(
        warehouse,
        name,
        PARTNER_ORDER,
        key="partner_order_id",
        sorted_by="sku",
        time="event_ts",
    )


class PartnerRefresh(IncrementalRefresh):
    """Maintains `ref/partner_orders_current` and `final/kpi_daily_partner_sales_inc`.

    No row is too late: whatever days a batch touches are recomputed, and the others are left alone.
    Documents without a readable order id are dropped, where the full refresh keeps one of them.
    """

    name = "partner_kpis"
    raw_table = PARTNER_ORDERS.raw_table

    def __init__(self, warehouse: Warehouse, files_per_batch: int | None = None):
        super().__init__(warehouse, files_per_batch)
        self.orders = get_current_orders_table(warehouse)
        self.kpis = PartitionedTable(
            warehouse.root / "final/kpi_daily_partner_sales_inc",
            _KPI_SCHEMA,
            "day",
            "partner",
        )
        self.log = RunLog(warehouse.root / f"ops/runs/{self.name}")

    def drain(self) -> list[str]:
        batches = super().drain()
        if not batches:
            self.log.add(None, STATUS_STREAM_EMPTY)
        return batches

    def apply_batch(self, batch_df: DataFrame, batch: str) -> None:
        if batch_df.isEmpty():
            self.log.add(batch, STATUS_STREAM_EMPTY)
        else:
            self.apply_changes(refined.partner_order_changes(batch_df), batch)

    def apply_changes(self, changes_df: DataFrame, batch: str) -> list[date]:
        """Upsert typed order versions, recompute KPIs for the affected days, and return those days.

        A `batch` already recorded in the run log is skipped.
        """
        if self.log.has(batch):
            return []
        with cached(changes_df):
            keyed_row_count = changes_df.count()
            if not keyed_row_count:
                self.log.add(batch, STATUS_NO_KEYED_ROWS)
                return []
            with self.orders.staged_merge(changes_df, batch) as merged_df:
                days, _ = run_concurrently(
                    changes_df.sparkSession,
                    lambda: [
                        day
                        for (day,) in affected_days(changes_df, merged_df, "event_ts")
                        .select("day")
                        .collect()
                    ],
                    lambda: self.orders.publish(merged_df),
                )
                self.kpis.renew(days, kpis.partner_totals(self.orders.read_days(days)))
                self.log.add(
                    batch,
                    STATUS_REFRESHED.format(keyed_row_count, len(days)),
                    keyed_row_count,
                    len(days),
                )
        return days


class PartnerPipeline:
    """Ingests partner files as they arrive in the landing area and updates the KPIs with `PartnerRefresh`.

    The two stages share only the raw table and track progress independently, so either can stop at any time.
    """

    def __init__(
        self,
        landing: LandingArea,
        warehouse: Warehouse,
        loaded_at: datetime | None = None,
    ):
        self.loader = FeedLoader(landing, warehouse, PARTNER_ORDERS, loaded_at)
        self.refresh = PartnerRefresh(warehouse)

    def drain(self) -> DataFrame:
        """Load and process all pending data, then stop. Return the load log entries for the new files."""
        load_log_df = self.loader.drain()
        self.refresh.drain()
        return load_log_df

    def start(self, interval: str = REFRESH_INTERVAL) -> list[StreamingQuery]:
        """Start the load and refresh queries, which trigger every `interval` (default: one minute) until stopped."""
        return [self.loader.start(interval), self.refresh.start(interval)]
