"""Exact daily country KPIs, updated incrementally as historical sales lines arrive in any order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.times import is_in_dates, truncate_to_month
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import unmatched_totals
from tillhouse.plans import kpis, refined
from tillhouse.schemas import DATE, INTEGER, TEXT, TOTAL_MONEY, record
from tillhouse.sources.feeds import HIST_SALES
from tillhouse.sources.tables import MonthlyLog, PartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.base import IncrementalRefresh

_GROUP_KEY_SCHEMA = record(day=DATE, country=TEXT)
_MEASURES_SCHEMA = record(
    orders=INTEGER,
    customers=INTEGER,
    units=INTEGER,
    revenue=TOTAL_MONEY,
    cogs=TOTAL_MONEY,
    gross_margin=TOTAL_MONEY,
)
_COUNTED_KEYS_SCHEMA = record(_GROUP_KEY_SCHEMA, order_id=INTEGER, customer_id=TEXT)


class CountryRefresh(IncrementalRefresh):
    """Maintains `final/kpi_daily_country_sales_inc` without rescanning previously processed sales lines.

    Distinct counts are not additive across batches, so the refresh tracks the order and customer IDs already
    counted for each day and country, and each batch counts only new IDs. The KPI table is the sum of all
    batches' partial aggregates. IDs and partial aggregates are appended once per batch, so replays are idempotent.
    Both are partitioned by month and compacted as they grow, so a batch reads a bounded number of files,
    and only from the months it affects.

    Lines that fail a data quality rule on arrival, using the `as_of` cut-off date, are not re-evaluated.
    """

    name = "country_kpis"
    raw_table = HIST_SALES.raw_table

    def __init__(
        self,
        warehouse: Warehouse,
        files_per_batch: int | None = None,
        as_of: date | None = None,
    ):
        super().__init__(warehouse, files_per_batch)
        self.as_of = as_of
        state_dir = warehouse.root / f"ops/state/{self.name}"
        self._counted = MonthlyLog(state_dir / "counted", _COUNTED_KEYS_SCHEMA, "day")
        self._contributions = MonthlyLog(
            state_dir / "contributions",
            record(_GROUP_KEY_SCHEMA, _MEASURES_SCHEMA),
            "day",
        )
        location = warehouse.root / "final/kpi_daily_country_sales_inc"
        self._kpis = PartitionedTable(
            location,
            record(_GROUP_KEY_SCHEMA, _MEASURES_SCHEMA, month=DATE),
            "month",
            "day",
        )

    def kpis(self) -> DataFrame:
        return self._kpis.read().drop("month")

    def apply_batch(self, batch_df: DataFrame, batch: str) -> None:
        self._require_first_delivery(batch)
        sales_df = kpis.with_day_column(refined.hist_sales(batch_df, self.as_of))
        days = [day for (day,) in sales_df.select("day").distinct().collect()]
        if not days:
            return
        months = sorted({day.replace(day=1) for day in days})
        self._counted.fold(months, batch)
        self._contributions.fold(months, batch)

        # Append one row per new order and per new customer for each day and country; the other ID is null.
        batch_ids_df = kpis.distinct_order_and_customer_ids(
            sales_df, _GROUP_KEY_SCHEMA.names
        )
        counted_ids_df = self._counted.read(months).filter(is_in_dates("day", days))
        self._counted.append(
            batch, unmatched_totals(batch_ids_df, counted_ids_df, nulls_match=True)
        )
        counts_df = self._counted.read(months, batch).groupBy(*_GROUP_KEY_SCHEMA.names)
        counts_df = counts_df.agg(
            count("order_id").alias("orders"), count("customer_id").alias("customers")
        )
        amounts_df = sales_df.groupBy(*_GROUP_KEY_SCHEMA.names).agg(
            *kpis.sales_amounts()
        )
        self._contributions.append(batch, union_all([counts_df, amounts_df]))

        grouped_partials = self._contributions.read(months).groupBy(
            truncate_to_month("day").alias("month"), *_GROUP_KEY_SCHEMA.names
        )
        self._kpis.renew(
            months,
            grouped_partials.agg(
                *(F.sum(measure).alias(measure) for measure in _MEASURES_SCHEMA.names)
            ),
        )
