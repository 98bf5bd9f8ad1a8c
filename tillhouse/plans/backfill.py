"""Backfill late-arriving history files between full refreshes."""

from datetime import date

from tillhouse.plans import kpis, refined, refresh
from tillhouse.plans.patches import PatchSet, PatchScope
from tillhouse.sources.feeds import HIST_SALES
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.loader import FeedLoader
from tillhouse.sources.warehouse import Warehouse

CATEGORY_KPIS = "final/kpi_daily_category_sales"


def backfill_history(
    landing: LandingArea, warehouse: Warehouse, as_of: date | None = None
) -> list[date]:
    """Append late history files to the raw and refined tables and recompute category KPIs for the affected days.

    Returns the affected days. No other days are recomputed, and files for other months are untouched. The other
    KPI tables are updated by the next incremental run or full refresh. The first backfill builds missing tables.

    A load counts as backfilled once its part exists in refined history. That part is written last and the
    earlier steps are idempotent, so an interrupted backfill can be resumed by rerunning it.
    """
    raw = warehouse.raw(HIST_SALES.raw_table)
    history = refresh.stored_history(warehouse)
    raw.location.make_folder()
    if not refresh.refreshed_parts_file(warehouse).exists():
        refresh.refresh_history(warehouse, as_of=as_of)
    if not (warehouse.root / f"{CATEGORY_KPIS}/_SUCCESS").exists():
        refresh.refresh_category_kpis(warehouse, history.read())

    FeedLoader(landing, warehouse, HIST_SALES).drain()
    affected_days = set()
    while pending_parts := sorted(
        set(raw.parts()) - refresh.refined_history_parts(warehouse)
    ):
        affected_days.update(_add_parts(warehouse, pending_parts, as_of))
    return sorted(affected_days)


def _add_parts(
    warehouse: Warehouse, pending_parts: list[str], as_of: date | None
) -> list[date]:
    """Backfill `pending_parts`, or resume an interrupted call's parts instead, and return the affected days."""
    raw = warehouse.raw(HIST_SALES.raw_table)
    history = refresh.stored_history(warehouse)
    patches = PatchSet(
        warehouse,
        warehouse.root
        / f"ops/backfills/after-{len(raw.parts()) - len(pending_parts)}-parts",
    )
    parts = (patches.folder / "parts").settle("\n".join(pending_parts)).splitlines()
    late_sales = refined.hist_sales(raw.read(parts), as_of)
    affected_days = [
        day for (day,) in late_sales.select("order_date").distinct().collect()
    ]

    sales_lines = warehouse.read_days("ref/ref_hist_sales", affected_days).unionByName(
        late_sales
    )
    patches.replace(
        CATEGORY_KPIS,
        PatchScope(affected_days),
        lambda _: kpis.daily_category_sales(sales_lines),
    )
    for part in parts:
        history.append(part, refined.hist_sales(raw.read([part]), as_of))
    return affected_days
