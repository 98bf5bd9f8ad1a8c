"""Full refresh: rebuild every refined and final table from the raw layer, which is never modified.

Each table is overwritten, so an interrupted refresh can safely be rerun.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lit, struct, when

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.documents import extract_with_errors
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.operators.joins import clustered
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans import kpis, refined
from tillhouse.plans.coverage import Coverage, CoverageLog
from tillhouse.plans.datasets import Datasets
from tillhouse.plans.regions import region_table, stored_regions
from tillhouse.plans.strict import require_parseable, exclude_quarantined
from tillhouse.schemas import DOCUMENT_FEEDS, LINEAGE, STORED_TABLES
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.tables import AppendOnlyTable
from tillhouse.sources.warehouse import Warehouse

SALES_VIEW = "hist_sales_day"

REFINED_TABLES = tuple(
    table.removeprefix("ref/") for table in STORED_TABLES if table.startswith("ref/")
)
KPI_TABLES = tuple(
    table.removeprefix("final/")
    for table in STORED_TABLES
    if table.startswith("final/")
)


def stored_history(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the refined history table, with one part from the last refresh and one per subsequent load."""
    return AppendOnlyTable(
        warehouse.root / "ref/ref_hist_sales", refined.REFINED_HISTORY, "order_date"
    )


def refreshed_parts_file(warehouse: Warehouse) -> Location:
    """Return the manifest file listing the raw history parts covered by the last refresh, one per line."""
    return warehouse.root / "ref/ref_hist_sales/_raw_parts"


def refined_history_parts(warehouse: Warehouse) -> set[str]:
    """Return the raw history parts whose valid rows have been loaded into refined history."""
    return {
        *refreshed_parts_file(warehouse).read_text().splitlines(),
        *stored_history(warehouse).parts(),
    }


def refresh_history(
    warehouse: Warehouse, data_dir: str | None = None, as_of: date | None = None
) -> DataFrame:
    """Rebuild refined history and record the raw parts it covers, so incremental loads skip them."""
    datasets = _sources(warehouse, data_dir)
    covered_parts = (
        warehouse.raw("hist_sales_raw").parts()
        if _is_own_raw_layer(warehouse, datasets)
        else []
    )
    history = refined.hist_sales(datasets.source("hist_sales_raw"), as_of).withColumn(
        "part", lit("refresh")
    )
    stored_df = warehouse.replace("ref/ref_hist_sales", history, ["part"], gather=False)
    refreshed_parts_file(warehouse).write_text_once("\n".join(covered_parts))
    return stored_df


def refresh_transactions(
    warehouse: Warehouse, data_dir: str | None = None
) -> DataFrame:
    """Rebuild the refined transactions using the stored region mapping, and publish that mapping."""
    datasets = _sources(warehouse, data_dir)
    regions = stored_regions(warehouse.root / "raw", datasets.source_folder)
    latest_df = refined.sales_tx(datasets.source("sales_tx_raw"), regions)
    transactions, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("ref/ref_sales_tx", latest_df, gather=False),
        lambda: warehouse.replace(
            "ref/country_region_map", region_table(warehouse.spark, regions)
        ),
    )
    return transactions


def refresh_customers(warehouse: Warehouse, data_dir: str | None = None) -> DataFrame:
    """Rebuild the refined transactions and the customers table derived from them."""
    return warehouse.replace(
        "ref/ref_customers",
        refined.customers(refresh_transactions(warehouse, data_dir)),
    )


def refresh_regions(warehouse: Warehouse, data_dir: str | None = None) -> DataFrame:
    """Rebuild transactions, customers and region KPIs after a region mapping change, and return the KPIs."""
    refresh_customers(warehouse, data_dir)
    return warehouse.replace(
        "final/kpi_daily_region_sales",
        kpis.daily_region_sales(define_sales_view(warehouse)),
    )


def refresh_documents(warehouse: Warehouse, feed: str, raw: DataFrame) -> DataFrame:
    """Rebuild a JSON feed's refined table and its `quality/unreadable_<feed>` report, parsing each document once.

    Parse errors are exploded into separate rows with unique grouping keys, so they are retained when the records
    are deduplicated to the latest per key. The cached data is therefore no larger than the two output tables.
    """
    schema = DOCUMENT_FEEDS[feed]
    df = extract_with_errors(raw, schema).withColumn(
        "finding", expr("explode(array_prepend(findings, NULL))")
    )
    error_key = when(isnotnull("finding"), struct(*LINEAGE.names, "finding.field_name"))
    with cached(
        latest_per_key(
            df.drop("findings").withColumn("apart", error_key),
            [schema.names[0], "apart"],
        )
    ) as deduped_df:
        errors_df = deduped_df.filter("finding IS NOT NULL").select(
            *LINEAGE.names, "finding.*"
        )
        warehouse.replace(f"quality/unreadable_{feed}", errors_df)
        latest_df = deduped_df.filter("finding IS NULL").drop(
            "_file_row", "finding", "apart"
        )
        return warehouse.replace(f"ref/ref_{feed}", latest_df)


def refresh_refined(
    warehouse: Warehouse,
    data_dir: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
    skip_quarantined: bool = False,
) -> None:
    """Rebuild the six refined tables from the raw tables in `data_dir` (default: the warehouse's raw layer).

    Unparseable numbers become null and are reported. With `strict`, their documents are quarantined instead, and
    `UnparseableDocumentsError` is raised before any table is rebuilt. `skip_quarantined` excludes those documents.
    """
    datasets = _sources(warehouse, data_dir)
    coverage = Coverage.of_raw_layer(warehouse, as_of)
    documents = {feed: datasets.source(f"{feed}_raw") for feed in DOCUMENT_FEEDS}
    if skip_quarantined:
        documents = {
            feed: exclude_quarantined(warehouse, feed, raw)
            for feed, raw in documents.items()
        }
    if strict:
        require_parseable(warehouse, documents)
    CoverageLog(warehouse).add(
        coverage
        if _is_own_raw_layer(warehouse, datasets)
        else replace(coverage, parts=None)
    )
    run_concurrently(
        warehouse.spark,
        partial(refresh_customers, warehouse, data_dir),
        partial(refresh_history, warehouse, data_dir, as_of),
        *(
            partial(refresh_documents, warehouse, feed, raw)
            for feed, raw in documents.items()
        ),
    )


def define_sales_view(warehouse: Warehouse) -> DataFrame:
    """Register and return the `hist_sales_day` temporary view over the stored refined tables."""
    view = kpis.hist_sales_day(
        warehouse.read("ref/ref_hist_sales"), warehouse.read("ref/ref_customers")
    )
    view.createOrReplaceTempView(SALES_VIEW)
    return view


def refresh_category_kpis(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Rebuild the daily category KPIs."""
    return warehouse.replace(
        "final/kpi_daily_category_sales", kpis.daily_category_sales(history)
    )


def refresh_product_kpis(
    warehouse: Warehouse, history: DataFrame, products: DataFrame
) -> None:
    """Rebuild the three product KPI tables with a single shuffle of the history."""

    def build_enriched_sales(sales_df: DataFrame) -> DataFrame:
        return kpis.daily_product_sales_enriched(
            kpis.daily_product_sales(sales_df), sales_df, products
        )

    builders = {
        "kpi_daily_product_sales": kpis.daily_product_sales,
        "kpi_daily_product_sales_enriched": build_enriched_sales,
        "kpi_top_products": kpis.top_products,
    }
    projected_df = history.select(
        "product_id",
        "category",
        "order_date",
        "order_id",
        "quantity",
        "revenue",
        "cogs",
    )
    with clustered(projected_df, "product_id") as splits:
        for name, build in builders.items():
            warehouse.replace(
                f"final/{name}", union_all(map(build, splits)), gather=False
            )


def refresh_final(warehouse: Warehouse) -> None:
    """Register the sales view and rebuild the eight KPI tables from the stored refined layer."""
    history, products, orders = (
        warehouse.read(f"ref/ref_{name}") for name in ("hist_sales", *DOCUMENT_FEEDS)
    )

    def write_kpi(name: str, df: DataFrame) -> DataFrame:
        return warehouse.replace(f"final/{name}", df)

    run_concurrently(
        warehouse.spark,
        lambda: refresh_product_kpis(warehouse, history, products),
        lambda: write_kpi(
            "kpi_daily_region_sales",
            kpis.daily_region_sales(define_sales_view(warehouse)),
        ),
        lambda: write_kpi("kpi_daily_country_sales", kpis.daily_country_sales(history)),
        lambda: refresh_category_kpis(warehouse, history),
        lambda: write_kpi("kpi_daily_partner_sales", kpis.daily_partner_sales(orders)),
        lambda: write_kpi(
            "kpi_daily_partner_sales_enriched",
            kpis.daily_partner_sales_enriched(orders, products),
        ),
    )
    if coverage := CoverageLog(warehouse).latest():
        CoverageLog(warehouse).add(replace(coverage, complete=True))


def refresh_all(
    warehouse: Warehouse,
    data_dir: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
    skip_quarantined: bool = False,
) -> None:
    """Rebuild the refined layer, then the final layer. See `refresh_refined` for the options."""
    refresh_refined(warehouse, data_dir, as_of, strict, skip_quarantined)
    refresh_final(warehouse)


def stored_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize each stored dataset: `layer`, `table_name`, `row_count` and, where present, total `revenue`."""

    def summarize(df: DataFrame) -> DataFrame:
        revenue_aggs = (
            [money_sum("revenue").alias("revenue")] if "revenue" in df.columns else []
        )
        return df.agg(count("*").alias("row_count"), *revenue_aggs)

    ref = {name: summarize(warehouse.read(f"ref/{name}")) for name in REFINED_TABLES}
    final = {SALES_VIEW: summarize(define_sales_view(warehouse))}
    final |= {name: summarize(warehouse.read(f"final/{name}")) for name in KPI_TABLES}
    return union_with_label(
        "layer",
        {
            "REF": union_with_label("table_name", ref),
            "FINAL": union_with_label("table_name", final),
        },
    )


def _sources(warehouse: Warehouse, data_dir: str | None) -> Datasets:
    return Datasets(warehouse.spark, data_dir or warehouse.raw_dir)


def _is_own_raw_layer(warehouse: Warehouse, datasets: Datasets) -> bool:
    return datasets.source_folder.uri == (warehouse.root / "raw").uri
