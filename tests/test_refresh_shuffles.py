"""Test shuffle behavior during a refresh. All test data is synthetic."""

import re
from collections import Counter
from functools import partial

from tests.builders import create_dataframe, make_history_line, to_sorted_tuples
from tests.test_query_plans import get_query_plan
from tillhouse.operators.joins import clustered
from tillhouse.plans import kpis, refresh
from tillhouse.sources.tables import replace_table


def test_large_tables_are_written_without_extra_shuffle(
    monkeypatch, warehouse, odd_tables
):
    def replace_and_record_shuffles(location, df, partition_by):
        replace_table(location, df, partition_by)
        shuffles[location.path.rpartition("/")[2]] = " ".join(
            re.findall(r"Exchange hashpartitioning.*", get_query_plan(df))
        )

    shuffles = {}
    monkeypatch.setattr(
        "tillhouse.sources.warehouse.replace_table", replace_and_record_shuffles
    )
    refresh.refresh_all(warehouse, odd_tables)
    assert shuffles["ref_hist_sales"] == ""
    assert "month#" not in shuffles["ref_sales_tx"]
    for table in (
        "kpi_daily_product_sales",
        "kpi_daily_product_sales_enriched",
        "kpi_top_products",
    ):
        assert not re.search("month#|day#|order_id#", shuffles[table]), table


def test_hot_product_keys_bypass_shared_shuffle_and_are_fully_aggregated(
    monkeypatch, spark, warehouse
):
    skus = ["A"] * 40 + [None] * 40 + [f"P{n % 7}" for n in range(20)]
    lines = [
        make_history_line(order_id=n // 9, product_id=sku, category=f"C{n % 2}")
        for n, sku in enumerate(skus)
    ]
    history_df = create_dataframe(spark, "hist_sales_raw", lines)
    products_df = create_dataframe(
        spark,
        "sku string, product_name string, category string, brand string",
        [("A", "a", None, "b")],
    )
    with clustered(history_df, "product_id", hot_key_rows=30) as (regular_df, hot_df):
        assert (
            Counter(to_sorted_tuples(hot_df, "product_id")) == {(None,): 40, ("A",): 40}
            and regular_df.count() == 20
        )

    monkeypatch.setattr(refresh, "clustered", partial(clustered, hot_key_rows=30))
    refresh.refresh_product_kpis(warehouse, history_df, products_df)
    sales_df = kpis.daily_product_sales(history_df)
    enriched_df = kpis.daily_product_sales_enriched(sales_df, history_df, products_df)
    assert to_sorted_tuples(
        warehouse.read("final/kpi_daily_product_sales")
    ) == to_sorted_tuples(sales_df)
    assert to_sorted_tuples(
        warehouse.read("final/kpi_daily_product_sales_enriched")
    ) == to_sorted_tuples(enriched_df)
    assert to_sorted_tuples(
        warehouse.read("final/kpi_top_products")
    ) == to_sorted_tuples(kpis.top_products(history_df))
