"""Test incremental refreshes, rollbacks, strict refreshes and region map updates on a refreshed warehouse."""

from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    append,
    list_parquet_files,
    make_raw_json_row,
    fail_once,
    make_history_line,
    make_lineage,
    make_partner_order,
    to_sorted_tuples,
)
from tillhouse.cli import main
from tillhouse.plans import jobs, refresh
from tillhouse.plans.increment import refresh_changed
from tillhouse.plans.rollback import (
    reloaded_files,
    roll_back_deliveries,
    rollback_quarantine,
)
from tillhouse.plans.strict import UnparseableDocumentsError, read_quarantine
from tillhouse.session import materialize
from tillhouse.sources.tables import AppendOnlyTable


@pytest.fixture
def small(warehouse):
    """Return a refreshed warehouse with a January sale to a French customer and a February sale to an unknown customer."""
    append(
        warehouse,
        "sales_tx_raw",
        {"order_id": 1, "customer_id": 7, "country": "FR", **make_lineage(1)},
    )
    unknown_customer_line = make_history_line(
        order_date=date(2025, 2, 1), customer_id="8", product_id="B"
    )
    append(warehouse, "hist_sales_raw", make_history_line(), unknown_customer_line)
    append(
        warehouse, "products_raw", make_raw_json_row(1, sku="A", brand="Old", price=1)
    )
    append(warehouse, "partner_orders_raw", make_partner_order(1, "2025-03-01", load=1))
    refresh.refresh_all(warehouse)
    return warehouse


def test_incremental_refresh_rewrites_only_partitions_affected_by_dimension_changes(
    small,
):
    files_before = list_parquet_files(f"{small.root.path}/final")
    append(
        small,
        "sales_tx_raw",
        {"order_id": 1, "customer_id": 7, "country": "US", **make_lineage(2)},
    )
    append(small, "products_raw", make_raw_json_row(2, sku="A", brand="New"))
    refresh_changed(small)
    assert to_sorted_tuples(small.read("final/kpi_daily_region_sales"), "region") == [
        (None,),
        ("AMER",),
    ]
    assert to_sorted_tuples(
        small.read("final/kpi_daily_product_sales_enriched"), "brand"
    ) == [(None,), ("New",)]
    assert to_sorted_tuples(
        small.read("final/kpi_daily_partner_sales_enriched"), "brand"
    ) == [("New",)]
    assert {
        file.parts[-3:-1]
        for file in list_parquet_files(f"{small.root.path}/final") - files_before
    } == {
        ("kpi_daily_region_sales", "month=2025-01-01"),
        ("kpi_daily_product_sales_enriched", "month=2025-01-01"),
        ("kpi_daily_partner_sales_enriched", "month=2025-03-01"),
    }


def test_incremental_refresh_requires_prior_full_refresh(warehouse):
    with pytest.raises(ValueError, match="full refresh"):
        refresh_changed(warehouse)


def test_interrupted_or_repeated_rollback_removes_only_reloaded_file(
    monkeypatch, small
):
    append(
        small,
        "products_raw",
        make_raw_json_row(2, file="b", sku="A", brand="Corrected"),
    )
    reloaded_rows = [
        make_raw_json_row(3, sku="A", brand="Old"),
        make_raw_json_row(3, 2, sku="C"),
    ]
    append(
        small, "products_raw", *reloaded_rows, make_raw_json_row(3, file="c", sku="D")
    )
    refresh.refresh_documents(small, "products", small.raw("products_raw").read())
    deliveries_df = materialize(reloaded_files(small))

    fail_once(monkeypatch, AppendOnlyTable, "rewrite", after=True)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        roll_back_deliveries(small, deliveries_df)
    for _ in range(2):
        affected_rows = to_sorted_tuples(
            roll_back_deliveries(small, deliveries_df),
            "key_value",
            "action",
            "_file_name",
        )
        assert affected_rows == [("A", "restored", "b"), ("C", "removed", None)]
    assert to_sorted_tuples(small.raw("products_raw").read(), "_file_name") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert to_sorted_tuples(
        rollback_quarantine(small, "products").read(), "payload"
    ) == [(row["payload"],) for row in reloaded_rows]
    assert to_sorted_tuples(
        small.read("final/kpi_daily_partner_sales_enriched"), "brand"
    ) == [("Corrected",)]


def test_strict_refresh_leaves_tables_unchanged_until_invalid_documents_are_excluded(
    spark, small
):
    append(small, "products_raw", make_raw_json_row(2, file="b", sku="A", price="ten"))
    append(
        small,
        "partner_orders_raw",
        make_partner_order(2, "never", load=2, quantity="two", unit_price="1,5"),
    )
    files_before = list_parquet_files(small.root.path)
    with pytest.raises(
        UnparseableDocumentsError,
        match="2 documents .* a, document 1, has quantity 'two'",
    ):
        refresh.refresh_all(small, strict=True)
    assert files_before < list_parquet_files(small.root.path)
    assert to_sorted_tuples(read_quarantine(small), "field_name") == [
        ("price",),
        ("quantity",),
        ("unit_price",),
    ]

    report_df = jobs.strict_refresh(spark, small.root.path, small.root.path)
    rows_per_run = Counter(
        to_sorted_tuples(report_df, "run_no", "outcome", "bad_documents")
    )
    assert rows_per_run == {(1, "stopped", 2): 15, (2, "done", 0): 15}
    assert to_sorted_tuples(small.read("ref/ref_products"), "price") == [(1,)]
    assert small.read("ref/ref_partner_orders").count() == 1


def test_region_map_update_restates_tables_and_persists_after_refresh(small):
    main(["regions", "--warehouse", small.root.path, "FR=WEST", "PL=EAST"])
    assert to_sorted_tuples(small.read("final/kpi_daily_region_sales"), "region") == [
        (None,),
        ("WEST",),
    ]
    refresh.refresh_refined(small)
    assert to_sorted_tuples(small.read("ref/country_region_map")) == [
        ("FR", "WEST"),
        ("PL", "EAST"),
    ]
    assert to_sorted_tuples(small.read("ref/ref_sales_tx"), "region") == [("WEST",)]
