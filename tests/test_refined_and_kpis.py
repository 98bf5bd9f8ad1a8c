"""Test the business rules of the refined and final layers with handwritten cases."""

from collections import Counter
from datetime import date, timedelta

from tests.builders import (
    AS_OF,
    make_raw_json_row,
    create_dataframe,
    make_history_line,
    make_lineage,
    make_partner_order,
    to_sorted_tuples,
)
from tests.comparison import get_sample_data_dir
from tillhouse.clock import pin_today
from tillhouse.operators.rules import count_violations
from tillhouse.plans import jobs, kpis, refined


def test_deduplicates_by_ingestion_order_and_treats_null_keys_as_equal(spark):
    versions = [
        (1, make_lineage(1, 9)),
        (1, make_lineage(2, 1, "z")),
        (1, make_lineage(2, 2, "b")),
        (1, make_lineage(2, 2, "a")),
    ]
    versions += [(None, make_lineage(1, row, f"n{row}")) for row in (1, 2, 3)]
    raw_df = create_dataframe(
        spark,
        "sales_tx_raw",
        [{"order_id": order_id, **lineage} for order_id, lineage in versions],
    )
    assert to_sorted_tuples(refined.sales_tx(raw_df), "order_id", "_file_name") == [
        (None, "n3"),
        (1, "b"),
    ]


def test_customers_use_per_column_minimums_and_join_on_string_ids(spark):
    orders = enumerate([(7, "FR"), (7, "US"), (8, "fr"), (8, "JP"), (None, "AU")])
    raw_rows = [
        {
            "order_id": n,
            "customer_id": customer_id,
            "country": country,
            **make_lineage(1, n),
        }
        for n, (customer_id, country) in orders
    ]
    customers_df = refined.customers(
        refined.sales_tx(create_dataframe(spark, "sales_tx_raw", raw_rows))
    )
    assert to_sorted_tuples(customers_df, "customer_id", "country", "region") == [
        ("7", "FR", "AMER"),
        ("8", "JP", None),
    ]

    history_df = create_dataframe(
        spark,
        "hist_sales_raw",
        [
            make_history_line(customer_id=customer_id, region="North")
            for customer_id in ("7", "007")
        ],
    )
    assert to_sorted_tuples(
        kpis.hist_sales_day(history_df, customers_df), "customer_id", "region"
    ) == [("007", None), ("7", "AMER")]


def test_quality_rules_at_boundary_values(spark):
    valid_cases = [
        {"discount_pct": 1},
        {"cogs": 10},
        {"unit_price": 0},
        {"order_date": AS_OF},
        {"revenue": 0, "cogs": 0},
    ]
    invalid_cases = {
        "cogs": {"cogs": 10.01},
        "discount_pct": {"discount_pct": 1.0001},
        "order_date": {"order_date": AS_OF + timedelta(1)},
        "order_id,quantity": {"order_id": None, "quantity": 0},
        "revenue,cogs": {"revenue": None},
    }
    raw_df = create_dataframe(
        spark,
        "hist_sales_raw",
        [
            make_history_line(**fields)
            for fields in [*valid_cases, *invalid_cases.values()]
        ],
    )
    assert refined.hist_sales(raw_df, AS_OF).count() == len(valid_cases)
    assert to_sorted_tuples(
        refined.rejected_hist_sales(raw_df, AS_OF), "failed_rules"
    ) == list(zip(invalid_cases))
    counts = dict(
        to_sorted_tuples(count_violations(raw_df, refined.history_rules(AS_OF)))
    )
    assert (len(counts), counts["cogs"], counts["revenue"], counts["unit_price"]) == (
        7,
        2,
        1,
        0,
    )


def test_cutoff_date_defaults_to_today(spark, warehouse):
    pin_today(None)
    days = [date.today() + timedelta(offset) for offset in (-1, 0, 2)]
    raw_df = create_dataframe(
        spark, "hist_sales_raw", [make_history_line(order_date=day) for day in days]
    )
    warehouse.raw("hist_sales_raw").append("lines", raw_df)
    for valid_df in (
        refined.hist_sales(raw_df),
        jobs.ref_hist_sales(spark, warehouse.raw_dir),
    ):
        assert to_sorted_tuples(valid_df, "order_date") == list(zip(days[:2]))


def test_enrichment_join_fans_out_for_product_with_two_categories(spark):
    lines = [
        make_history_line(product_id=sku, category=name)
        for sku in ("A", "B", None)
        for name in ("Home", "Toys")
    ]
    history_df = create_dataframe(spark, "hist_sales_raw", lines)
    products_df = refined.products(
        create_dataframe(
            spark, "products_raw", [make_raw_json_row(1, sku="A", category="Garden")]
        )
    )
    enriched_df = kpis.daily_product_sales_enriched(
        kpis.daily_product_sales(history_df), history_df, products_df
    )
    assert to_sorted_tuples(enriched_df, "product_id", "category", "revenue") == [
        (None, None, 20),
        ("A", "Garden", 20),
        ("A", "Garden", 20),
        ("B", "Home", 20),
        ("B", "Toys", 20),
    ]


def test_null_key_partner_order_counts_toward_revenue_but_not_order_count(spark):
    raw_rows = [
        make_partner_order(order_id, "2025-03-01", 1, row)
        for row, order_id in enumerate([1, None, None])
    ]
    orders_df = refined.partner_orders(
        create_dataframe(spark, "partner_orders_raw", raw_rows)
    )
    assert to_sorted_tuples(
        kpis.daily_partner_sales(orders_df), "orders", "units", "revenue"
    ) == [(1, 2, 20)]


def test_top_products_are_sorted_by_revenue_descending(spark):
    revenues = [
        row.revenue
        for row in jobs.kpi_top_products(
            spark, get_sample_data_dir("sf0.001")
        ).collect()
    ]
    assert revenues == sorted(revenues, reverse=True)


def test_preview_returns_ten_rows_from_sales_view(spark, odd_tables):
    preview = Counter(jobs.preview_sales(spark, odd_tables).collect())
    assert preview.total() == 10
    assert preview <= Counter(jobs.hist_sales_day(spark, odd_tables).collect())


def test_ref_partner_orders_writes_parse_errors_to_quality_table(
    spark, warehouse, odd_tables
):
    jobs.ref_partner_orders(spark, odd_tables, warehouse.root.path)
    parse_errors = set(
        to_sorted_tuples(
            warehouse.read("quality/unreadable_partner_orders"),
            "field_name",
            "raw_value",
        )
    )
    assert {
        ("partner_order_id", "PO-1"),
        ("quantity", "two"),
        ("unit_price", "12,50"),
    } <= parse_errors
