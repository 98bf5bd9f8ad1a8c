"""Test reports and data quality checks on small inputs against manually calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    create_arrow_table,
    make_raw_json_row,
    make_history_line,
    make_lineage,
    make_partner_order,
    to_sorted_tuples,
)
from tillhouse.cli import JOBS
from tillhouse.schemas import SOURCE_TABLES

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a named job on the given source tables and returns its sorted rows."""

    def run_job(name, *args, **tables):
        for table, rows in tables.items():
            pq.write_table(
                create_arrow_table(SOURCE_TABLES[table], rows),
                tmp_path / f"{table}.parquet",
            )
        return to_sorted_tuples(JOBS[name](spark, str(tmp_path), *args))

    return run_job


def test_monthly_subtotals_count_distinct_orders_and_distinguish_nulls_from_rollups(
    run,
):
    lines = [make_history_line(), make_history_line(subcategory=None)]
    assert [row[:7] for row in run("kpi_monthly_subtotals", hist_sales_raw=lines)] == [
        ("category", JANUARY, "Home", None, 1, 1, 2),
        ("month", JANUARY, None, None, 1, 1, 2),
        ("subcategory", JANUARY, "Home", None, 1, 1, 1),
        ("subcategory", JANUARY, "Home", "Lamps", 1, 1, 1),
        ("total", None, None, None, 1, 1, 2),
    ]


def test_rolling_window_spans_28_days(run):
    days = [JANUARY + timedelta(offset) for offset in (0, 27, 28)]
    lines = [
        make_history_line(order_id=order_id, order_date=day)
        for order_id, day in enumerate(days)
    ]
    expected = [
        (days[0], "FR", 1, 1, 1, 10),
        (days[1], "FR", 2, 1, 2, 20),
        (days[2], "FR", 2, 1, 2, 20),
    ]
    assert run("kpi_rolling_country_sales", hist_sales_raw=lines) == expected


def test_cohort_retention(run):
    purchases = [
        ("a", date(2025, 1, 31)),
        ("b", JANUARY),
        ("a", MARCH),
        ("a", MARCH),
        ("c", MARCH),
        ("", FEBRUARY),
    ]
    lines = [
        make_history_line(customer_id=customer_id, order_date=day)
        for customer_id, day in purchases
    ]
    expected = [
        (JANUARY, 0, 2, 2, 20, 1.0),
        (JANUARY, 2, 2, 1, 20, 0.5),
        (MARCH, 0, 1, 1, 10, 1.0),
    ]
    assert run("customer_cohort_retention", hist_sales_raw=lines) == expected


def test_restatements_include_both_dates_when_order_date_changes_after_close(run):
    versions = [
        make_partner_order(1, "2025-01-01", 1),
        make_partner_order(2, "2025-03-01", 2),
        make_partner_order(1, "2025-02-01", 9),
    ]
    expected = [(JANUARY, "P", 1, 1, 10, 0, 0, 0), (FEBRUARY, "P", 0, 0, 0, 1, 1, 10)]
    assert (
        run("partner_kpi_restatements", date(2025, 3, 9), partner_orders_raw=versions)
        == expected
    )


def test_unusual_days_flags_daily_volume_anomalies(run):
    days = [JANUARY + timedelta(offset) for offset in range(60)]
    order_counts = zip(days, [2] * 56 + [0, 1, 4, 5], strict=True)
    lines = [
        make_history_line(order_date=day, order_id=order_id)
        for day, count in order_counts
        for order_id in range(count)
    ]
    expected = zip(
        days[56:],
        [0, 1, 4, 5],
        [2.0] * 4,
        ["low", "normal", "normal", "high"],
        strict=True,
    )
    assert run("dq_unusual_days", hist_sales_raw=lines) == [
        ("FR", *row) for row in expected
    ]


def test_discount_response(run):
    points = [
        ("a", 0, 1),
        ("a", 0.5, 4),
        ("b", 0, 2),
        ("b", 0.5, 2),
        ("c", 0.1, 1),
        ("c", 0.1, 3),
    ]
    lines = [
        make_history_line(
            subcategory=subcategory, discount_pct=discount, quantity=units
        )
        for subcategory, discount, units in points
    ]
    increasing_fit, flat_fit, undefined_fit = (
        row[3:] for row in run("discount_response", hist_sales_raw=lines)
    )
    assert increasing_fit == pytest.approx((0, 2 * math.log(4), 1))
    assert flat_fit == (pytest.approx(math.log(2)), 0, None) and undefined_fit == (
        None,
        None,
        None,
    )


def test_revenue_bridge_rounds_volume_effect_once_away_from_zero(run):
    sales = [
        (2024, "A", 2, 10.01),
        (2025, "A", 1, 6),
        (2024, None, 3, 10),
        (2025, None, 5, 20),
    ]
    sales += [(2024, "lost", 1, 7), (2025, "gained", 1, 8)]
    fields = ("product_id", "quantity", "revenue")
    lines = [
        make_history_line(
            order_date=date(year, 1, 9), **dict(zip(fields, sale, strict=True))
        )
        for year, *sale in sales
    ]
    expected_amounts = map(Decimal, ("27.01", "1.66", "4.33", "8", "7", "34"))
    lines.append(make_history_line(order_date=MARCH))
    assert run("revenue_bridge", hist_sales_raw=lines) == [
        (JANUARY, "Home", *expected_amounts)
    ]


def test_zero_prices_are_flagged_as_outliers_and_excluded_from_reference_price(run):
    lines = [
        make_history_line(unit_price=price)
        for price in (0, 0, 0, 0.2, 19.99, 20.49, 20.99, 2049)
    ]
    outliers = [
        (row[3], *row[5:]) for row in run("dq_price_outliers", hist_sales_raw=lines)
    ]
    reference_price = Decimal("20.49")
    assert outliers == [(0, reference_price, "free")] * 3 + [
        (Decimal("0.2"), reference_price, "too_low"),
        (2049, reference_price, "too_high"),
    ]


def test_detects_redelivered_files(run):
    files = {(1, "a"): "ABC", (2, "b"): "AD", (3, "c"): "AEF"}
    rows = [
        make_raw_json_row(load, row, name, sku=sku)
        for (load, name), skus in files.items()
        for row, sku in enumerate(skus)
    ]
    actual = run(
        "dq_redelivered_files",
        products_raw=rows,
        partner_orders_raw=[],
        sales_tx_raw=[],
    )
    assert actual == [("products", datetime(2025, 3, 2), "b", 2, 1)]


def test_detects_late_and_low_volume_loads(run):
    rows = [
        make_raw_json_row(load, row)
        for load, size in {1: 8, 2: 8, 3: 1, 5: 2}.items()
        for row in range(size)
    ]
    actual = run(
        "dq_load_rhythm", products_raw=rows, partner_orders_raw=[], sales_tx_raw=[]
    )
    assert [row[-2:] for row in actual] == [
        (False, False),
        (False, False),
        (False, True),
        (True, False),
    ]


def test_payments_and_refunds_use_latest_order_versions(run):
    payment_fields = {
        "order_ts": datetime(2025, 3, 1, 23),
        "currency": "EUR",
        "payment_type": "CARD",
    }
    versions = enumerate([(1, 99), (1, 30), (2, 0), (3, -5)], 1)
    rows = [
        {
            "order_id": order_id,
            "amount": Decimal(amount),
            **payment_fields,
            **make_lineage(n),
        }
        for n, (order_id, amount) in versions
    ]
    assert run("kpi_daily_payment_sales", sales_tx_raw=rows) == [
        (MARCH, "EUR", "CARD", 2, 1, 30, 5)
    ]


def test_net_partner_sales(run):
    versions = enumerate([(1, "PAID"), (1, " returned"), (2, None), (3, "SHIPPED")], 1)
    rows = [
        make_partner_order(order_id, "2025-03-01", load, status=status)
        for load, (order_id, status) in versions
    ]
    assert run("kpi_partner_net_sales", partner_orders_raw=rows) == [
        (MARCH, "P", 3, 1, 30, 20)
    ]


def test_quarantine_and_strict_extraction_write_auxiliary_tables(run, warehouse):
    lines = [
        make_history_line(),
        make_history_line(quantity=0),
        make_history_line(quantity=0, order_id=None),
    ]
    run("hist_sales_quarantine", warehouse.root.path, hist_sales_raw=lines)
    violation_counts_df = warehouse.read("quality/hist_sales_rule_counts").filter(
        "row_count > 0"
    )
    assert to_sorted_tuples(violation_counts_df) == [("order_id", 1), ("quantity", 2)]

    products = [
        make_raw_json_row(1, sku="A", price="1.005"),
        make_raw_json_row(2, sku="B", price="ten"),
    ]
    orders = [
        make_partner_order(1, "n/a", 1),
        make_partner_order(2, None, 2, quantity="two"),
    ]
    assert (
        len(
            run(
                "extract_fields_strict",
                warehouse.root.path,
                products_raw=products,
                partner_orders_raw=orders,
            )
        )
        == 2
    )
    assert to_sorted_tuples(warehouse.read("ref/products_strict"), "sku", "price") == [
        ("A", Decimal("1.01"))
    ]
    assert to_sorted_tuples(
        warehouse.read("ref/partner_orders_strict"), "partner_order_id", "event_ts"
    ) == [(1, None)]
