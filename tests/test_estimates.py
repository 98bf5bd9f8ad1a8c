"""Tests that approximate reports match the exact results within their stated error bounds."""

from collections import defaultdict

import pytest

from tests.comparison import get_sample_data_dir
from tillhouse.analytics import jobs
from tillhouse.plans.datasets import Datasets
from tillhouse.quality.jobs import approx_column_profile


@pytest.fixture(params=["sample", "odd"])
def data(request, spark, odd_tables):
    return Datasets(
        spark, odd_tables if request.param == "odd" else get_sample_data_dir("sf0.01")
    )


def test_customer_reach(spark, data):
    groups = defaultdict(list)
    for line in data.history.select(
        "order_date", "country", "customer_id", "order_id"
    ).collect():
        month = line.order_date.replace(day=1)
        groups["day_country", line.order_date, line.country].append(line)
        groups["month_country", month, line.country].append(line)
        groups["month", month, None].append(line)
        groups["total", None, None].append(line)

    estimates = jobs.approx_customer_reach(spark, data.data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        order_lines = groups[row.grain, row.period, row.country]
        assert row.line_count == len(order_lines)
        assert row.orders_est == pytest.approx(
            len({line.order_id for line in order_lines}), rel=0.03
        )
        assert row.customers_est == pytest.approx(
            len({line.customer_id for line in order_lines} - {None}), rel=0.03
        )


def test_amount_quantiles(spark, data):
    groups = defaultdict(list)
    for order in data.sales_tx.dropna(subset="amount").collect():
        groups[order.currency, order.payment_type].append(order.amount)

    summaries = jobs.approx_order_amount_quantiles(spark, data.data_dir).collect()
    assert len(summaries) == len(groups)
    for row in summaries:
        amounts = groups[row.currency, row.payment_type]
        assert (row.orders, row.min_amount, row.max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.001
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.001
            ) * len(amounts)


def test_column_profile(spark, data):
    tables = {
        name: data.source(name).toArrow().to_pydict()
        for name in ("hist_sales_raw", "sales_tx_raw")
    }
    profiles = approx_column_profile(spark, data.data_dir).collect()
    assert len(profiles) == 28
    for row in profiles:
        values = tables[row.table_name][row.column_name]
        assert (row.row_count, row.null_count, row.empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert row.distinct_est == pytest.approx(len(set(values) - {None}), rel=0.03)
