"""Tests for incremental refreshes: parity with a full rebuild, minimal rewrites, and failure recovery."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    AS_OF,
    LOAD_TIME,
    append,
    list_parquet_files,
    make_raw_json_row,
    fail_once,
    create_dataframe,
    make_history_line,
    make_lineage,
    make_partner_order,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tillhouse.operators.pruning import build_pruning_predicate
from tillhouse.plans import kpis, refined
from tillhouse.plans.datasets import Datasets
from tillhouse.sources import tables
from tillhouse.sources.tables import MonthlyLog, PartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.brands import BrandRefresh
from tillhouse.streaming.countries import CountryRefresh
from tillhouse.streaming.current import CurrentTable
from tillhouse.streaming.customers import CustomerRefresh
from tillhouse.streaming.delivery import RowDelivery
from tillhouse.streaming.partners import PartnerRefresh, get_current_orders_table

ORDERS_TABLE = "partner_orders_raw"


def read_stored_table(warehouse, table, reference_df):
    """Read a table directly from its Parquet directory as sorted tuples, using the columns of `reference_df`."""
    return to_sorted_tuples(
        warehouse.spark.read.parquet(f"{warehouse.root.path}/{table}"),
        *reference_df.columns,
    )


def append_unordered(warehouse, data, table, condition="_file_name = 'a'"):
    """Append a source table as two files, each with rows from every load, to simulate out-of-order arrival."""
    for part, predicate in (
        ("first", f"({condition}) IS TRUE"),
        ("second", f"({condition}) IS NOT TRUE"),
    ):
        warehouse.raw(table).append(part, data.source(table).filter(predicate))


def drain_until_stopped(refresh):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        refresh.drain()


@pytest.fixture
def data(spark, odd_tables):
    return Datasets(spark, odd_tables, AS_OF)


def test_only_affected_days_are_rewritten_and_noop_runs_write_nothing(warehouse):
    append(
        warehouse,
        ORDERS_TABLE,
        *(make_partner_order(n, f"2025-0{n}-01", load=1, row=n) for n in (1, 2, 3)),
    )
    refresh = PartnerRefresh(warehouse)
    refresh.drain()
    march_partitions = [
        f"{refresh.kpis.location.path}/day=2025-03-01",
        f"{warehouse.root.path}/ref/partner_orders_current/day=2025-03-01",
    ]
    march_files = [list_parquet_files(path) for path in march_partitions]

    append(
        warehouse,
        ORDERS_TABLE,
        make_partner_order(1, "2025-01-02", load=2),
        make_partner_order(2, None, load=2, row=2),
    )
    refresh.drain()
    assert to_sorted_tuples(refresh.kpis.read(), "day", "orders") == [
        (date(2025, 1, 2), 1),
        (date(2025, 3, 1), 1),
    ]
    assert refresh.orders.read().count() == 3
    assert all(march_files) and march_files == [
        list_parquet_files(path) for path in march_partitions
    ]

    append(warehouse, ORDERS_TABLE, make_raw_json_row(3, heartbeat=True))
    files_before = list_parquet_files(warehouse.root.path)
    refresh.drain()
    refresh.drain()
    assert list_parquet_files(warehouse.root.path) == files_before
    assert to_sorted_tuples(refresh.log.read(), "run_no", "status") == [
        (1, "OK - stream_rows=3 affected_days=3"),
        (2, "OK - stream_rows=2 affected_days=3"),
        (3, "NOOP - stream rows = 0"),
        (4, "NOOP - stream empty"),
    ]


@pytest.mark.parametrize(
    "owner, method, after",
    [
        pytest.param(CurrentTable, "publish", False, id="before the merge"),
        pytest.param(PartitionedTable, "renew", False, id="between merge and KPIs"),
        pytest.param(
            tables,
            "replace_table",
            False,
            id="between writing a day and emptying another",
        ),
        pytest.param(
            PartnerRefresh, "apply_batch", True, id="before progress is saved"
        ),
    ],
)
def test_partner_refresh_recovers_from_failure(
    monkeypatch, warehouse, owner, method, after
):
    append(warehouse, ORDERS_TABLE, make_partner_order(1, "2025-01-01", load=1))
    PartnerRefresh(warehouse).drain()
    append(warehouse, ORDERS_TABLE, make_partner_order(1, "2025-02-01", load=2))
    fail_once(monkeypatch, owner, method, after)
    drain_until_stopped(PartnerRefresh(warehouse))

    refresh = PartnerRefresh(warehouse)
    # The order can be duplicated only between writing its new day partition and clearing the old one.
    assert refresh.orders.read().count() in ((1, 2) if owner is tables else (1,))
    refresh.drain()
    assert to_sorted_tuples(refresh.kpis.read(), "day", "orders") == [
        (date(2025, 2, 1), 1)
    ]
    assert [row.event_ts.month for row in refresh.orders.read().collect()] == [2]
    assert to_sorted_tuples(refresh.log.read(), "run_no", "affected_days") == [
        (1, 1),
        (2, 2),
    ]
    kpis_df = refresh.kpis.read()
    orders_df = refresh.orders.read()
    assert read_stored_table(
        warehouse, "final/kpi_daily_partner_sales_inc", kpis_df
    ) == to_sorted_tuples(kpis_df)
    assert read_stored_table(
        warehouse, "ref/partner_orders_current", orders_df
    ) == to_sorted_tuples(orders_df)


def test_retrying_failed_merge_preserves_later_rows(monkeypatch, spark, warehouse):
    def merge_order(order_id):
        changes = refined.partner_order_changes(
            create_dataframe(
                spark,
                ORDERS_TABLE,
                [make_partner_order(order_id, "2025-01-01", load=order_id)],
            )
        )
        get_current_orders_table(warehouse).merge(changes, f"b{order_id}")

    fail_once(monkeypatch, CurrentTable, "publish")
    with pytest.raises(RuntimeError, match="stopped by the test"):
        merge_order(1)
    for order_id in (1, 2, 1):
        merge_order(order_id)
    assert to_sorted_tuples(
        get_current_orders_table(warehouse).read(), "partner_order_id"
    ) == [(1,), (2,)]


def test_merge_interrupted_during_partition_overwrite_loses_no_rows(
    monkeypatch, warehouse
):
    append(warehouse, ORDERS_TABLE, make_partner_order(1, "2025-01-01", load=1))
    PartnerRefresh(warehouse).drain()
    append(warehouse, ORDERS_TABLE, make_partner_order(2, "2025-01-01", load=2))
    fail_once(monkeypatch, PartitionedTable, "update", after=True)
    drain_until_stopped(PartnerRefresh(warehouse))

    # Simulate a crash after Spark deletes the old partition but before it moves the staged one into place.
    table_dir = Path(warehouse.root.path, "ref/partner_orders_current")
    (staging_dir := table_dir / ".spark-staging-0").mkdir()
    (staging_dir / "_SUCCESS").touch()
    (table_dir / "day=2025-01-01").rename(staging_dir / "day=2025-01-01")

    (refresh := PartnerRefresh(warehouse)).drain()
    assert to_sorted_tuples(refresh.orders.read(), "partner_order_id") == [(1,), (2,)]
    assert to_sorted_tuples(refresh.kpis.read(), "orders") == [(2,)]


def test_small_merge_io_is_independent_of_history_size(spark, tmp_path):
    def make_versions(ids, load):
        return ids.selectExpr(
            "id AS partner_order_id",
            "TIMESTAMP_NTZ '2025-03-01' - make_dt_interval(id DIV 200) AS event_ts",
            *(
                "'P' AS partner",
                "'A' AS sku",
                "1L AS quantity",
                "1::decimal(10,2) AS unit_price",
                "'' AS status",
            ),
            *(
                f"TIMESTAMP_NTZ '2025-03-0{load}' AS _loaded_at",
                "'a' AS _file_name",
                "id AS _file_row",
            ),
        )

    def measure_merge_io(days):
        orders = get_current_orders_table(
            warehouse := Warehouse(spark, tmp_path / str(days))
        )
        orders.merge(make_versions(spark.range(200 * days), 2), "history")
        files_before = list_parquet_files(warehouse.root.path)
        changes = make_versions(spark.range(10), 3).union(
            make_versions(spark.range(200 * days - 1, 200 * days), 1)
        )
        scan = orders.read().filter(
            build_pruning_predicate(changes.select("partner_order_id"))
        )
        scan.collect()
        rows_read = (
            scan._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )
        orders.merge(changes, "small")
        return (
            rows_read,
            spark.read.parquet(
                *map(str, list_parquet_files(warehouse.root.path) - files_before)
            ).count(),
        )

    # Two day partitions contain matching keys, but only one receives newer versions and is rewritten.
    assert measure_merge_io(5) == measure_merge_io(50) == (400, 200)


def test_each_consumer_receives_rows_exactly_once(monkeypatch, warehouse):
    append(warehouse, ORDERS_TABLE, make_raw_json_row(1, 1), make_raw_json_row(1, 2))
    fail_once(monkeypatch, RowDelivery, "apply_batch", after=True)
    drain_until_stopped(RowDelivery(warehouse, ORDERS_TABLE, "first"))
    assert RowDelivery(warehouse, ORDERS_TABLE, "first").take_new_rows().count() == 2

    append(warehouse, ORDERS_TABLE, make_raw_json_row(2, 3))
    first_consumer = RowDelivery(warehouse, ORDERS_TABLE, "first")
    assert to_sorted_tuples(first_consumer.take_new_rows(), "_file_row") == [(3,)]
    assert first_consumer.take_new_rows().isEmpty()
    assert to_sorted_tuples(
        RowDelivery(warehouse, ORDERS_TABLE, "second").take_new_rows()
    ) == to_sorted_tuples(first_consumer.outbox.read())


def test_customer_refresh_matches_full_rebuild_after_failure(
    monkeypatch, warehouse, data
):
    append_unordered(warehouse, data, "sales_tx_raw")
    refresh = CustomerRefresh(warehouse, files_per_batch=1)
    fail_once(monkeypatch, CustomerRefresh, "apply_batch", after=True)
    drain_until_stopped(refresh)
    refresh.drain()
    assert_same_rows(refresh.customers().collect(), data.customers.collect())


def test_customer_is_deleted_when_only_order_is_reassigned(monkeypatch, warehouse):
    refresh = CustomerRefresh(warehouse)
    append(
        warehouse, "sales_tx_raw", {"order_id": 1, "customer_id": 7, **make_lineage(1)}
    )
    refresh.drain()
    append(
        warehouse, "sales_tx_raw", {"order_id": 1, "customer_id": 8, **make_lineage(2)}
    )
    fail_once(monkeypatch, CurrentTable, "publish", after=True)
    drain_until_stopped(refresh)
    refresh.drain()
    assert to_sorted_tuples(refresh.customers(), "customer_id") == [("8",)]
    assert read_stored_table(
        warehouse, "ref/customers_current", refresh.customers()
    ) == to_sorted_tuples(refresh.customers())


def test_bucket_count_is_persisted_with_table(warehouse):
    for load, num_buckets in ((1, 1), (2, 64)):
        append(
            warehouse,
            "sales_tx_raw",
            {"order_id": load, "customer_id": 7, **make_lineage(load)},
        )
        CustomerRefresh(warehouse, buckets=num_buckets).drain()
    [row] = warehouse.read("ref/customers_current").collect()
    assert (row.bucket, row.first_seen_at.day, row.last_seen_at.day) == (0, 1, 2)


def test_country_state_compaction_recovers_from_failure(monkeypatch, warehouse):
    monkeypatch.setattr(tables, "_MOST_PARTS_PER_MONTH", 2)
    for order_id in (1, 2, 1, 3):
        append(warehouse, "hist_sales_raw", make_history_line(order_id=order_id))
    refresh = CountryRefresh(warehouse, files_per_batch=1)
    fail_once(monkeypatch, tables, "replace_table", after=True)
    drain_until_stopped(refresh)
    refresh.drain()
    assert to_sorted_tuples(refresh.kpis(), "orders", "customers", "revenue") == [
        (3, 1, 40)
    ]
    assert (
        len(
            list_parquet_files(
                f"{warehouse.root.path}/ops/state/country_kpis/counted/month=2025-01-01"
            )
        )
        == 2
    )


def test_relocated_warehouse_raises_instead_of_double_counting(
    spark, tmp_path, warehouse
):
    append(warehouse, "hist_sales_raw", make_history_line())
    CountryRefresh(warehouse).drain()
    relocated_refresh = CountryRefresh(
        Warehouse(spark, shutil.copytree(warehouse.root.path, tmp_path / "moved"))
    )
    with pytest.raises(StreamingQueryException, match="counted twice"):
        relocated_refresh.drain()
    assert to_sorted_tuples(relocated_refresh.kpis(), "revenue") == [(10,)]


@pytest.mark.parametrize(
    "owner, method", [(MonthlyLog, "append"), (CountryRefresh, "apply_batch")]
)
def test_country_refresh_counts_an_order_once_across_batches_and_replays(
    monkeypatch, warehouse, data, owner, method
):
    append_unordered(warehouse, data, "hist_sales_raw", "quantity > 2")
    refresh = CountryRefresh(warehouse, files_per_batch=1, as_of=AS_OF)
    fail_once(monkeypatch, owner, method, after=True)
    drain_until_stopped(refresh)
    refresh.drain()
    assert_same_rows(
        refresh.kpis().collect(), kpis.daily_country_sales(data.history).collect()
    )


def test_brand_refresh_restates_earlier_days_when_the_catalogue_changes(
    warehouse, data
):
    append_unordered(warehouse, data, ORDERS_TABLE)
    append_unordered(warehouse, data, "products_raw")
    refresh = BrandRefresh(warehouse, files_per_batch=1)
    refresh.drain()
    append(
        warehouse,
        "products_raw",
        make_raw_json_row(1, sku="A", category="Moved") | {"_loaded_at": LOAD_TIME},
    )
    refresh.drain()

    products = refined.products(warehouse.raw("products_raw").read())
    expected = kpis.partner_totals_by_brand(
        data.partner_orders.dropna(subset="partner_order_id"), products
    ).collect()
    assert any(row.category == "Moved" for row in expected)
    assert_same_rows(refresh.kpis.read().collect(), expected)
