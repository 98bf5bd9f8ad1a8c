"""Test the physical plan properties that determine whether a job scales to large tables."""

import contextlib
import io
import re
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import AS_OF
from tillhouse.operators.documents import extract_strict, find_parse_errors
from tillhouse.operators.joins import lookup, unmatched_totals
from tillhouse.plans import kpis
from tillhouse.plans.datasets import Datasets
from tillhouse.quality import jobs as quality
from tillhouse.schemas import PARTNER_ORDER
from tillhouse.session import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_step,
    release,
    run_concurrently,
    scratch_folder,
    scratch_scope,
    set_shuffle_partitions,
)
from tillhouse.sources.tables import ensure_shuffle_partitions

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000

# All threads share stdout, so plans must be captured one at a time.
_STDOUT_CAPTURE_LOCK = threading.Lock()


def get_query_plan(df, mode="simple"):
    with _STDOUT_CAPTURE_LOCK, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def data(spark, odd_tables):
    return Datasets(spark, odd_tables, AS_OF)


def test_history_scan_uses_predicate_pushdown_and_column_pruning(data):
    plan = get_query_plan(kpis.daily_product_sales(data.history), "formatted")
    assert "GreaterThan(quantity,0)" in re.search(r"PushedFilters: .*", plan)[0]
    assert not re.search(r"ReadSchema: .*(city|customer_id|category)", plan)
    assert "Join" not in plan


def test_deduplication_applies_partial_group_limit_before_single_shuffle(data):
    plan = get_query_plan(data.sales_tx)
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_json_is_parsed_once_without_python_udfs(data):
    plan = get_query_plan(data.partner_order_changes.filter("event_ts IS NOT NULL"))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_generated_cast_code_stays_below_jit_method_size_limit(configure, data):
    configure("spark.sql.adaptive.enabled", False)
    raw_df = data.source("partner_orders_raw")
    for df in (
        data.partner_order_changes,
        extract_strict(raw_df, PARTNER_ORDER),
        find_parse_errors(raw_df, PARTNER_ORDER),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_growing_dimensions_are_not_broadcast_above_threshold(configure, data):
    configure("spark.sql.autoBroadcastJoinThreshold", 10)
    for df in (
        data.sales_view,
        kpis.daily_partner_sales_enriched(data.partner_orders, data.products),
    ):
        assert "Broadcast" not in get_query_plan(df)


def test_lookup_on_aggregated_dimension_supports_aqe_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    fact_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "IF(id < 100, id, 1) AS key"
    )
    joined_df = lookup(
        fact_df, spark.range(100).groupBy(F.abs("id").alias("key")).count(), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df)


def test_unmatched_totals_are_aggregated_before_join(spark):
    totals_df = spark.range(10).selectExpr("id DIV 2 AS key").groupBy("key").count()
    unmatched_df = unmatched_totals(totals_df, spark.range(4).toDF("key"))
    assert get_query_plan(unmatched_df).index("Join") < get_query_plan(
        unmatched_df
    ).index("HashAggregate")
    assert unmatched_df.collect() == [(4, 2)]


def test_quality_checks_share_scans(spark, odd_tables):
    assert (
        get_query_plan(
            quality.dq_revenue_reconciliation(spark, odd_tables), "formatted"
        ).count("hist_sales_raw")
        <= 4
    )
    for check in (
        quality.dq_duplicate_keys,
        quality.dq_null_keys,
        quality.load_lineage_audit,
    ):
        assert "payload" not in get_query_plan(check(spark, odd_tables), "formatted")


def test_release_deletes_scratch_directory(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    release(materialized_df)
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_scratch_scope_releases_only_its_own_materialized_dataframes(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    def build():
        inner_dfs.extend(
            run_concurrently(
                spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
            )
        )
        return inner_dfs[0].union(inner_dfs[1])

    outer_df = materialize(spark.range(3))
    inner_dfs = []
    with pytest.raises(InterruptedError), scratch_scope(spark):
        release(materialize(outer_df))
        result_df = materialize_step(spark, build)
        assert (
            not any(get_scratch_dir(df).exists() for df in inner_dfs)
            and result_df.count() == 6
        )
        raise InterruptedError
    assert not get_scratch_dir(result_df).exists() and outer_df.count() == 3


def test_large_table_increases_shuffle_partitions_unless_explicitly_configured(
    spark, configure
):
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    terabyte_df = spark.range(2**37)
    configure(initial_partitions_key, 200)
    configure("spark.sql.shuffle.partitions", 8)
    ensure_shuffle_partitions(terabyte_df)
    assert spark.conf.get(initial_partitions_key) == "200"
    spark.conf.unset(initial_partitions_key)
    spark.conf.unset("spark.sql.shuffle.partitions")
    ensure_shuffle_partitions(terabyte_df)
    ensure_shuffle_partitions(spark.range(2**34))
    assert spark.conf.get(initial_partitions_key) == "8192"


def test_shuffle_partitions_scale_with_input_size_unless_explicitly_configured(
    spark, configure
):
    config_key = "spark.sql.shuffle.partitions"
    configure(config_key, 8)
    set_shuffle_partitions(spark, lambda: 2**40)
    assert spark.conf.get(config_key) == "8"
    spark.conf.unset(config_key)
    set_shuffle_partitions(spark, lambda: 2**40)
    assert spark.conf.get(config_key) == "8192"


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_scratch_folder_raises_on_cluster_without_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "step")
