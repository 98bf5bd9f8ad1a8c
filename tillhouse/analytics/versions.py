"""Reports on the raw layer's version history: corrections, price history, late arrivals and restatements.

The number of versions per key is unbounded, so these reports process them with `Timelines`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import cast_to_money
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.frames import any_of
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.timelines import (
    Timelines,
    as_of_join,
    count_before,
    last_before,
    max_before,
    next_after,
)
from tillhouse.plans.kpis import partner_totals
from tillhouse.schemas import ARRIVAL_ORDER, PRODUCT, TRANSACTION


def transaction_corrections(sales_tx_raw: DataFrame) -> DataFrame:
    """Return one row per re-sent order version, with the changed columns and the change in amount."""
    tracked_cols = [name for name in TRANSACTION.names if name != "order_id"]
    versions = sales_tx_raw.filter("order_id IS NOT NULL")
    annotated = Timelines(versions, "order_id", ARRIVAL_ORDER).annotate(
        versions,
        earlier=count_before(),
        previous=last_before(struct(*tracked_cols)),
        superseded=next_after(lit(True)),
    )
    changed_cols = [
        when(expr(f"NOT {name} <=> previous.{name}"), name) for name in tracked_cols
    ]
    return annotated.filter("earlier > 0").select(
        "order_id",
        expr("earlier + 1 AS version_no"),
        "_loaded_at",
        "_file_name",
        concat_ws(",", *changed_cols).alias("changed_columns"),
        expr("amount - previous.amount AS amount_change"),
        isnull("superseded").alias("is_current"),
    )


def get_latest_products_per_load(product_versions: DataFrame) -> DataFrame:
    """Return the latest record for each SKU within each load."""
    return latest_per_key(
        product_versions.filter("sku IS NOT NULL"), ["sku", "_loaded_at"]
    )


def build_product_history(product_versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods [`valid_from`, `valid_to`) per SKU. `valid_to` is null for the current version."""
    tracked_cols = [name for name in PRODUCT.names if name != "sku"]
    attributes = struct(*tracked_cols)
    versions = get_latest_products_per_load(product_versions)
    timelines = Timelines(product_versions, "sku", ARRIVAL_ORDER)
    changes = timelines.annotate(versions, previous=last_before(attributes))
    changes = changes.filter(~attributes.eqNullSafe(col("previous")))
    periods = timelines.annotate(changes, valid_to=next_after(col("_loaded_at")))
    return periods.selectExpr(
        "sku", "_loaded_at AS valid_from", "valid_to", *tracked_cols
    )


def orders_at_list_price(
    partner_orders: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Join each partner order to the list price as of its event time and compute the total paid above that price."""
    orders = partner_orders.dropna(subset=["partner_order_id", "event_ts"])
    orders = orders.select(
        "partner_order_id", "event_ts", "partner", "sku", "quantity", "unit_price"
    )
    prices = get_latest_products_per_load(product_versions).selectExpr(
        "sku", "price AS list_price", "_loaded_at AS listed_at"
    )
    priced_orders = as_of_join(
        orders,
        prices,
        "sku",
        event_time="event_ts",
        event_id="partner_order_id",
        valid_from="listed_at",
    )
    return priced_orders.withColumn(
        "price_gap", cast_to_money(expr("quantity * (unit_price - list_price)"))
    )


def late_arrivals(order_changes: DataFrame) -> DataFrame:
    """Count versions and out-of-order arrivals by partner and event-to-load lag in days."""
    versions = order_changes.filter("event_ts IS NOT NULL")
    annotated = Timelines(versions, "partner_order_id", ARRIVAL_ORDER).annotate(
        versions, newest=max_before(col("event_ts"))
    )
    lag_days = datediff(truncate_to_day("_loaded_at"), truncate_to_day("event_ts"))
    return annotated.groupBy("partner", lag_days.alias("lag_days")).agg(
        count("*").alias("versions"),
        expr("count_if(event_ts < newest) AS out_of_order"),
    )


def status_transitions(order_changes: DataFrame) -> DataFrame:
    """Count transitions and distinct orders per partner and status pair, taking versions in arrival order."""
    versions = order_changes.filter("status IS NOT NULL").withColumnRenamed(
        "status", "to_status"
    )
    timelines = Timelines(versions, "partner_order_id", ARRIVAL_ORDER)
    return (
        timelines.annotate(versions, from_status=last_before(col("to_status")))
        .filter("from_status <> to_status")
        .groupBy("partner", "from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("partner_order_id").alias("orders"),
        )
    )


def kpi_restatements(order_changes: DataFrame, closed_on: date) -> DataFrame:
    """Return partner KPIs for days before `closed_on` that were changed by data loaded on or after that date.

    Versions loaded before the close are exploded into both snapshots (reported and final), so the input is read once.
    """
    snapshots = ["reported", "final"]
    measures = ["orders", "units", "revenue"]
    eligible_snapshots = when(
        truncate_to_day("_loaded_at") < closed_on, lit(snapshots)
    ).otherwise(lit(["final"]))
    orders = latest_per_key(
        order_changes.withColumn("side", explode(eligible_snapshots)),
        ["partner_order_id", "side"],
    )
    totals = partner_totals(orders, "side").filter(col("day") < closed_on)
    pivoted = totals.groupBy("day", "partner").agg(
        *(
            expr(f"max({name}) FILTER (WHERE side = '{snapshot}') AS {snapshot}_{name}")
            for snapshot in snapshots
            for name in measures
        )
    )
    return pivoted.fillna(0).filter(
        any_of(expr(f"reported_{name} <> final_{name}") for name in measures)
    )
