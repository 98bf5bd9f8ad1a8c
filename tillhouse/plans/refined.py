"""Transformations for the refined layer: parse, deduplicate and validate raw data.

Strings are never trimmed or case-folded. Deduplication keeps the latest row per key by ingestion order, not event time.
"""

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, try_element_at

from tillhouse.clock import today
from tillhouse.operators import rules
from tillhouse.operators.documents import extract_lenient
from tillhouse.operators.ranking import latest_per_key
from tillhouse.plans.regions import DEFAULT_REGIONS, Regions
from tillhouse.schemas import PARTNER_ORDER, PRODUCT, STORED_TABLES

REFINED_HISTORY = STORED_TABLES["ref/ref_hist_sales"]


def latest_transactions(sales_tx_raw: DataFrame) -> DataFrame:
    """Return the latest raw row for each order. Rows with a null order ID are deduplicated to one."""
    return latest_per_key(sales_tx_raw, ["order_id"])


def with_region(transactions: DataFrame, regions: Regions) -> DataFrame:
    """Add a `region` column looked up by country, and cast `customer_id` to string."""
    region = try_element_at(
        from_json(lit(json.dumps(dict(regions))), "map<string,string>"), "country"
    )
    return transactions.withColumns(
        {"region": region, "customer_id": col("customer_id").cast("string")}
    )


def sales_tx(sales_tx_raw: DataFrame, regions: Regions = DEFAULT_REGIONS) -> DataFrame:
    """Return the latest version of each order, with its region."""
    return with_region(latest_transactions(sales_tx_raw), regions).select(
        *STORED_TABLES["ref/ref_sales_tx"].names
    )


def customers(transactions: DataFrame) -> DataFrame:
    """Aggregate refined transactions into one row per customer.

    Each attribute takes its minimum value independently, so country and region can come from different
    orders. `first_seen_at` and `last_seen_at` are load timestamps, not order timestamps.
    """
    seen_at_cols = dict.fromkeys(("first_seen_at", "last_seen_at"), col("_loaded_at"))
    return merge_customer_rows(
        transactions.dropna(subset="customer_id").withColumns(seen_at_cols)
    )


def merge_customer_rows(df: DataFrame) -> DataFrame:
    """Merge partial customer records, each covering a subset of orders, into one row per customer."""
    min_exprs = (
        F.min(name).alias(name)
        for name in ("email", "country", "region", "first_seen_at")
    )
    return df.groupBy("customer_id").agg(
        *min_exprs, F.max("last_seen_at").alias("last_seen_at")
    )


def product_versions(products_raw: DataFrame) -> DataFrame:
    """Parse all catalog documents into typed columns, preserving lineage."""
    return extract_lenient(products_raw, PRODUCT)


def products(products_raw: DataFrame) -> DataFrame:
    """Return the latest document for each SKU. Documents with a null SKU are deduplicated to one."""
    return latest_per_key(product_versions(products_raw), ["sku"]).drop("_file_row")


def partner_order_versions(partner_orders_raw: DataFrame) -> DataFrame:
    """Parse all partner documents into typed columns, preserving lineage."""
    return extract_lenient(partner_orders_raw, PARTNER_ORDER)


def partner_order_changes(partner_orders_raw: DataFrame) -> DataFrame:
    """Return the partner documents with a non-null order ID, since only those can update an order."""
    return partner_order_versions(partner_orders_raw).filter(
        "partner_order_id IS NOT NULL"
    )


def partner_orders(partner_orders_raw: DataFrame) -> DataFrame:
    """Return the latest document per partner order. Those with a missing or unparseable key are deduplicated to one."""
    return latest_per_key(
        partner_order_versions(partner_orders_raw), ["partner_order_id"]
    ).drop("_file_row")


def history_rules(as_of: date | None = None) -> rules.Rules:
    """Return the sales history validation rules by column. Lines dated after the cutoff `as_of` (default: today) fail."""
    return {
        "order_id": "order_id IS NOT NULL",
        "order_date": f"order_date <= DATE '{(as_of or today()).isoformat()}'",
        "quantity": "quantity > 0",
        "unit_price": "unit_price >= 0",
        "discount_pct": "discount_pct >= 0 AND discount_pct <= 1",
        "revenue": "revenue >= 0",
        "cogs": "cogs >= 0 AND cogs <= revenue",
    }


def hist_sales(hist_sales_raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the sales lines that pass `history_rules`. Sales history has no primary key, so duplicates are kept."""
    return rules.valid_rows(hist_sales_raw, history_rules(as_of)).select(
        *REFINED_HISTORY.names
    )


def rejected_hist_sales(
    hist_sales_raw: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the sales lines rejected by `hist_sales`, with all original columns and the names of the failed rules."""
    return rules.invalid_rows(hist_sales_raw, history_rules(as_of))
