"""Explicit schemas for the source, refined and final tables, and for the fields extracted from JSON documents.

The warehouse never infers schemas. Monetary values are always decimals, and timestamps have no time zone.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
LINE_MONEY = DecimalType(12, 2)
TOTAL_MONEY = DecimalType(38, 2)


def record(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINEAGE = record(_loaded_at=TIME, _file_name=TEXT, _file_row=INTEGER)

# Versions of a business key are ordered by arrival. The file name only breaks ties within a load.
ARRIVAL_ORDER = ("_loaded_at", "_file_row", "_file_name")

TRANSACTION = record(
    order_id=INTEGER,
    order_ts=TIME,
    customer_id=INTEGER,
    email=TEXT,
    country=TEXT,
    amount=PRICE,
    currency=TEXT,
    payment_type=TEXT,
)

HISTORY_LINE = record(
    order_id=INTEGER,
    order_date=DATE,
    customer_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    subcategory=TEXT,
    quantity=INTEGER,
    unit_price=LINE_MONEY,
    discount_pct=DecimalType(10, 4),
    revenue=LINE_MONEY,
    cogs=LINE_MONEY,
    profit=LINE_MONEY,
    city=TEXT,
    region=TEXT,
    country=TEXT,
    channel=TEXT,
    currency=TEXT,
)

DOCUMENT = record(payload=TEXT)

PRODUCT = record(
    sku=TEXT, product_name=TEXT, category=TEXT, brand=TEXT, price=PRICE, currency=TEXT
)

PARTNER_ORDER = record(
    partner_order_id=INTEGER,
    event_ts=TIME,
    partner=TEXT,
    sku=TEXT,
    quantity=INTEGER,
    unit_price=PRICE,
    status=TEXT,
)

DOCUMENT_FEEDS = {"products": PRODUCT, "partner_orders": PARTNER_ORDER}

RAW_TABLES = {
    "sales_tx_raw": record(TRANSACTION, LINEAGE),
    "products_raw": record(DOCUMENT, LINEAGE),
    "partner_orders_raw": record(DOCUMENT, LINEAGE),
    "hist_sales_raw": HISTORY_LINE,
}

ACCESS_TABLES = {
    "region_access": record(role_name=TEXT, country=TEXT),
    "role_edges": record(parent_role=TEXT, child_role=TEXT),
    "role_grants": record(
        role_name=TEXT, privilege=TEXT, scope=TEXT, layer=TEXT, granted_seq=INTEGER
    ),
    "catalog_objects": record(layer=TEXT, table_name=TEXT, created_seq=INTEGER),
}

SOURCE_TABLES = RAW_TABLES | ACCESS_TABLES

_DELIVERY = record(_loaded_at=TIME, _file_name=TEXT)
_AMOUNTS = record(
    units=INTEGER, revenue=TOTAL_MONEY, cogs=TOTAL_MONEY, gross_margin=TOTAL_MONEY
)
_ORDER_TOTALS = record(orders=INTEGER, units=INTEGER, revenue=TOTAL_MONEY)

STORED_TABLES = {
    "ref/country_region_map": record(country=TEXT, region=TEXT),
    "ref/ref_sales_tx": record(
        record(
            order_id=INTEGER,
            order_ts=TIME,
            customer_id=TEXT,
            email=TEXT,
            country=TEXT,
            region=TEXT,
        ),
        record(amount=PRICE, currency=TEXT, payment_type=TEXT),
        _DELIVERY,
    ),
    "ref/ref_products": record(PRODUCT, _DELIVERY),
    "ref/ref_partner_orders": record(PARTNER_ORDER, _DELIVERY),
    "ref/ref_hist_sales": record(
        HISTORY_LINE[:7],
        record(country=TEXT, region=TEXT),
        HISTORY_LINE[7:9],
        revenue=LINE_MONEY,
        cogs=LINE_MONEY,
    ),
    "ref/ref_customers": record(
        customer_id=TEXT,
        email=TEXT,
        country=TEXT,
        region=TEXT,
        first_seen_at=TIME,
        last_seen_at=TIME,
    ),
    "final/kpi_daily_region_sales": record(
        record(day=DATE, region=TEXT, orders=INTEGER, customers=INTEGER), _AMOUNTS
    ),
    "final/kpi_daily_product_sales": record(
        record(day=DATE, product_id=TEXT, orders=INTEGER), _AMOUNTS
    ),
    "final/kpi_daily_category_sales": record(
        record(day=DATE, category=TEXT, subcategory=TEXT, orders=INTEGER), _AMOUNTS
    ),
    "final/kpi_top_products": record(
        record(product_id=TEXT), _ORDER_TOTALS, gross_margin=TOTAL_MONEY
    ),
    "final/kpi_daily_product_sales_enriched": record(
        record(
            day=DATE,
            product_id=TEXT,
            product_name=TEXT,
            category=TEXT,
            brand=TEXT,
            orders=INTEGER,
        ),
        _AMOUNTS,
    ),
    "final/kpi_daily_partner_sales": record(
        record(day=TIME, partner=TEXT), _ORDER_TOTALS
    ),
    "final/kpi_daily_partner_sales_enriched": record(
        record(day=TIME, partner=TEXT, category=TEXT, brand=TEXT), _ORDER_TOTALS
    ),
    "final/kpi_daily_country_sales": record(
        record(day=DATE, country=TEXT, orders=INTEGER, customers=INTEGER), _AMOUNTS
    ),
}

# Tables that grow over time are partitioned by the month of this column and sorted by it, regardless of size.
MONTHLY_TABLES = {
    "ref/ref_sales_tx": "_loaded_at",
    "ref/ref_partner_orders": "_loaded_at",
    "ref/ref_hist_sales": "order_date",
    **{
        table: "day" for table, schema in STORED_TABLES.items() if "day" in schema.names
    },
}
