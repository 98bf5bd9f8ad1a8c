"""Small synthetic source tables with frequent nulls, ties, duplicates and skewed keys."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import create_arrow_table
from tillhouse.schemas import SOURCE_TABLES

COUNTRIES = ["FR", "FR", "FR", "US", "AU", "JP", "fr", "FR ", "", None]
SKUS = [
    "A",
    "A",
    "A",
    "B",
    "C",
    "D",
    "E",
    "a",
    "",
    "216",
    "é",
    "～",
    "\U0001f6d2",
    None,
]
CATEGORIES = ["Home", "Home", "Toys", "toys", "", None]
ROLES = [
    "ANALYST",
    "ANALYST ",
    "analyst",
    "A/B=c",
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
    "7",
]
LAYERS = ["RAW", "REF", "FINAL"]
LOAD_TIMES = [
    datetime(2025, month, day)
    for month, day in ((3, 1), (5, 11), (5, 15), (6, 1), (7, 1))
]


def to_decimals(*values):
    return [None if value is None else Decimal(str(value)) for value in values]


HISTORY_FIELDS = {
    "order_id": [1] * 20 + [*range(2, 60), -1, 2**63 - 1, None],
    "order_date": [
        date(2025, 7, 2) - timedelta(days) for days in (*range(40), *range(40, 300, 7))
    ]
    + [None],
    "customer_id": ["1"] * 5 + ["2", "3", "4", "5", "6", "99", "01", "C-1", "", None],
    "product_id": SKUS + ["unknown"],
    "category": CATEGORIES,
    "subcategory": ["x", "y", "", None],
    "quantity": [1, 2, 3, 7] * 5 + [0, -1, None],
    "unit_price": to_decimals(0, 9.99) * 10 + to_decimals(-1, None),
    "discount_pct": to_decimals(0, 0.25, 1) * 7 + to_decimals(1.0001, None),
    "revenue": to_decimals(5, 10, 20.5) * 6 + to_decimals(0, 9999999999.99, -5, None),
    "cogs": to_decimals(0, 5) * 10 + to_decimals(15, -1, None),
    "region": ["North", "north", None],
    "country": COUNTRIES,
    "city": ["", None],
}
TRANSACTION_FIELDS = {
    "order_id": [1] * 20 + [*range(2, 40), None, None],
    "order_ts": [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 31, 23, 59, 59),
        datetime(2025, 6, 1),
        None,
    ],
    "customer_id": [1] * 5 + [*range(2, 14), -3, None],
    "email": [f"{name}@example.test" for name in "abcdefghijkl"]
    + [" A@EXAMPLE.test ", "unknown", "", None, None],
    "country": COUNTRIES,
    "amount": to_decimals(0, 5, -5, 99999999.99, -99999999.99, None),
    "currency": ["EUR", "eur", None],
    "payment_type": ["CARD", "", None],
}
PRODUCT_FIELDS = {
    "sku": SKUS + [216, True],
    "SKU": ["Z"],
    "product_name": ["lamp", None],
    "category": CATEGORIES,
    "brand": ["Acme", "Acme", None],
    "price": [10, 10, 10, 10.005, "9.50", "on request", 1e12, -0.005, [], None],
    "currency": ["EUR"],
}
ORDER_FIELDS = {
    "partner_order_id": [7, 7.0, "7"] * 8
    + [*range(8, 50), 2**63 - 1, 2**63, "PO-1", None],
    "event_ts": [
        *(
            "2025-03-09 02:30:00",
            "2025-05-15",
            "2025-05-31T23:59:59.5+02:00",
            "2025-06-01T00:00:00Z",
            "2099-01-01",
        ),
        *(
            1741487400,
            "0",
            "2025-02-30",
            "2025-03-01 24:00:00",
            "2025-03-01T10:00",
            "n/a",
            "",
            None,
        ),
    ],
    "partner": ["P", "P", "P", "p", "", None],
    "sku": SKUS + ["unknown"],
    "quantity": [1, 2, 2.5, -2.5, "7", "two", True, 0, None],
    "unit_price": [19.99, "19.995", "12,50", 123456789012.5, {"net": 1}, 0, None],
    "status": ["CREATED", "PAID", "paid", "", None],
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all source tables to `output_dir` as Parquet and return its path."""
    rng = random.Random(seed)

    def generate_rows(count: int, **columns) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in columns.items()}
            for _ in range(count)
        ]

    def add_load_metadata(records: list[dict]) -> list[dict]:
        metadata = rng.sample(
            list(product(LOAD_TIMES, ["a", "a copy", "b"], range(1, 16))), len(records)
        )
        columns = ("_loaded_at", "_file_name", "_file_row")
        return [
            record | dict(zip(columns, values, strict=True))
            for record, values in zip(records, metadata, strict=True)
        ]

    def generate_json_rows(count: int, fields: dict) -> list[dict]:
        objects = [
            {k: v for k, v in row.items() if rng.random() < 0.95}
            for row in generate_rows(count, **fields)
        ]
        return add_load_metadata(
            [
                {"payload": json.dumps(value)}
                for value in [*objects, objects[:1], {}, None, 5, "text"]
            ]
        )

    history_rows = generate_rows(500, **HISTORY_FIELDS)
    tables = {
        "hist_sales_raw": history_rows + history_rows[:25] + history_rows[:5],
        "sales_tx_raw": add_load_metadata(generate_rows(150, **TRANSACTION_FIELDS)),
        "products_raw": generate_json_rows(90, PRODUCT_FIELDS),
        "partner_orders_raw": generate_json_rows(200, ORDER_FIELDS),
        "region_access": generate_rows(40, role_name=ROLES + [None], country=COUNTRIES)
        + [{"role_name": "EMPTY_HANDED"}],
        "role_edges": generate_rows(9, parent_role=ROLES, child_role=ROLES),
        "role_grants": generate_rows(
            70,
            role_name=ROLES[1:] + ["LONER"],
            privilege=["USAGE", "USAGE", "SELECT"],
            scope=["DATABASE", "SCHEMA", "ALL_TABLES", "FUTURE_TABLES", "OTHER"],
            layer=LAYERS + [None],
            granted_seq=range(5),
        ),
        "catalog_objects": [
            (layer, name, rng.randrange(5)) for layer, name in product(LAYERS, "tuv")
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SOURCE_TABLES[name], rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
