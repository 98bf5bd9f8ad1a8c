"""Builders for small test inputs. All names, addresses and orders are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import HISTORY_LINE, SOURCE_TABLES
from tillhouse.sources.warehouse import Warehouse

AS_OF = date(2025, 6, 30)
LOAD_TIME = datetime(2025, 7, 5)


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or the name of a source table."""
    struct = SOURCE_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct, rows), struct)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, selecting only `columns` if given."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def make_lineage(load: int, row: int = 1, file: str = "a") -> dict:
    return {"_loaded_at": datetime(2025, 3, load), "_file_row": row, "_file_name": file}


def make_raw_json_row(load: int, row: int = 1, file: str = "a", **fields) -> dict:
    """Build a raw JSON feed row with its lineage columns."""
    return {"payload": json.dumps(fields), **make_lineage(load, row, file)}


def make_partner_order(
    partner_order_id: int | None,
    event_ts: str | None,
    load: int,
    row: int = 1,
    **fields,
) -> dict:
    defaults = {
        "partner": "P",
        "sku": "A",
        "quantity": 1,
        "unit_price": 10,
        "status": "PAID",
    }
    return make_raw_json_row(
        load,
        row,
        partner_order_id=partner_order_id,
        event_ts=event_ts,
        **defaults | fields,
    )


def make_history_line(**fields) -> dict:
    """Build a history line from valid defaults, overridden by `fields`."""
    amounts = {
        "unit_price": 10,
        "discount_pct": 0,
        "revenue": 10,
        "cogs": 4,
        "profit": 6,
    }
    defaults = {
        "order_id": 1,
        "order_date": date(2025, 1, 1),
        "customer_id": "7",
        "product_id": "A",
        "quantity": 1,
    }
    line = (
        defaults
        | {"category": "Home", "subcategory": "Lamps", "country": "FR"}
        | amounts
        | fields
    )
    return line | {
        name: Decimal(str(line[name])) for name in amounts if line[name] is not None
    }


def make_history_file(*lines: dict) -> bytes:
    """Serialize history lines in the feed's file format."""
    rows = [
        HISTORY_LINE.names,
        *([str(line.get(name, "")) for name in HISTORY_LINE.names] for line in lines),
    ]
    return "".join(f'"{",".join(row)}"\r\n' for row in rows).encode("cp1252")


def append(warehouse: Warehouse, table: str, *rows: dict) -> None:
    """Append the rows to a raw table as a single part."""
    raw_table = warehouse.raw(table)
    raw_table.append(
        f"load-{len(raw_table.parts())}",
        create_dataframe(warehouse.spark, table, rows).coalesce(1),
    )


def list_parquet_files(folder: str) -> set[Path]:
    """List Parquet files recursively. Spark generates unique file names, so equal sets mean nothing was rewritten."""
    return set(Path(folder).rglob("part-*.parquet"))


def fail_once(monkeypatch, target, method: str, after: bool = False) -> None:
    """Patch a method to raise on its next call. If `after` is set, the original method runs first."""
    original = getattr(target, method)

    def raise_once(*args, **kwargs):
        monkeypatch.setattr(target, method, original)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, method, raise_once)
