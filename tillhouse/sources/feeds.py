"""Definitions and line parsers for the four feeds.

Each parser takes a DataFrame with one raw line per row in `line_bytes` and adds a typed `record` column
and a `problem` column. `problem` is null for a valid line; otherwise it holds the `reason` and, if any
values fail to parse, the `column_name` of the leftmost one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, isnull, lit, struct, when
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.delimited import (
    from_windows_1252,
    has_fields,
    quoted_fields,
    unquote,
    wrapped_fields,
)
from tillhouse.functions.json_text import is_valid_json
from tillhouse.functions.numbers import parse_plain_number
from tillhouse.functions.times import parse_iso_date, parse_local_timestamp
from tillhouse.operators.frames import with_column_evaluated_once
from tillhouse.schemas import DATE, HISTORY_LINE, RAW_TABLES, TEXT, TIME, TRANSACTION


def transaction_csv(lines: DataFrame) -> DataFrame:
    """Parse UTF-8 CSV with eight optionally quoted fields, mapped by position. Empty fields become null."""
    line = col("line_bytes").cast("string")
    split_df = with_column_evaluated_once(
        lines, "_fields", when(has_fields(line, len(TRANSACTION)), quoted_fields(line))
    )
    return _bind_by_position(split_df, TRANSACTION, unquote)


def history_csv(lines: DataFrame) -> DataFrame:
    """Parse Windows-1252 CSV with each whole line quoted. Extra fields are dropped and missing ones are empty."""
    split_df = with_column_evaluated_once(
        lines, "_fields", wrapped_fields(from_windows_1252(col("line_bytes")))
    )
    return _bind_by_position(
        split_df, HISTORY_LINE, lambda field: coalesce(field, lit(""))
    )


def json_lines(lines: DataFrame) -> DataFrame:
    """Validate one JSON value per line and keep its raw text. Fields are not extracted, nor arrays exploded."""
    line = col("line_bytes").cast("string")
    return lines.withColumns(
        {
            "record": struct(line.alias("payload")),
            "problem": when(~is_valid_json(line), _error_struct("bad_json")),
        }
    )


@dataclass(frozen=True)
class Feed:
    """A source data feed. Its name is also its directory in the landing area."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    has_header: bool

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def has_lineage(self) -> bool:
        return "_file_name" in RAW_TABLES[self.raw_table].names


SALES_TX = Feed("sales_tx", transaction_csv, has_header=True)
PRODUCTS = Feed("products", json_lines, has_header=False)
PARTNER_ORDERS = Feed("partner_orders", json_lines, has_header=False)
HIST_SALES = Feed("hist_sales", history_csv, has_header=True)

FEEDS = (SALES_TX, PRODUCTS, PARTNER_ORDERS, HIST_SALES)


def _bind_by_position(
    split_df: DataFrame, schema: StructType, clean_field: Callable[[Column], Column]
) -> DataFrame:
    """Parse the `_fields` array into `schema` by position. The array is null if the line could not be split."""
    raw_values = struct(
        *(
            clean_field(get("_fields", i)).alias(name)
            for i, name in enumerate(schema.names)
        )
    )
    record = struct(
        *(
            _parse_value(col(f"_texts.{field.name}"), field.dataType).alias(field.name)
            for field in schema
        )
    )
    parse_error = when(isnull("_fields"), _error_struct("bad_layout"))
    for name in (field.name for field in schema if field.dataType != TEXT):
        parse_failed = expr(f"_texts.{name} IS NOT NULL AND record.{name} IS NULL")
        parse_error = parse_error.when(parse_failed, _error_struct("bad_value", name))
    parsed_df = with_column_evaluated_once(
        split_df.withColumn("_texts", raw_values), "record", record
    )
    return parsed_df.withColumn("problem", parse_error).drop("_fields", "_texts")


def _parse_value(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return text
    if data_type == DATE:
        return parse_iso_date(text)
    if data_type == TIME:
        return parse_local_timestamp(text)
    return parse_plain_number(text, data_type)


def _error_struct(reason: str, column_name: str | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(column_name).cast("string").alias("column_name"),
    )
