"""Roll back deliveries from the warehouse and restore the record versions they superseded."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from tillhouse.functions.sketches import row_set_fingerprint
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans import refresh
from tillhouse.quality.checks import BUSINESS_KEYS
from tillhouse.schemas import RAW_TABLES, TEXT, TIME, record
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.intake import plain_path
from tillhouse.sources.tables import AppendOnlyTable, read_table, staged
from tillhouse.sources.warehouse import Warehouse

_DELIVERY_KEYS = ["_loaded_at", "_file_name"]
_CURRENT_VERSION_SCHEMA = record(
    feed=TEXT, key_value=TEXT, _loaded_at=TIME, _file_name=TEXT
)


def reloaded_files(warehouse: Warehouse) -> DataFrame:
    """Return `feed`, `_loaded_at` and `_file_name` for deliveries whose file name the feed had already loaded."""
    files = {
        feed: warehouse.raw(f"{feed}_raw").read().select(_DELIVERY_KEYS).distinct()
        for feed in BUSINESS_KEYS
    }
    first_load = F.min("_loaded_at").over(Window.partitionBy("feed", "_file_name"))
    return (
        union_with_label("feed", files)
        .withColumn("first", first_load)
        .filter("_loaded_at > first")
        .drop("first")
    )


def rollback_quarantine(warehouse: Warehouse, feed: str) -> AppendOnlyTable:
    """Return the quarantine table for a feed's rolled-back raw rows, each tagged with its source `raw_part`."""
    schema = record(RAW_TABLES[f"{feed}_raw"], raw_part=TEXT)
    return AppendOnlyTable(warehouse.root / f"quality/withdrawn/{feed}", schema)


def roll_back_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Move the rows of `deliveries` (feed, _loaded_at, _file_name) from the raw tables to quarantine, then refresh.

    Returns one row per key whose current version was rolled back: `feed`, `key_value`, `action` (restored or
    removed), and the load time and file name of both the rolled-back version and the new current version.

    An interrupted rollback must be rerun with the same deliveries before anything else uses the raw tables.
    Rerunning a completed rollback is safe. Tables maintained by streams cannot retract rows and must be rebuilt.
    """
    deliveries = materialize(deliveries.select("feed", *_DELIVERY_KEYS).distinct())
    (fingerprint,) = deliveries.agg(
        row_set_fingerprint("feed", *_DELIVERY_KEYS)
    ).first()
    rollback_id = "-".join(
        f"{(component or 0) % 2**64:016x}" for component in fingerprint
    )

    snapshot = warehouse.root / f"ops/rollbacks/{rollback_id}"
    snapshot.create_once(
        lambda path: _current_versions(warehouse)
        .join(deliveries, deliveries.columns)
        .write.parquet(path)
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(_roll_back_feed, warehouse, feed, deliveries, rollback_id)
            for feed in BUSINESS_KEYS
        ),
    )
    refresh.refresh_all(warehouse, as_of=as_of)

    before_df = read_table(snapshot, _CURRENT_VERSION_SCHEMA).withColumnsRenamed(
        {column: f"withdrawn{column}" for column in _DELIVERY_KEYS}
    )
    return null_safe_join(
        before_df, _current_versions(warehouse), ["feed", "key_value"], "left"
    ).selectExpr(
        "feed",
        "key_value",
        "IF(_loaded_at IS NULL, 'removed', 'restored') AS action",
        *before_df.columns[2:],
        *_DELIVERY_KEYS,
    )


def _current_versions(warehouse: Warehouse) -> DataFrame:
    versions = {
        feed: warehouse.read(f"ref/ref_{feed}").selectExpr(
            f"string({key.name}) AS key_value", *_DELIVERY_KEYS
        )
        for feed, key in BUSINESS_KEYS.items()
    }
    return union_with_label("feed", versions)


def _roll_back_feed(
    warehouse: Warehouse, feed: str, deliveries: DataFrame, name: str
) -> None:
    """Quarantine the rows first, then rewrite each raw part recorded in the quarantine from a staged copy."""
    raw = warehouse.raw(f"{feed}_raw")
    quarantine = rollback_quarantine(warehouse, feed)
    deliveries = deliveries.filter(col("feed") == feed)
    raw_part = regexp_extract(
        plain_path(col("_metadata.file_path")), "/part=([^/]+)/[^/]+$", 1
    )
    quarantine.append(
        name,
        raw.read()
        .withColumn("raw_part", raw_part)
        .join(deliveries, _DELIVERY_KEYS, "left_semi"),
    )

    affected_parts = sorted(
        part
        for (part,) in quarantine.read([name]).select("raw_part").distinct().collect()
    )
    if "" in affected_parts:
        raise ValueError(
            f"{raw.location.path} has withdrawn rows in files that are in no part of the table"
        )
    for part in affected_parts:
        staging_dir = warehouse.root / f"ops/staging/rollbacks/{name}/{feed}/{part}"
        with staged(
            staging_dir, raw.schema, partial(_remaining_rows, raw, part, deliveries)
        ) as remaining_df:
            raw.rewrite(part, remaining_df)


def _remaining_rows(
    raw: AppendOnlyTable, part: str, deliveries: DataFrame
) -> DataFrame:
    return raw.read([part]).join(deliveries, _DELIVERY_KEYS, "left_anti")
