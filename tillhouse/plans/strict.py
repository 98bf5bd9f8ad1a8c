"""Strict type validation: documents with unparseable numbers fail the refresh before any table is rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.documents import find_parse_errors
from tillhouse.operators.frames import empty_dataframe, union_with_label
from tillhouse.schemas import DOCUMENT_FEEDS, LINEAGE, TEXT, record
from tillhouse.session import materialize
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse

QUARANTINE = "quality/bad_documents"

_QUARANTINE_SCHEMA = record(
    record(feed=TEXT), LINEAGE, document=TEXT, field_name=TEXT, raw_value=TEXT
)


class UnparseableDocumentsError(ValueError):
    """Raised when a strict refresh finds `count` documents with an unparseable number."""

    def __init__(self, count: int, example: str):
        super().__init__(
            f"{count} documents have an unreadable number and are listed in {QUARANTINE}; {example}"
        )
        self.count = count


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return one row per unparseable field that failed a refresh, with its feed, lineage and full `document`."""
    location = warehouse.root / QUARANTINE
    return (
        read_table(location, _QUARANTINE_SCHEMA)
        if location.exists()
        else empty_dataframe(warehouse.spark, _QUARANTINE_SCHEMA)
    )


def exclude_quarantined(warehouse: Warehouse, feed: str, raw: DataFrame) -> DataFrame:
    """Return a feed's raw documents, excluding quarantined ones."""
    quarantined_df = read_quarantine(warehouse).filter(col("feed") == feed)
    return raw.join(quarantined_df, LINEAGE.names, "left_anti").select(*raw.columns)


def require_parseable(warehouse: Warehouse, documents: dict[str, DataFrame]) -> None:
    """Validate each feed's raw `documents`. If any have parse errors, quarantine them and raise."""
    errors = {
        feed: find_parse_errors(
            raw.withColumn("document", col("payload")), DOCUMENT_FEEDS[feed]
        )
        for feed, raw in documents.items()
    }
    errors = materialize(union_with_label("feed", errors))
    if (error := errors.orderBy("feed", *LINEAGE.names, "field_name").first()) is None:
        return
    warehouse.replace(
        QUARANTINE,
        materialize(read_quarantine(warehouse).unionByName(errors).distinct()),
    )
    example = f"{error['_file_name']}, document {error['_file_row']}, has {error.field_name} {error.raw_value!r}"
    raise UnparseableDocumentsError(
        errors.select("feed", *LINEAGE.names).distinct().count(), example
    )
