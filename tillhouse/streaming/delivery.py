"""Incremental delivery of a raw table's new rows to a downstream consumer."""

from pyspark.sql import DataFrame

from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.tables import AppendOnlyTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.base import IncrementalRefresh


class RowDelivery(IncrementalRefresh):
    """Copies each row appended to `raw_table`, unchanged and exactly once, to a consumer's outbox.

    Each consumer has its own checkpoint, so any number of consumers can read the same table independently.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_table: str,
        consumer: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(warehouse, files_per_batch)
        self.name = f"outbox/{consumer}/{raw_table}"
        self.raw_table = raw_table
        self.outbox = AppendOnlyTable(
            warehouse.root / f"ops/{self.name}", RAW_TABLES[raw_table]
        )

    def apply_batch(self, batch_df: DataFrame, batch: str) -> None:
        self._require_first_delivery(batch)
        self.outbox.append(batch, batch_df)

    def take_new_rows(self) -> DataFrame:
        """Deliver all rows appended since the last run, then read them back from the outbox and return them."""
        return self.outbox.read(self.drain())
