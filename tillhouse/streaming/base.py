"""Base class for incremental refreshes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.consumer import REFRESH_INTERVAL, Consumer, get_checkpoint_id
from tillhouse.sources.warehouse import Warehouse


class IncrementalRefresh(ABC):
    """Applies rows appended to a raw table to downstream tables, starting from its first row.

    All state is stored in the warehouse, so a new instance resumes where the previous one stopped.
    `files_per_batch` splits a backlog into several batches; the result does not depend on the split.
    """

    name: str
    raw_table: str

    def __init__(self, warehouse: Warehouse, files_per_batch: int | None = None):
        self.warehouse = warehouse
        self.files_per_batch = files_per_batch

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch: str) -> None:
        """Apply a batch of raw rows idempotently. Replaying the same `batch` only completes unfinished work."""

    def new_rows(self) -> DataFrame:
        """Return the source stream."""
        return self.warehouse.raw(self.raw_table).stream(self.files_per_batch)

    def drain(self) -> list[str]:
        """Apply all pending rows, then stop. Return the names of the applied batches."""
        return self._consumer().drain()

    def start(self, interval: str = REFRESH_INTERVAL) -> StreamingQuery:
        """Apply new rows every `interval` until stopped."""
        return self._consumer().start(interval)

    def _consumer(self) -> Consumer:
        return Consumer(
            self.new_rows(),
            self.warehouse.root / f"ops/progress/{self.name}",
            self.apply_batch,
        )

    def _require_first_delivery(self, batch: str) -> None:
        """Raise if the source URI or checkpoint ID has changed, to prevent double counting in additive refreshes.

        The stream tracks raw files by full path, so it reprocesses all of them if the warehouse is moved, just as
        it does if its checkpoint is lost.
        """
        source_id = f"{self.warehouse.raw(self.raw_table).location.uri} {get_checkpoint_id(batch)}"
        if (self.warehouse.root / f"ops/state/{self.name}/_source").settle(
            source_id
        ) != source_id:
            raise RuntimeError(
                f"the warehouse has moved or {self.name} has lost its progress, so rows would be counted twice; "
                f"to start afresh, clear ops/progress/{self.name}, ops/state/{self.name} and the stream's output"
            )
