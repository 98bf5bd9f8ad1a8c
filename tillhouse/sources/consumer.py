"""Checkpointed micro-batch processing with `foreachBatch`."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.files import Location

REFRESH_INTERVAL = "1 minute"

# PySpark starts its callback server for batch handlers lazily, and that initialization is not thread-safe.
_HANDLER_REGISTRATION_LOCK = threading.Lock()


def get_checkpoint_id(batch: str) -> str:
    """Extract the checkpoint ID from a batch name."""
    return batch.rpartition("-")[2]


@dataclass(frozen=True)
class Consumer:
    """Calls `handle` with each micro-batch of `stream` and its batch name.

    The checkpoint is committed after the handler returns. After a restart, the last batch may be replayed
    with the same rows and name, so the handler must be idempotent. Batch names sort in processing order
    and include the checkpoint ID, so they are not reused if the checkpoint is lost.
    """

    stream: DataFrame
    progress: Location
    handle: Callable[[DataFrame, str], None]

    def start(self, interval: str = REFRESH_INTERVAL) -> StreamingQuery:
        """Poll for new rows every `interval` until stopped. No batch runs if there are no new rows."""
        return self._writer(self.handle).trigger(processingTime=interval).start()

    def drain(self) -> list[str]:
        """Process all available data, then stop. Return the names of the processed batches."""
        processed_batches = []

        def handle_and_record(batch_df: DataFrame, batch: str) -> None:
            self.handle(batch_df, batch)
            processed_batches.append(batch)

        self._writer(handle_and_record).trigger(
            availableNow=True
        ).start().awaitTermination()
        return processed_batches

    def _writer(self, handler: Callable[[DataFrame, str], None]) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"batch-{batch_id:08d}-{query_id[:8]}")

        with _HANDLER_REGISTRATION_LOCK:
            return self.stream.writeStream.foreachBatch(process_batch).option(
                "checkpointLocation", self.progress.path
            )
