"""Run log for incremental refreshes."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from tillhouse.schemas import INTEGER, TEXT, TIME, record
from tillhouse.sources.files import Location

_LOG_ENTRY_SCHEMA = record(
    status=TEXT,
    stream_rows=INTEGER,
    affected_days=INTEGER,
    batch=TEXT,
    finished_at=TIME,
)


class RunLog:
    """Writes one small JSON file per run, so logging does not trigger a Spark job."""

    def __init__(self, log_dir: Location):
        self.folder = log_dir

    def has(self, batch: str) -> bool:
        return (self.folder / f"{batch}.json").exists()

    def add(
        self,
        batch: str | None,
        status: str,
        stream_rows: int = 0,
        affected_days: int = 0,
    ) -> None:
        """Record a run, at most once per batch. `batch` is None for a run that found no new data."""
        now = datetime.now(UTC).replace(tzinfo=None)
        entry = dict(
            zip(
                _LOG_ENTRY_SCHEMA.names,
                (status, stream_rows, affected_days, batch, now.isoformat()),
                strict=True,
            )
        )
        file_stem = batch or f"idle-{now:%Y%m%dT%H%M%S%f}"
        (self.folder / f"{file_stem}.json").write_text_once(json.dumps(entry) + "\n")

    def read(self) -> DataFrame:
        """Return all logged runs, numbered from 1 in `run_no` by finish time. Timestamps are in UTC."""
        self.folder.make_folder()
        entries_df = self.folder.spark.read.schema(_LOG_ENTRY_SCHEMA).json(
            self.folder.pattern
        )
        return entries_df.select(
            row_number().over(Window.orderBy("finished_at")).alias("run_no"), "*"
        )
