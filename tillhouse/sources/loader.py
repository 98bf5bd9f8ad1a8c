"""Exactly-once ingestion of files from the landing area into the raw tables."""

import hashlib
import json
import logging
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.joins import unmatched_totals
from tillhouse.schemas import INTEGER, TEXT, TIME, record
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.consumer import REFRESH_INTERVAL, Consumer, get_checkpoint_id
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.files import FileInfo
from tillhouse.sources.intake import OpenFiles, is_hidden
from tillhouse.sources.landing import LandingArea, checked
from tillhouse.sources.tables import AppendOnlyTable
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = record(
    file_name=TEXT,
    feed=TEXT,
    outcome=TEXT,
    rows_added=INTEGER,
    bad_lines=INTEGER,
    loaded_at=TIME,
)

# Large loads are split into batches of whole files to limit the data held at once. They still count as one load.
BYTES_PER_BATCH = 2**39
FILES_PER_BATCH = 20_000


class FeedLoader:
    """Appends a feed's new files to its raw table and records each file in the feed's load log.

    A file's `outcome` in the log is one of:

    loaded    its records were appended
    refused   it has a malformed line or cannot be decompressed, and added no rows; a corrected file needs a new name
    skipped   a file with the same name was already processed, regardless of content
    imported  its rows were already written to the raw table by another writer

    All files pending at the same time share one load timestamp: `loaded_at`, or the current UTC time by default.
    """

    def __init__(
        self,
        landing: LandingArea,
        warehouse: Warehouse,
        feed: Feed,
        loaded_at: datetime | None = None,
    ):
        self.landing = landing
        self.feed = feed
        self.loaded_at = loaded_at
        self.raw = warehouse.raw(feed.raw_table)
        self.log = AppendOnlyTable(
            warehouse.root / f"ops/load_log/{feed.name}", LOAD_LOG
        )
        self._progress = (
            warehouse.root
            / f"ops/progress/load_{feed.name}/{_digest(landing.root.uri)}"
        )
        self._other_entries: dict[str, list[str]] = {}

    def drain(self) -> DataFrame:
        """Load all pending files, then stop. Return their load log entries."""
        self.raw.location.make_folder()
        now, batches = self._now(), []
        if self.landing.folder(self.feed).exists():
            self._consumer(
                lambda files, load_id: batches.extend(self._load(files, load_id, now))
            ).drain()
            batches += self._load_hidden(now)
        return self.log.read(batches)

    def start(self, interval: str = REFRESH_INTERVAL) -> StreamingQuery:
        """Load files continuously as they arrive. New hidden files are detected when a non-hidden file arrives."""

        def load_all(files: list[FileInfo], load_id: str) -> None:
            self._load(files, load_id, now := self._now())
            self._load_hidden(now)

        self.landing.folder(self.feed).make_folder()
        consumer = self._consumer(load_all)
        self._load_hidden(self._now())
        return consumer.start(interval)

    def load_batch(
        self, file_names: list[str], batch: str, loaded_at: datetime
    ) -> None:
        """Append the new, valid files in `file_names`, then log every file. The log entry commits the batch."""
        if not self.log.has(batch):
            self.landing.read(
                file_names, partial(self._append, batch=batch, loaded_at=loaded_at)
            )

    def _now(self) -> datetime:
        return self.loaded_at or datetime.now(UTC)

    def _consumer(self, handler: Callable[[list[FileInfo], str], None]) -> Consumer:
        def process_new_files(files_df: DataFrame, load_id: str) -> None:
            handler(
                [
                    FileInfo(*row)
                    for row in files_df.collect()
                    if not is_hidden(row.name)
                ],
                load_id,
            )

        self._log_imported_files()
        self._other_entries.clear()
        return Consumer(
            self.landing.arrivals(self.feed),
            self._progress / "stream",
            process_new_files,
        )

    def _load(self, files: list[FileInfo], load_id: str, now: datetime) -> list[str]:
        """Load `files` in batches and return the batch names. A resumed load reuses its batches and timestamp."""
        loaded_at = datetime.fromisoformat(
            (self._progress / f"times/{load_id}").settle(now.isoformat())
        )
        prefix, _, checkpoint_id = load_id.rpartition("-")
        batches = {
            f"{prefix}.{i:04d}-{checkpoint_id}": names
            for i, names in enumerate(_batch_files(sorted(files)))
        }
        for batch, names in batches.items():
            self.load_batch(names, batch, loaded_at)
        return list(batches)

    def _load_hidden(self, now: datetime) -> list[str]:
        """Load hidden files, which the stream ignores. Like the stream, write each load's file manifest first."""
        hidden_files = [
            file
            for file in self.landing.files(self.feed)
            if is_hidden(file.name) and file.size_bytes
        ]
        manifest_dir = self._progress / "hidden"
        batches = []
        manifests = {
            load_id: json.loads((manifest_dir / load_id).read_text())
            for load_id in sorted(manifest_dir.children())
        }
        seen_names = {name for files in manifests.values() for name, *_ in files}
        if new_files := [file for file in hidden_files if file.name not in seen_names]:
            load_id = f"batch-{len(manifests):08d}-{_digest(manifest_dir.uri)}"
            (manifest_dir / load_id).write_text_once(json.dumps(new_files))
            manifests[load_id] = new_files
        for load_id, files in manifests.items():
            if not (done_marker := manifest_dir / f"_done/{load_id}").exists():
                batches += self._load([FileInfo(*file) for file in files], load_id, now)
                done_marker.make_folder()
        return batches

    def _append(
        self,
        files: OpenFiles,
        corrupt_files: list[str],
        batch: str,
        loaded_at: datetime,
    ) -> None:
        load_timestamp = lit(loaded_at.isoformat()).cast("timestamp_ntz")
        corrupt_df = literal_rows(
            self.landing.spark, zip(corrupt_files), record(file_name=TEXT)
        )
        with (
            checked(self.feed, files) as lines,
            cached(
                self._outcomes(union_all([lines.files(), corrupt_df]), batch)
            ) as outcomes_df,
        ):
            rows_added, refused_count = outcomes_df.selectExpr(
                "sum(rows_added)", "count_if(outcome = 'refused')"
            ).first()
            if rows_added:
                records_df = lines.records(outcomes_df.filter("outcome = 'loaded'"))
                self.raw.append(
                    batch, records_df.withColumn("_loaded_at", load_timestamp)
                )
            self.log.append(
                batch, outcomes_df.withColumn("loaded_at", load_timestamp).coalesce(1)
            )
        if refused_count:
            logger.warning(
                "refused %d files; see %s", refused_count, self.log.location.path
            )

    def _outcomes(self, files_df: DataFrame, batch: str) -> DataFrame:
        # Checkpoints are per landing area and never repeat a file, so only log entries from outside this one can match.
        if (checkpoint_id := get_checkpoint_id(batch)) not in self._other_entries:
            self._other_entries[checkpoint_id] = [
                part
                for part in self.log.parts()
                if get_checkpoint_id(part) != checkpoint_id
            ]
        prior_log_df = self.log.read(self._other_entries[checkpoint_id])
        known_files_df = prior_log_df.filter("outcome <> 'skipped'").selectExpr(
            "file_name", "true AS is_known"
        )
        return files_df.join(known_files_df, "file_name", "left").selectExpr(
            "file_name",
            f"'{self.feed.name}' AS feed",
            "CASE WHEN is_known THEN 'skipped' WHEN bad_lines = 0 THEN 'loaded' ELSE 'refused' END AS outcome",
            "IF(outcome = 'loaded', records, 0) AS rows_added",
            "bad_lines",
        )

    def _log_imported_files(self) -> None:
        """Backfill the load log once with files loaded by other writers, so batches need not scan the raw table."""
        loader_prefix = "part=batch-"
        external_names = sorted(
            name
            for name in self.raw.location.children()
            if not name.startswith(loader_prefix)
        )
        import_part = f"import-{_digest('/'.join(external_names))}"
        if not external_names or not self.feed.has_lineage or self.log.has(import_part):
            return
        imported_df = self.raw.read().filter(
            ~col("_metadata.file_path").contains(f"/{loader_prefix}")
        )
        files = imported_df.groupBy(col("_file_name").alias("file_name"))
        files = files.agg(
            count("*").alias("rows_added"), F.max("_loaded_at").alias("loaded_at")
        )
        files = files.selectExpr(
            "*",
            f"'{self.feed.name}' AS feed",
            "'imported' AS outcome",
            "0L AS bad_lines",
        )
        self.log.append(
            import_part, unmatched_totals(files, self.log.read().select("file_name"))
        )


def load_new_files(
    landing: LandingArea, warehouse: Warehouse, loaded_at: datetime | None = None
) -> DataFrame:
    """Load pending files for all four feeds and return their load log entries."""
    loaders = [FeedLoader(landing, warehouse, feed, loaded_at) for feed in FEEDS]
    return union_all(
        run_concurrently(warehouse.spark, *(loader.drain for loader in loaders))
    )


def _batch_files(files: list[FileInfo]) -> Iterator[list[str]]:
    names, batch_bytes = [], 0
    for file in files:
        if names and (
            batch_bytes + file.size_bytes > BYTES_PER_BATCH
            or len(names) == FILES_PER_BATCH
        ):
            yield names
            names, batch_bytes = [], 0
        names.append(file.name)
        batch_bytes += file.size_bytes
    if names:
        yield names


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
