"""Parquet tables and the warehouse's three write modes: full overwrite, append and partition overwrite.

Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.frames import estimated_bytes, empty_dataframe
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.session import cached, increase_shuffle_partitions
from tillhouse.sources.files import Location

MONTH = "month"

_BYTES_PER_FILE = 128 * 2**20
# Tasks sort uncompressed rows, and a highly compressed file of that size can expand to gigabytes.
_ROWS_PER_WRITER = 1_000_000
_MOST_PARTS_PER_MONTH = 16
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CODEC = "spark.sql.parquet.compression.codec"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw or access table with its fixed schema from the file or directory `<data_dir>/<name>.parquet`."""
    location = Location(spark, str(data_dir)) / f"{name}.parquet"
    return ensure_shuffle_partitions(
        spark.read.schema(SOURCE_TABLES[name]).parquet(
            location.pattern, recursiveFileLookup=True
        )
    )


def ensure_shuffle_partitions(table: DataFrame) -> DataFrame:
    """Increase the shuffle partition count if the size of `table` requires it, and return `table` unchanged."""
    increase_shuffle_partitions(table.sparkSession, lambda: estimated_bytes(table))
    return table


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard compression unless the session sets a codec. Snappy files are much larger."""
    return df.write.option(
        "compression", df.sparkSession.conf.get(_CODEC, None) or "zstd"
    )


def replace_table(
    location: Location, df: DataFrame, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the entire table at `location` with `df`."""
    writer = (
        table_writer(df).mode("overwrite").option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(location.path)


def read_table(
    location: Location,
    schema: StructType | None = None,
    partition_dirs: Sequence[str] = (),
) -> DataFrame:
    """Read a table, or only its `partition_dirs`. Passing `schema` skips the inference job and sets column order."""
    spark = location.spark
    if spark.conf.get(_LISTING_TASKS, None) is None:
        # Spark defaults to one task per partition directory, which costs far more than the listing itself.
        spark.conf.set(_LISTING_TASKS, max(spark.sparkContext.defaultParallelism, 32))
    reader = (
        spark.read.option("basePath", location.path) if partition_dirs else spark.read
    )
    paths = [(location / directory).pattern for directory in partition_dirs] or [
        location.pattern
    ]
    return ensure_shuffle_partitions(
        reader.schema(schema).parquet(*paths).select(*schema.names)
        if schema
        else reader.parquet(*paths)
    )


def partition_by_month(
    df: DataFrame, time: str, *outer_partitions: str, gather: bool = True
) -> DataFrame:
    """Add the `month` partition column, rebalance on it and sort by `time` for a partitioned write.

    Rebalancing keeps a small month in one task and splits a large one. With `gather=False` there is no shuffle, and
    each task writes one file per month it holds. Use that when the input partitions are already well sized.
    """
    monthly_df = df.withColumn(MONTH, truncate_to_month(time))
    return (
        monthly_df.hint("rebalance", MONTH) if gather else monthly_df
    ).sortWithinPartitions(*outer_partitions, MONTH, time)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads every file under a directory once, regardless of modification time."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@contextmanager
def staged(
    location: Location, schema: StructType, build: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Stage the result of `build` on disk and yield it, so the block can safely overwrite its source table.

    If the block fails, a retry reuses the staged rows without recomputing them.
    """
    with location.kept_until_done(
        lambda path: table_writer(build()).parquet(path)
    ) as staging_dir:
        yield read_table(staging_dir, schema)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table of named parts, each in a `part=<name>` directory. Existing rows are never rewritten.

    If a `time` column is given, each part is partitioned by month to allow partition pruning.
    """

    location: Location
    schema: StructType
    time: str | None = None

    def parts(self) -> list[str]:
        return sorted(
            name.removeprefix("part=") for name in self.location.children("part=")
        )

    def has(self, part: str) -> bool:
        return self._folder(part).exists()

    def append(self, part: str, df: DataFrame) -> bool:
        """Atomically append `df` as `part` unless that part already exists, making replays idempotent."""
        df = df.select(*self.schema.names)
        writer = (
            table_writer(partition_by_month(df, self.time)).partitionBy(MONTH)
            if self.time
            else table_writer(df)
        )
        return self._folder(part).create_once(writer.parquet)

    def rewrite(self, part: str, staged_df: DataFrame) -> None:
        """Overwrite a part with `staged_df` to retract a delivery. This is the only exception to append-only writes."""
        replace_table(self._folder(part), staged_df.select(*self.schema.names))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given parts. Return an empty DataFrame if the table does not exist."""
        spark = self.location.spark
        directories = (
            [self.location] if parts is None else [self._folder(part) for part in parts]
        )
        if not directories or not self.location.exists():
            return empty_dataframe(spark, self.schema)
        paths = [directory.pattern for directory in directories]
        return ensure_shuffle_partitions(
            spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as an append-only change stream, starting from its first row."""
        self.location.make_folder()
        return (
            file_stream_reader(self.location.spark, files_per_batch)
            .schema(self.schema)
            .parquet(self.location.pattern)
        )

    def _folder(self, part: str) -> Location:
        return self.location / f"part={part}"


@dataclass(frozen=True)
class MonthlyLog:
    """A log with one `AppendOnlyTable` per month of `time`, so reads never list or open other months' parts."""

    location: Location
    schema: StructType
    time: str

    def read(self, months: Sequence[date], part: str | None = None) -> DataFrame:
        """Read the given months, optionally restricted to a single `part`."""
        directories = [
            self._month(month).location / (f"part={part}" if part else "")
            for month in months
        ]
        paths = [directory.pattern for directory in directories if directory.exists()]
        reader = self.location.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths, recursiveFileLookup=True)
            if paths
            else empty_dataframe(self.location.spark, self.schema)
        )

    def append(self, part: str, df: DataFrame) -> None:
        """Append `df` by month, skipping months that already contain `part`."""
        with (self.location / f"_draft-{uuid.uuid4().hex}").temporary() as temp_dir:
            table_writer(
                partition_by_month(df.select(*self.schema.names), self.time)
            ).parquet(temp_dir.path, "append", MONTH)
            for month_dir in list(temp_dir.children()):
                if not (target := self.location / f"{month_dir}/part={part}").exists():
                    (temp_dir / month_dir).publish_as(target)

    def fold(self, months: Sequence[date], next_part: str) -> None:
        """Compact each month that has too many parts into a single part, before `next_part` is appended."""
        for month in months:
            table = self._month(month)
            staging = self.location / f"folding/{month}"
            needs_compaction = len(
                table.parts()
            ) >= _MOST_PARTS_PER_MONTH and not table.has(next_part)
            if needs_compaction or staging.awaits_retry():
                with staged(staging, self.schema, table.read) as staged_df:
                    compacted_df = staged_df.hint("rebalance", self.time).withColumn(
                        "part", lit("folded")
                    )
                    replace_table(
                        table.location,
                        compacted_df.sortWithinPartitions("part", self.time),
                        ["part"],
                    )

    def _month(self, month: date) -> AppendOnlyTable:
        return AppendOnlyTable(self.location / f"{MONTH}={month}", self.schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a date or integer column. Overwriting a partition leaves the others untouched."""

    location: Location
    schema: StructType
    partition: str
    sorted_by: str

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if the table does not exist."""
        if not (partition_dirs := self._folders(partitions)):
            return empty_dataframe(self.location.spark, self.schema)
        return read_table(
            self.location, self.schema, () if partitions is None else partition_dirs
        )

    def overwrite(self, partitions: Sequence, df: DataFrame) -> None:
        """Idempotently overwrite `partitions` with the matching rows of `df`, which is evaluated twice.

        Dynamic partition overwrite skips partitions with no incoming rows, so each partition that has become empty
        is overwritten separately with an empty DataFrame.
        """
        if not partitions:
            return
        literals = ", ".join(
            f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
            for value in partitions
        )
        df = df.filter(f"{self.partition} IN ({literals})").select(*self.schema.names)
        row_counts = dict(df.groupBy(self.partition).count().collect())
        if row_counts:
            self._write(df, len(row_counts), sum(row_counts.values()))
        for directory in self._folders(set(partitions) - set(row_counts)):
            replace_table(
                self.location / directory,
                empty_dataframe(df.sparkSession, self.schema).drop(self.partition),
            )

    def renew(self, partitions: Sequence, aggregated_df: DataFrame) -> None:
        """Overwrite `partitions`, caching `aggregated_df` so the aggregation runs only once."""
        with cached(aggregated_df):
            self.overwrite(partitions, aggregated_df)

    def update(
        self, partitions: Sequence, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite `partitions` with `transform` applied to their current rows, writing each row once.

        Spark stages all new partitions before committing them one by one. An interrupted commit can leave a
        partition in the staging directory, so it is recovered first. `transform` must be idempotent.
        """
        for staging_dir in (
            self.location / name for name in self.location.children(".spark-staging-")
        ):
            if (staging_dir / "_SUCCESS").exists():
                for directory in set(staging_dir.children()) - set(self._folders()):
                    (staging_dir / directory).publish_as(self.location / directory)
        self.overwrite(partitions, transform(self.read(partitions)))

    def _write(self, df: DataFrame, partition_count: int, row_count: int) -> None:
        """Write each partition from a single task, or range-partition if the size or row count is too large."""
        sort_cols = [self.partition, self.sorted_by]
        num_files = max(
            estimated_bytes(df) // _BYTES_PER_FILE, row_count // _ROWS_PER_WRITER
        )
        num_tasks = max(
            min(partition_count, df.sparkSession.sparkContext.defaultParallelism),
            num_files,
        )
        repartitioned_df = (
            df.repartitionByRange(num_tasks, *sort_cols)
            if num_files
            else df.repartition(num_tasks, self.partition)
        )
        writer = table_writer(repartitioned_df.sortWithinPartitions(*sort_cols)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(self.partition).parquet(self.location.path)

    def _folders(self, partitions: Iterable | None = None) -> list[str]:
        existing_dirs = set(self.location.children(f"{self.partition}="))
        if partitions is not None:
            existing_dirs &= {f"{self.partition}={value}" for value in partitions}
        return sorted(existing_dirs)
