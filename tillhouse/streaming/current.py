"""Current-state tables that store the latest version of each key, upserted into plain Parquet.

A merge reads only the files and pages that may contain the batch's keys, and rewrites only the partitions with
inserted or updated rows, once each. Its cost therefore scales with the batch size, not the table's history.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.times import truncate_to_day, is_in_dates
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.merge import upsert_newer_wins, written_rows
from tillhouse.operators.pruning import filter_by_keys
from tillhouse.schemas import DATE, INTEGER, LINEAGE, TEXT, record
from tillhouse.session import cached, materialize
from tillhouse.sources.files import Location
from tillhouse.sources.tables import PartitionedTable, staged
from tillhouse.sources.warehouse import Warehouse

DEFAULT_NUM_BUCKETS = 16


class BucketPartitioner:
    """Assigns rows to hash buckets for tables that have no time column to partition by.

    The bucket count is persisted with the table on first write; `num_buckets` has no effect after that.
    """

    def __init__(self, table: Location, num_buckets: int = DEFAULT_NUM_BUCKETS):
        self._setting = table / "_buckets"
        self._wanted = num_buckets

    @cached_property
    def count(self) -> int:
        return int(self._setting.settle(str(self._wanted)))

    def of(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self.count))


class CurrentTable:
    """Stores one row per `key`, with its `fields` and the lineage identifying its version. Partitioned by bucket."""

    partition = "bucket"
    partition_type: DataType = INTEGER

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        fields: StructType,
        key: str,
        sorted_by: str,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        self.key = key
        self._schema = record(fields, LINEAGE, **{self.partition: self.partition_type})
        self._table = PartitionedTable(
            warehouse.root / name, self._schema, self.partition, sorted_by
        )
        self._buckets = BucketPartitioner(self._table.location, buckets)
        self._staging = warehouse.root / f"ops/staging/{name}"

    def read(self) -> DataFrame:
        return self._table.read().drop(self.partition)

    def merge(self, changes_df: DataFrame, batch: str) -> None:
        """Upsert `changes_df` into a table that has no downstream dependents."""
        with cached(changes_df), self.staged_merge(changes_df, batch) as merged_df:
            self.publish(merged_df)

    def merge_and_report(self, changes_df: DataFrame, batch: str) -> DataFrame:
        """Upsert as in `merge`, then read back and return the full table with each key's merge `action`."""
        with cached(changes_df), self.staged_merge(changes_df, batch) as merged_df:
            self.publish(merged_df)
            actions_df = materialize(
                merged_df.filter("action <> 'untouched'").select(self.key, "action")
            )
        return null_safe_join(self.read(), actions_df, [self.key], "left").fillna(
            {"action": "untouched"}
        )

    def staged_merge(
        self, changes_df: DataFrame, batch: str
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that stages the `upsert_newer_wins` result for the keys in `changes_df`.

        The `with` block must `publish` the result and update any downstream dependents. The result is written
        to disk before the table is modified and retained until the block succeeds, so a retry of `batch` can
        still identify replaced rows after they have been overwritten. A failed merge must be retried before
        the next one starts. A successful merge can safely be replayed at any time.
        """
        changes_df = changes_df.withColumn(self.partition, self._partition_of_row())
        schema = record(self._schema, action=TEXT, replaced=self._schema)
        return staged(self._staging / batch, schema, lambda: self._merged(changes_df))

    def publish(self, merged_df: DataFrame) -> None:
        """Rewrite the partitions in which a `staged_merge` adds or removes rows. Idempotent."""
        upserted_df = written_rows(merged_df)
        new_and_old_partitions = array_compact(
            array(self.partition, f"replaced.{self.partition}")
        )
        affected_partitions = [
            value
            for (value,) in upserted_df.select(explode(new_and_old_partitions))
            .distinct()
            .collect()
        ]

        def apply_upserts(existing_df: DataFrame) -> DataFrame:
            return union_all(
                [
                    null_safe_join(
                        existing_df,
                        upserted_df.select(self.key),
                        [self.key],
                        "left_anti",
                    ),
                    upserted_df,
                ]
            )

        self._table.update(affected_partitions, apply_upserts)

    def _partition_of_row(self) -> Column:
        return self._buckets.of(self.key)

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        existing_df = self._table.read()
        candidates_df = (
            filter_by_keys(existing_df, changes_df.select(self.key))
            if self._table.exists()
            else existing_df
        )
        return upsert_newer_wins(candidates_df, changes_df, [self.key])


class DailyCurrentTable(CurrentTable):
    """A `CurrentTable` partitioned by the date of the `time` column, for data where most updates affect recent rows.

    When keys are assigned sequentially, each day's files cover a narrow key range. Files can then be sorted
    by a different column, `sorted_by`, to speed up lookups on that column.
    """

    partition = "day"
    partition_type = DATE

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        fields: StructType,
        key: str,
        sorted_by: str,
        time: str,
    ):
        super().__init__(warehouse, name, fields, key, sorted_by)
        self.time = time

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Return the rows for `days`, scanning only those partitions."""
        return (
            self._table.read(days)
            .filter(is_in_dates(self.time, days))
            .drop(self.partition)
        )

    def _partition_of_row(self) -> Column:
        # Rows with a null timestamp go to the 1970-01-01 partition.
        return coalesce(truncate_to_day(self.time), lit(date(1970, 1, 1)))
