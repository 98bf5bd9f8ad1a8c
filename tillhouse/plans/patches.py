"""Partial overwrites of refined and final tables, in idempotent steps that can be retried after an interruption."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.times import is_in_dates, truncate_to_month
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.pruning import filter_by_keys
from tillhouse.schemas import INTEGER, MONTHLY_TABLES, STORED_TABLES, record
from tillhouse.sources.files import Location
from tillhouse.sources.tables import MONTH, read_table, staged
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PatchScope:
    """Selects the rows whose date is in `days` or whose key is in the single-column DataFrame `keys`."""

    days: Sequence[date] = ()
    keys: DataFrame | None = None

    def read(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Read the in-scope rows of a stored table."""
        date_matched_df = warehouse.read_days(table, self.days)
        if self.keys is None:
            return date_matched_df
        return date_matched_df.union(
            filter_by_keys(self._undated(warehouse.read(table), table), self.keys)
        )

    def outside(self, df: DataFrame, table: str) -> DataFrame:
        remaining_df = self._undated(df, table)
        return (
            remaining_df
            if self.keys is None
            else null_safe_join(remaining_df, self.keys, self.keys.columns, "left_anti")
        )

    def _undated(self, df: DataFrame, table: str) -> DataFrame:
        return (
            df.filter(~is_in_dates(MONTHLY_TABLES[table], self.days))
            if self.days
            else df
        )


@dataclass(frozen=True)
class PatchSet:
    """A set of patches to warehouse tables, at most one per table, recorded in `folder`.

    Changes are persisted before a table is modified, as in a write-ahead log. A resumed run can therefore
    recover the inserts and deletes of an already patched table and propagate them downstream.
    """

    warehouse: Warehouse
    folder: Location

    def replace(
        self, table: str, scope: PatchScope, recompute: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows in `scope` by applying `recompute` to them. Unchanged month partitions are not rewritten."""
        if (done_marker := self.folder / f"done/{table}").exists():
            return

        def build_changes() -> DataFrame:
            old_df = scope.read(self.warehouse, table)
            return union_all(
                [
                    old_df.withColumn("copies", lit(-1)),
                    recompute(old_df).withColumn("copies", lit(1)),
                ]
            )

        self.record(table, build_changes)
        inserts_df = self.changes(table).filter("copies > 0").drop("copies")

        def apply_patch(existing_df: DataFrame) -> DataFrame:
            return scope.outside(existing_df.select(*inserts_df.columns), table).union(
                inserts_df
            )

        if time_col := MONTHLY_TABLES.get(table):
            months = [
                month
                for (month,) in self.net(table)
                .select(truncate_to_month(time_col))
                .distinct()
                .collect()
            ]
            self.warehouse.months(table).update(
                months,
                lambda df: apply_patch(df).withColumn(
                    MONTH, truncate_to_month(time_col)
                ),
            )
        elif not self.net(table).isEmpty():
            staging_dir = self.folder / f"staging/{table}"
            with staged(
                staging_dir,
                inserts_df.schema,
                lambda: apply_patch(self.warehouse.read(table)),
            ) as staged_df:
                self.warehouse.replace(table, staged_df)
        done_marker.make_folder()

    def record(self, table: str, build_changes: Callable[[], DataFrame]) -> None:
        """Write the result of `build_changes` as the table's change log, unless one already exists."""
        target = self.folder / f"changes/{table}"
        target.create_once(
            lambda path: build_changes()
            .withColumn("copies", expr("bigint(copies)"))
            .write.parquet(path)
        )

    def changes(self, table: str) -> DataFrame:
        """Read a table's change log, where `copies` is 1 for inserted rows and -1 for deleted rows."""
        location = self.folder / f"changes/{table}"
        schema = record(STORED_TABLES[table], copies=INTEGER)
        return (
            read_table(location, schema)
            if location.exists()
            else empty_dataframe(self.warehouse.spark, schema)
        )

    def net(self, table: str, *columns: str) -> DataFrame:
        """Return a table's net changes: the nonzero sums of `copies`, grouped by `columns` (default: all columns)."""
        grouped = self.changes(table).groupBy(*(columns or STORED_TABLES[table].names))
        return grouped.agg(F.sum("copies").alias("copies")).filter("copies <> 0")
