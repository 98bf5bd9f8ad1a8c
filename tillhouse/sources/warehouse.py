"""The warehouse directory layout and its layers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.times import is_in_dates
from tillhouse.operators.frames import empty_dataframe
from tillhouse.schemas import DATE, MONTHLY_TABLES, RAW_TABLES, STORED_TABLES, record
from tillhouse.session import scratch_folder
from tillhouse.sources.files import Location
from tillhouse.sources.tables import (
    MONTH,
    AppendOnlyTable,
    PartitionedTable,
    partition_by_month,
    read_table,
    replace_table,
)


class Warehouse:
    """A directory of Parquet tables, each named `<layer>/<table>`.

    raw      append-only source data as delivered, and the access tables
    ref      typed, deduplicated and quality-checked tables
    final    KPI tables
    sec      data restricted by role
    quality  data quality check results and quarantined rows
    models   fitted models and their test scores
    ops      load log, run logs and streaming checkpoints

    Refined and final tables have fixed schemas, and those that grow over time are partitioned by month.
    If `root_dir` is omitted, a new warehouse is created in the session's shared scratch storage.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.root = Location(
            spark, str(root_dir) if root_dir else scratch_folder(spark, "warehouse")
        )
        self._schemas: dict[str, StructType] = dict(STORED_TABLES)

    @property
    def raw_dir(self) -> str:
        """The raw layer's path, usable as the `data_dir` of any job."""
        return (self.root / "raw").path

    def raw(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.root / f"raw/{name}.parquet", RAW_TABLES[name])

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite `table` with `df` and return the table read back from storage.

        `gather` controls whether a monthly table is shuffled by month before writing; see `partition_by_month`.
        """
        self._schemas[table] = STORED_TABLES.get(table, df.schema)
        if table in MONTHLY_TABLES:
            df = partition_by_month(
                df, MONTHLY_TABLES[table], *partition_by, gather=gather
            )
            partition_by = [*partition_by, MONTH]
        replace_table(self.root / table, df, partition_by)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return read_table(self.root / table, self._schemas.get(table))

    def read_days(self, table: str, days: Sequence[date]) -> DataFrame:
        """Read the given days from a monthly table, pruning the partitions of other months."""
        if not days:
            return empty_dataframe(self.spark, STORED_TABLES[table])
        df = read_table(self.root / table, record(STORED_TABLES[table], month=DATE))
        partition_filter = is_in_dates(MONTH, {day.replace(day=1) for day in days})
        return df.filter(
            partition_filter & is_in_dates(MONTHLY_TABLES[table], days)
        ).drop(MONTH)

    def months(self, table: str) -> PartitionedTable:
        """Return a monthly table as a `PartitionedTable`, for overwriting individual months."""
        schema = record(STORED_TABLES[table], month=DATE)
        return PartitionedTable(self.root / table, schema, MONTH, MONTHLY_TABLES[table])
