"""Test how partition overwrites are distributed across tasks. All test data is synthetic."""

import pyarrow.parquet as pq

from tests.builders import list_parquet_files, to_sorted_tuples
from tillhouse.session import materialize
from tillhouse.sources.tables import PartitionedTable


def test_large_compressible_partition_is_sorted_by_multiple_tasks(spark, warehouse):
    df = materialize(
        spark.range(3_000_000).selectExpr(
            "id DIV 10000 AS day", "IF(id < 5, 0L, 1L) AS bucket"
        )
    )
    table = PartitionedTable(warehouse.root / "totals", df.schema, "bucket", "day")
    table.overwrite([0, 1], df)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(table.location.path)
        )
        < 1_500_000
    )
    assert to_sorted_tuples(
        table.read().groupBy("bucket", "day").count()
    ) == to_sorted_tuples(df.groupBy("bucket", "day").count())
