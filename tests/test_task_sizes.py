"""Tests that work is partitioned into tasks of bounded size. All rows and files are synthetic."""

from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.builders import to_sorted_tuples
from tillhouse.operators.joins import clustered
from tillhouse.session import materialize


def test_highly_compressible_rows_are_not_clustered_into_one_partition(spark):
    lines = materialize(
        spark.range(0, 1_200_000, 1, 2).selectExpr("id DIV 600 AS product_id")
    )
    with clustered(lines, "product_id") as (clustered_df,):
        partition_stats = to_sorted_tuples(
            clustered_df.groupBy(spark_partition_id()).agg(
                count("*"), count_distinct("product_id")
            )
        )
    _, row_counts, product_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(product_counts)) == (1_200_000, 2_000)
    assert max(row_counts) <= 300_000
