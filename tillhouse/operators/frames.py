"""Helpers for building and combining DataFrames."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union `dfs`, adding each DataFrame's name as a leading column named `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a projected expression into every filter pushed below it. Filters on a
    generator's output cannot be pushed down, so the expression is wrapped in a single-element explode.
    """
    return df.withColumn(name, explode(array(expr)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the plan, so reading it needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<{schema.simpleString()}>"))
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return literal_rows(spark, [], schema).limit(0)
