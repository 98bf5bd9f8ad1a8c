"""Helpers for comparing a Spark result with a SQL definition run in DuckDB."""

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of sample source tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files), hive_partitioning=False).create_view(
            path.stem
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order. Only doubles get a tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, types, strict=True))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"columns are {actual_df.dtypes}, not {expected_dtypes}"
        expected_rows = relation.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    actual_counts = Counter(map(_row_sort_key, actual))
    expected_counts = Counter(map(_row_sort_key, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected[:3]}; missing rows: {missing[:3]}"
    for row, expected_row in zip(actual, expected, strict=True):
        float_pairs = [
            (a, b)
            for a, b in zip(row, expected_row, strict=True)
            if isinstance(a, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) for a, b in float_pairs
        ), (row, expected_row)


def _row_sort_key(row) -> str:
    return repr([float if isinstance(value, float) else value for value in row])
