"""Look up a small set of keys in a large table, using predicate pushdown to avoid a full scan."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit

from tillhouse.operators.frames import any_of
from tillhouse.operators.joins import null_safe_join

# Above this many keys, fall back to a single min/max range instead of collecting them all to the driver.
_MAX_KEYS = 20_000
_MAX_RANGES = 40


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key appears in the single-column `keys_df`, using null-safe equality."""
    return null_safe_join(
        df.filter(build_pruning_predicate(keys_df)),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def build_pruning_predicate(keys_df: DataFrame) -> Column:
    """Build a predicate that matches every key in the single-column `keys_df`, allowing some false positives.

    Spark pushes the resulting range filters down to the scan, so Parquet skips files and pages outside the ranges.
    """
    [(column, dtype)] = keys_df.dtypes
    values = [value for (value,) in keys_df.distinct().take(_MAX_KEYS + 1)]
    if len(values) > _MAX_KEYS:
        *bounds, has_null = keys_df.agg(
            F.min(column), F.max(column), bool_or(isnull(column))
        ).first()
        ranges = [bounds]
    else:
        ranges, has_null = _to_ranges(sorted(set(values) - {None})), None in values
    # Cast the bounds from strings, because Spark would apply a time zone to a datetime literal.
    predicates = (
        col(column).between(*(lit(str(bound)).cast(dtype) for bound in bounds))
        for bounds in ranges
    )
    return any_of(predicates) | (isnull(column) & lit(has_null))


def _to_ranges(values: Sequence) -> list[tuple]:
    """Group sorted values into a few ranges, splitting integers at their largest gaps and other types evenly."""
    split_indices = range(1, len(values))
    if values and isinstance(values[0], int):
        split_indices = sorted(
            sorted(split_indices, key=lambda i: values[i - 1] - values[i])[
                : _MAX_RANGES - 1
            ]
        )
    else:
        split_indices = split_indices[:: len(values) // _MAX_RANGES + 1]
    return [
        (values[start], values[end - 1])
        for start, end in pairwise([0, *split_indices, len(values)])
        if end
    ]
