"""Skew-resistant window functions and as-of joins for keys with arbitrarily long histories.

A window partitioned by key sorts all of a key's rows in one task, and one stuck order or best-selling
product can account for a third of a table. `Timelines` splits such histories into consecutive chunks, evaluates
the window within each chunk, and propagates state between chunks using one summary row per chunk. Chunk
boundaries affect only how the work is distributed: the result is exact wherever they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize

CHUNK_ROWS = 25_000

# Caps the number of chunk boundaries and chunk summaries so that both are safe to broadcast.
MAX_CHUNK_BOUNDARIES = 20_000


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be computed per chunk and then combined.

    `scan` evaluates it over a window, both for rows within a chunk and for summaries across chunks.
    `summarize` aggregates a chunk, given the value and sort key. `combine` merges the results of the two scans.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def count_before() -> ChunkedWindowFunction:
    """Build a window function that counts the key's preceding rows."""
    return ChunkedWindowFunction(
        lit(1),
        scan=lambda value, window: coalesce(
            F.sum(value).over(_preceding_rows(window)), lit(0)
        ),
        summarize=lambda value, sort_key: F.sum(value),
        combine=lambda within_chunk, across_chunks: within_chunk + across_chunks,
    )


def max_before(column: Column) -> ChunkedWindowFunction:
    """Build a window function for the maximum value in the key's preceding rows."""
    return ChunkedWindowFunction(
        column,
        scan=lambda value, window: F.max(value).over(_preceding_rows(window)),
        summarize=lambda value, sort_key: F.max(value),
        combine=greatest,
    )


def last_before(column: Column) -> ChunkedWindowFunction:
    """Build a window function for the key's last preceding non-null value. Wrap the value in a struct to get `lag`."""
    return ChunkedWindowFunction(
        column,
        scan=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def next_after(column: Column) -> ChunkedWindowFunction:
    """Build a `lead` window function, which is null for the key's last row. `column` must not contain nulls."""
    return ChunkedWindowFunction(
        column,
        scan=lambda value, window: lead(value).over(window),
        summarize=min_by,
        combine=coalesce,
    )


class Timelines:
    """Windows partitioned by `key` and sorted ascending by `order_by`, with long histories split into chunks.

    `order_by` must uniquely identify each row. The constructor runs one small job to sample chunk boundaries.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        chunk_rows: int = CHUNK_ROWS,
    ):
        self.key = key
        self.order = list(order_by)

        # Sample one row in `chunk_rows` as a boundary. Hashing the sort columns lets Spark apply the filter
        # at the scan, before any parsing. A key with a single boundary most likely has a short history.
        sample_hash = xxhash64(*order_by)
        sample = (
            df.filter(sample_hash <= 2**64 // chunk_rows - 2**63 - 1)
            .orderBy(sample_hash)
            .limit(MAX_CHUNK_BOUNDARIES)
        )
        boundaries = sample.groupBy(key).agg(
            sort_array(collect_list(struct(*order_by))).alias("_cuts")
        )
        boundary_rows = boundaries.filter("size(_cuts) > 1").collect()
        self._most_cuts = max((len(row["_cuts"]) for row in boundary_rows), default=0)
        self._cuts = (
            df.sparkSession.createDataFrame(boundary_rows, boundaries.schema)
            if boundary_rows
            else None
        )

    def annotate(
        self, df: DataFrame, **window_funcs: ChunkedWindowFunction
    ) -> DataFrame:
        """Add a column per named window function. `df` must be the constructor's DataFrame or a subset of it."""

        def apply_window_funcs(input_df: DataFrame, *keys: str) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(*self.order)
            return input_df.withColumns(
                {
                    name: func.scan(func.value, window)
                    for name, func in window_funcs.items()
                }
            )

        if self._cuts is None:
            return apply_window_funcs(df, self.key)
        chunk_keys = [self.key, "_chunk"]
        chunked = self._with_chunk(df)
        is_chunked = col("_is_cut")
        carryover = broadcast(self._carried(chunked.filter(is_chunked), window_funcs))
        combined = {
            name: when(
                is_chunked, func.combine(col(name), col(f"_carried.{name}"))
            ).otherwise(col(name))
            for name, func in window_funcs.items()
        }
        joined = null_safe_join(
            apply_window_funcs(chunked, *chunk_keys), carryover, chunk_keys, "left"
        )
        return joined.withColumns(combined).drop("_chunk", "_is_cut", "_carried")

    def _carried(
        self, chunked: DataFrame, window_funcs: Mapping[str, ChunkedWindowFunction]
    ) -> DataFrame:
        """Return one row per chunk, with each function's partial result from the key's other chunks in `_carried`."""
        sort_key = struct(*self.order)
        summaries = [
            func.summarize(func.value, sort_key).alias(name)
            for name, func in window_funcs.items()
        ]
        cross_chunk_window = Window.partitionBy(self.key).orderBy("_chunk")
        carryover = struct(
            *(
                func.scan(col(name), cross_chunk_window).alias(name)
                for name, func in window_funcs.items()
            )
        )
        return (
            chunked.groupBy(self.key, "_chunk")
            .agg(*summaries)
            .select(self.key, "_chunk", carryover.alias("_carried"))
        )

    def _with_chunk(self, df: DataFrame) -> DataFrame:
        """Add `_chunk`, the number of the key's boundaries at or before each row, using binary search."""
        df = null_safe_join(df, broadcast(self._cuts), [self.key], "left").withColumn(
            "_chunk", lit(0)
        )
        sort_key = struct(*self.order)
        for power in reversed(range(self._most_cuts.bit_length())):
            reached_boundary = get("_cuts", col("_chunk") + (2**power - 1)) <= sort_key
            df = df.withColumn(
                "_chunk", col("_chunk") + when(reached_boundary, 2**power).otherwise(0)
            )
        return df.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    event_time: str,
    event_id: str,
    valid_from: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Join each event to the latest version of its key with `valid_from` <= `event_time`.

    `versions` has one row per key and `valid_from`. Events with no matching version, or with a null key or
    timestamp, get nulls. Both inputs are unioned into one timeline per key, so the work is linear in the
    input size, whereas a range join would pair each event with every version of its key.
    """
    version_cols = [name for name in versions.columns if name != key]

    def build_entries(
        df: DataFrame, time_col: str, is_event: bool, id_col: str, payload: Column
    ) -> DataFrame:
        sort_cols = [
            col(time_col).alias("_time"),
            lit(is_event).alias("_is_event"),
            xxhash64(id_col).alias("_tie"),
        ]
        return df.select(key, *sort_cols, payload)

    valid_versions = versions.dropna(subset=[key, valid_from])
    version_entries = build_entries(
        valid_versions, valid_from, False, key, struct(*version_cols).alias("_version")
    )
    event_entries = build_entries(
        events, event_time, True, event_id, struct(*events.columns).alias("_event")
    )
    merged = materialize(union_all([version_entries, event_entries]))
    timelines = Timelines(merged, key, ["_time", "_is_event", "_tie"], chunk_rows)
    matched = timelines.annotate(merged, _match=last_before(col("_version")))
    return matched.filter("_is_event").select("_event.*", "_match.*")
