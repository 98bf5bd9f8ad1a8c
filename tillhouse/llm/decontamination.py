"""Benchmark decontamination using a broadcast hash set of the benchmark's word windows (n-grams).

Words are runs of letters and digits with A-Z lower-cased; every non-ASCII character counts as a letter. Each
window of a document is looked up by its rolling hash, and each hit is verified against the benchmark text.
The corpus is read once and never shuffled.

A broadcast holds at most `shard_bytes` of benchmark text, or a single oversized item. A larger benchmark is split
into shards and processed in one pass per shard, with intermediate results materialized to shared storage.
"""

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
)

from tillhouse.llm.arrays import (
    HashSet,
    RollingHash,
    changes,
    flatten_lists,
    group_into_lists,
    expand_ranges,
    records,
)
from tillhouse.llm.tasks import (
    broadcast_with_code,
    make_text_udf,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tillhouse.llm.words import ALPHANUMERIC, SPANS, Words
from tillhouse.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 8 * 2**20

_REPORT_SCHEMA = f"struct<n_words: long, n_hit: long, hits: {SPANS}, item_ids: array<string>, clean_text: string>"
_BYTES_PER_ITEM = 32


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with the spans of its `text` that occur in `benchmark_df` (item_id, text).

    A window is `window` consecutive words of an item; a shorter, non-empty item forms a single window. Adds
    `n_words`, `n_hit` (number of words covered by a matching window), `hits` (those words as end-exclusive ranges),
    `item_ids` (distinct, sorted as strings) and `clean_text` (the text with the hits removed).

    Returns one row per input row, including duplicates and null ids. A null or empty text has no words. Long texts
    are not truncated. Other columns pass through, but those named like an added column are overwritten. An item
    without words matches nothing. Matches for an item with a null id are removed but not listed in `item_ids`.
    Empty inputs produce no matches.
    """
    report_col = unique_column_name(docs_df, "report")
    final_report = col(report_col).withField(
        "clean_text", coalesce(col(report_col)["clean_text"], "text")
    )
    return with_struct_fields(
        _with_contamination_report(
            docs_df, report_col, benchmark_df, window, shard_bytes
        ),
        final_report,
    ).drop(report_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove contaminated "documents", or only their contaminated "spans", keeping the columns of `docs_df`.

    Rows in which `find_contamination` finds no match are unchanged, including null texts and duplicates.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    report_col = unique_column_name(docs_df, "report")
    annotated_df = _with_contamination_report(
        docs_df, report_col, benchmark_df, window, shard_bytes
    )
    if remove == "documents":
        return annotated_df.filter(col(report_col)["n_hit"] == 0).drop(report_col)
    return annotated_df.withColumn(
        "text", coalesce(col(report_col)["clean_text"], "text")
    ).drop(report_col)


class BenchmarkWindowIndex:
    """An inverted index, sorted by hash, from each distinct window to the benchmark items that contain it."""

    def __init__(self, items: list[Row], window: int):
        words = Words(
            pa.array([item.text for item in items], pa.string()), ALPHANUMERIC
        )
        starts, ends, row_indices = words.shingles(window)
        hashes = RollingHash(words.hashes()).of(starts, ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        ends = ends[order]

        is_distinct = changes(hashes)
        collisions = np.flatnonzero(~is_distinct)
        phrases = words.spaced.phrases
        is_distinct[collisions] = ~_elementwise_equal(
            phrases(starts[collisions], ends[collisions]),
            phrases(starts[collisions - 1], ends[collisions - 1]),
        )

        self._words = words.spaced
        self._starts = starts[is_distinct]
        self._ends = ends[is_distinct]
        self._lengths = sorted({window, *np.unique(ends - starts).tolist()})
        self._hashes = HashSet(hashes[is_distinct])
        self._item_ids = pa.array([item.item_id for item in items], pa.string())
        self._holders = row_indices[order]
        self._first_holder = np.append(np.flatnonzero(is_distinct), len(order))

    def report(self, texts: pa.Array, previous_hits: pa.ListArray) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        rolling_hash = RollingHash(words.hashes())
        matches = [
            self._occurrences(words, rolling_hash, length) for length in self._lengths
        ]
        starts, ends, window_indices = map(np.concatenate, zip(*matches, strict=True))
        item_ids = self._items(words.rows_of(starts), window_indices, len(texts))

        previous_spans, row_indices = flatten_lists(previous_hits)
        starts = np.append(
            starts, words.first[row_indices] + previous_spans.field("start").to_numpy()
        )
        ends = np.append(
            ends, words.first[row_indices] + previous_spans.field("end").to_numpy()
        )
        n_hit, hits, clean_text = words.cover(starts, ends)
        return records(
            n_words=words.counts,
            n_hit=n_hit,
            hits=hits,
            item_ids=item_ids,
            clean_text=clean_text,
        )

    def _occurrences(
        self, words: Words, rolling_hash: RollingHash, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and benchmark window index of each verified hash match of `length` words."""
        starts, _ = words.windows(length)
        probe_indices, window_indices = self._hashes.matches(
            rolling_hash.of(starts, starts + length)
        )
        starts = starts[probe_indices]
        expected = self._words.phrases(
            self._starts[window_indices], self._ends[window_indices]
        )
        verified = _elementwise_equal(
            words.spaced.phrases(starts, starts + length), expected
        )
        return starts[verified], starts[verified] + length, window_indices[verified]

    def _items(
        self, row_indices: np.ndarray, window_indices: np.ndarray, row_count: int
    ) -> pa.ListArray:
        row_indices, window_indices = np.unique([row_indices, window_indices], axis=1)
        posting_indices, pair_indices = expand_ranges(
            self._first_holder[window_indices], self._first_holder[window_indices + 1]
        )
        row_indices, item_indices = np.unique(
            [row_indices[pair_indices], self._holders[posting_indices]], axis=1
        )
        return group_into_lists(
            self._item_ids.take(item_indices), row_indices, row_count
        )


def _elementwise_equal(left: Iterator[bytes], right: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(operator.eq, left, right), bool)


def _with_contamination_report(
    docs_df: DataFrame,
    report_col: str,
    benchmark_df: DataFrame,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    annotated_df = docs_df.withColumn(report_col, lit(None).cast(_REPORT_SCHEMA))
    broadcast_index = None
    for items in _iter_shards(benchmark_df, shard_bytes):
        if broadcast_index is not None:
            annotated_df = materialize(annotated_df)
            broadcast_index.destroy()
        broadcast_index = broadcast_with_code(
            docs_df.sparkSession, BenchmarkWindowIndex(items, window)
        )
        annotated_df = _scan_shard(annotated_df, report_col, broadcast_index)
    return annotated_df


def _scan_shard(
    annotated_df: DataFrame, report_col: str, broadcast_index: Broadcast
) -> DataFrame:
    """Merge the matches for one benchmark shard into `report_col`."""
    scan_udf = make_text_udf(
        lambda texts, hits: broadcast_index.value.report(texts, hits), _REPORT_SCHEMA
    )
    shard_report_col = unique_column_name(annotated_df, "fresh")
    previous_report = col(report_col)
    item_ids = array_union(
        col(shard_report_col)["item_ids"],
        coalesce(previous_report["item_ids"], array()),
    )
    merged_report = col(shard_report_col).withField(
        "item_ids", sort_array(array_compact(item_ids))
    )
    return (
        annotated_df.withColumn(
            shard_report_col, scan_udf("text", previous_report["hits"])
        )
        .withColumn(report_col, merged_report)
        .drop(shard_report_col)
    )


def _iter_shards(benchmark_df: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    shard, current_bytes = [], 0
    for item in items_df.toLocalIterator():
        item_bytes = len(item.text.encode()) + _BYTES_PER_ITEM
        if shard and current_bytes + item_bytes > shard_bytes:
            yield shard
            shard, current_bytes = [], 0
        shard.append(item)
        current_bytes += item_bytes
    yield shard
