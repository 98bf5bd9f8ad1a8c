"""Substring deduplication using fixed-block anchors.

Texts are split into non-overlapping blocks of half a window, so every window contains a complete block. If the window
occurs elsewhere, so does that block, at some offset.

1. Anchors: index the blocks and probe them with the rolling hash at all remaining word offsets in the corpus. This
   costs four bytes per word and keeps only the matched blocks. A hash collision affects runtime, not correctness.
2. Extension: extend each matched block left and right into every window that contains it. Candidate windows are
   compared by a 128-bit digest of their words rather than pairwise, so a passage shared by a million documents
   costs a million comparisons. Matching windows are merged into maximal repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, size, xxhash64
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import RollingHash, flatten_lists, expand_ranges, records
from tillhouse.llm.shared_keys import (
    OWNER_COLUMNS,
    LOCATION_DTYPE,
    KeyBatch,
    find_duplicate_key_locations,
)
from tillhouse.llm.tasks import (
    materialize_and_free_shuffles,
    make_text_udf,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tillhouse.llm.words import AS_WRITTEN, SPANS, Words

WINDOW_WORDS = 35

_REPORT_SCHEMA = (
    f"struct<n_words: long, n_removed: long, repeats: {SPANS}, kept_text: string>"
)
_BYTES_PER_WORD = 5


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_first: bool = False
) -> DataFrame:
    """Remove every sequence of `window` words in `text` that also occurs elsewhere, in the same or another text.

    Words are split on ASCII whitespace and compared verbatim. Adds `n_words`, `n_removed`, `repeats` (the maximal
    ranges of removed words, end exclusive) and `kept_text`. `docs` is scanned three times, so it should be
    materialized.

    All occurrences are removed by default. With `keep_first`, a sequence is removed only if it also starts earlier in
    the same text or in a document with a smaller id. Rows with the same id and text then count as one occurrence, and
    other ties and null ids are ordered by a hash of the text.

    Returns one row per input row. The integer `doc_id` may be null or duplicated; a duplicate row counts as another
    occurrence of its text. Null, empty and short texts are unchanged, and long texts are not truncated. Other columns
    pass through, unless an added column of the same name replaces them. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    block = (window + 1) // 2
    temp_names = {
        name: unique_column_name(docs, name) for name in [*OWNER_COLUMNS, "words"]
    }
    join_keys = [temp_names[name] for name in OWNER_COLUMNS]
    keyed = docs.withColumn(
        temp_names["owner"], coalesce(col("doc_id").cast("long"), xxhash64("text"))
    )
    keyed = keyed.withColumn(temp_names["checksum"], F.hash("text"))

    def project(df: DataFrame, *columns: str) -> DataFrame:
        # Keep doc_id so that both joins below can reuse the same shuffle of the texts.
        return df.select(
            "doc_id",
            text_or_empty().alias("text"),
            *(col(temp_names[c]).alias(c) for c in columns),
        )

    estimated_words = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    extract_anchors = partial(_anchor_keys, block=block, window=window)
    matches = materialize_and_free_shuffles(
        find_duplicate_key_locations(
            project(keyed, *OWNER_COLUMNS),
            extract_anchors,
            8,
            estimated_words // block,
            estimated_words,
        )
    )

    estimated_windows = (matches.agg(F.sum(size("words"))).first()[0] or 0) * block
    matched_texts = project(
        keyed.join(
            matches.withColumnsRenamed(temp_names), join_keys
        ).sortWithinPartitions(join_keys),
        *OWNER_COLUMNS,
        "words",
    )
    extract_windows = partial(_candidate_window_keys, block=block, window=window)
    repeats = find_duplicate_key_locations(
        matched_texts, extract_windows, 16, estimated_windows, 0, spare_first=keep_first
    )

    report = make_text_udf(partial(_build_report, window=window), _REPORT_SCHEMA)(
        "text", temp_names["words"]
    )
    annotated = with_struct_fields(
        keyed.join(repeats.withColumnsRenamed(temp_names), join_keys, "left"), report
    )
    return annotated.withColumn("kept_text", coalesce("kept_text", "text")).drop(
        *temp_names.values()
    )


def _anchor_keys(texts: pa.RecordBatch, block: int, window: int) -> KeyBatch:
    words = Words(texts["text"], AS_WRITTEN)
    starts, rows = words.windows(block)
    hashes = RollingHash(words.hashes()).of(starts, starts + block)
    offsets = starts - words.first[rows]
    long_enough = (words.counts >= window)[rows]
    is_block = long_enough & (offsets % block == 0)
    return KeyBatch(
        hashes[is_block],
        _encode_positions(texts, rows[is_block], offsets[is_block]),
        hashes[long_enough & ~is_block],
    )


def _candidate_window_keys(texts: pa.RecordBatch, block: int, window: int) -> KeyBatch:
    """Return keys for the windows whose first complete block is a matched anchor."""
    words = Words(texts["text"], AS_WRITTEN)
    anchor_offsets, rows = flatten_lists(texts["words"])
    anchors = np.unique(words.first[rows] + anchor_offsets.to_numpy())
    rows = words.rows_of(anchors)
    min_starts = np.maximum(anchors - block + 1, words.first[rows])
    max_starts = np.minimum(anchors, words.first[rows + 1] - window)
    starts, anchor_indices = expand_ranges(
        min_starts, np.maximum(max_starts + 1, min_starts)
    )
    digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, words.spaced.phrases(starts, starts + window))),
        "S16",
    )
    return KeyBatch(
        digests,
        _encode_positions(
            texts, rows[anchor_indices], starts - words.first[rows[anchor_indices]]
        ),
        digests[:0],
    )


def _encode_positions(
    texts: pa.RecordBatch, rows: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    locations = np.empty(len(rows), LOCATION_DTYPE)
    locations["word"] = word_offsets
    for name in OWNER_COLUMNS:
        locations[name] = texts[name].to_numpy()[rows]
    return locations


def _build_report(
    texts: pa.Array, repeated_windows: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words(texts, AS_WRITTEN)
    offsets, rows = flatten_lists(repeated_windows)
    starts = words.first[rows] + offsets.to_numpy()
    n_removed, repeats, kept_text = words.cover(starts, starts + window)
    return records(
        n_words=words.counts, n_removed=n_removed, repeats=repeats, kept_text=kept_text
    )
