"""Word tokenization for a batch of texts, with words stored as offsets into a single byte buffer."""

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    changes,
    group_into_lists,
    hash_spans,
    lengths_to_offsets,
    expand_ranges,
    records,
)

SPANS = "array<struct<start: long, end: long>>"

_SPACE = ord(" ")


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Tokenization modes, as byte translation tables mapping separators to spaces. Non-ASCII characters are never separators.
AS_WRITTEN = _build_translation_table(string.whitespace, fold_case=False)
CASE_FOLDED = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)
ALPHABETIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalpha()), fold_case=True
)


def fold_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation, symbols and whitespace with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )


class Words:
    """Tokenized texts with batch-wide word indices: text `row` spans `first[row]` to `first[row + 1]`, exclusive."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._texts = texts.cast(pa.large_binary()).to_pylist()
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in self._texts])
        self._data = np.frombuffer(
            b" ".join([*self._texts, b""]).translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._data != _SPACE, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self._data, self._starts, self._ends)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and row of every sliding window of `length` words within a text."""
        return expand_ranges(
            self.first[:-1], np.maximum(self.first[1:] - length + 1, self.first[:-1])
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's start, end and row. A non-empty text of fewer than `length` words is one shingle."""
        lengths = np.clip(self.counts, 1, length)
        starts, rows = expand_ranges(self.first[:-1], self.first[1:] - lengths + 1)
        return starts, starts + lengths[rows], rows

    @cached_property
    def spaced(self) -> "SpacedWords":
        """All words, each followed by a single space."""
        keep_mask = self._data != _SPACE
        keep_mask[self._ends] = True
        return SpacedWords(
            self._data[keep_mask].tobytes(),
            lengths_to_offsets(self._ends - self._starts + 1),
        )

    def cover(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Merge overlapping or adjacent word ranges into maximal spans.

        For each text, return the number of words covered, the spans as text-relative word indices, and the
        original text with the spans removed (null if it has no spans).
        """
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        rows = self.rows_of(starts)
        is_span_start = changes(rows)
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]
        covered_counts = np.bincount(rows, ends - starts, len(self.counts)).astype(
            np.int64
        )
        spans = group_into_lists(
            records(start=starts - self.first[rows], end=ends - self.first[rows]),
            rows,
            len(self.counts),
        )
        return covered_counts, spans, self._without(starts, ends, rows)

    def _without(
        self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
    ) -> pa.Array:
        """Remove each span up to the next word or the end of the text, keeping only the separator before it."""
        word_starts = np.append(self._starts, len(self._data))
        byte_starts, byte_ends = (
            word_starts[word_indices] - self._text_starts[rows]
            for word_indices in (starts, ends)
        )
        row_offsets = np.searchsorted(rows, np.arange(len(self._texts) + 1))
        cleaned_texts = [None] * len(self._texts)
        for row in np.unique(rows).tolist():
            row_spans = slice(row_offsets[row], row_offsets[row + 1])
            retained_ranges = zip(
                [0, *byte_ends[row_spans].tolist()],
                [*byte_starts[row_spans].tolist(), None],
                strict=True,
            )
            cleaned_texts[row] = b"".join(
                self._texts[row][start:end] for start, end in retained_ranges
            )
        return pa.array(cleaned_texts, pa.string())


class SpacedWords:
    """Normalized word buffer: word `n` starts at `data[offsets[n]]` and is followed by one space."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each non-empty range, joined by spaces."""
        data, batch_size = self.data, 2**16
        for i in range(0, len(starts), batch_size):
            byte_starts, byte_ends = (
                self.offsets[starts[i : i + batch_size]],
                self.offsets[ends[i : i + batch_size]] - 1,
            )
            yield from [
                data[start:end]
                for start, end in zip(
                    byte_starts.tolist(), byte_ends.tolist(), strict=True
                )
            ]
