"""Build a skip-chain graph (Sutton and McCallum, 2004) over texts, and convert between node labels and spans.

A token is a run of letters and digits. Tokens containing an uppercase letter, a digit or a letter of a caseless script
are nodes; lowercase tokens are context. Chain edges connect adjacent nodes, and a skip edge connects each node to the
next mention of the same or a similar token in its text, at any distance. A node therefore has at most four edges.

There are five edge types. Adjacent nodes are separated by a space, by joining punctuation, or by anything else.
Distant mentions either match exactly or differ in case or a trailing s.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64, hash_spans, mix64, lengths_to_offsets
from tillhouse.llm.crf import Graph
from tillhouse.llm.pii_patterns import Span

LABELS = ("none", "name", "number", "secret", "address")

# Punctuation that can appear inside an entity.
_JOINERS = ["-", ".", "/", "_", "'", "’", ") "]

# Pad with two lowercase tokens between texts so that context windows never cross into another text.
_TEXT_SEPARATOR = "\nĸ ĸ\n"

_LETTER, _CAPITAL, _DIGIT = 1, 2, 4

# A caseless word gets the shape of a capitalised one, so the same features apply to it.
_CASELESS = _LETTER | _CAPITAL

_LENGTH_CLASSES = np.searchsorted([1, 2, 3, 4, 5, 7, 11, 19, 31], np.arange(33))


def _classify_character(character: str) -> int:
    """Return the character class, or 0 for a separator. Vowel signs in caseless scripts are part of their word."""
    if character.isdecimal():
        return _DIGIT
    if character.isupper():
        return _CAPITAL
    if character.isalpha():
        return _LETTER if character.islower() else _CASELESS
    return _CASELESS * (
        unicodedata.category(character) in ("Mn", "Mc")
        and "\u0590" <= character < "\ufe00"
    )


_BMP_CHARACTERS = [chr(code) for code in range(2**16)]
_CHARACTER_CLASSES = np.array(
    [_classify_character(character) for character in _BMP_CHARACTERS], np.uint8
)
_LOWER_CASE = np.array(
    [ord(character.lower()[0]) for character in _BMP_CHARACTERS], np.uint16
)


class SkipChain:
    """A skip-chain `graph` with one node per candidate entity token, in text order."""

    def __init__(self, texts: Sequence[str]):
        self._text_starts = lengths_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        ) + len(_TEXT_SEPARATOR)
        codes = _to_code_units(_TEXT_SEPARATOR.join(["", *texts, ""]))
        classes = _CHARACTER_CLASSES.take(codes)
        boundaries = np.flatnonzero(np.diff(classes > 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        class_masks = np.bitwise_or.reduceat(classes, starts)
        nodes = np.flatnonzero(class_masks > _LETTER)
        self._starts = starts[nodes]
        self._ends = ends[nodes]
        self._rows = np.searchsorted(self._text_starts, self._starts, "right") - 1
        lowercased = _LOWER_CASE.take(codes)

        def hash_word(offset: int) -> np.ndarray:
            return hash_spans(lowercased, starts[nodes + offset], ends[nodes + offset])

        def encode_shape(offset: int) -> np.ndarray:
            tokens = nodes + offset
            initials = np.where(
                classes[starts[tokens]] == _CASELESS, _CAPITAL, classes[starts[tokens]]
            )
            return (
                _LENGTH_CLASSES[np.minimum(ends[tokens] - starts[tokens], 32)] * 64
                + class_masks[tokens] * 8
                + initials
            )

        shape, short_shape, (prev_word, word, next_word) = (
            encode_shape(0),
            encode_shape(0) % 64,
            map(hash_word, (-1, 0, 1)),
        )
        gap_before = hash_spans(
            codes, np.maximum(ends[nodes - 1], self._starts - 4), self._starts
        )
        gap_after = hash_spans(
            codes, self._ends, np.minimum(starts[nodes + 1], self._ends + 3)
        )
        templates = [
            [short_shape],
            [shape],
            [word],
            [short_shape, word == prev_word, word == next_word],
            [short_shape, gap_before],
            [short_shape, gap_after],
            [short_shape, prev_word, gap_before],
            [short_shape, prev_word, hash_word(-2)],
            [short_shape, next_word, gap_after],
            [shape, encode_shape(-1), gap_before],
            [shape, encode_shape(1), gap_after],
        ]
        features = np.array(
            [
                _hash_feature(template_id, parts)
                for template_id, parts in enumerate(templates)
            ]
        )
        self.graph = Graph(
            features,
            [
                *_chain_edges(nodes, gap_after),
                *self._skip_edges(nodes, codes, lowercased),
            ],
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's spans to node labels. Spans whose kind is not in `LABELS` are ignored."""
        labels = np.zeros(len(self._starts), np.int64)
        for text_start, text_spans in zip(self._text_starts, spans, strict=False):
            for kind, start, end in text_spans:
                if kind in LABELS:
                    first, last = np.searchsorted(
                        self._starts, [text_start + start, text_start + end]
                    )
                    labels[first:last] = LABELS.index(kind)
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert node labels to spans per text, merging same-label neighbours separated by a space or joiner."""
        left, right = np.hstack(self.graph.edges[:2])
        is_start, is_end = labels > 0, labels > 0
        is_start[right[labels[left] == labels[right]]] = is_end[
            left[labels[left] == labels[right]]
        ] = False
        spans = [[] for _ in self._text_starts[1:]]
        for first, last in zip(
            np.flatnonzero(is_start), np.flatnonzero(is_end), strict=True
        ):
            row = self._rows[first]
            start, end = (
                int(offset - self._text_starts[row])
                for offset in (self._starts[first], self._ends[last])
            )
            spans[row].append(Span(LABELS[labels[first]], start, end))
        return spans

    def _skip_edges(
        self, nodes: np.ndarray, codes: np.ndarray, lowercased: np.ndarray
    ) -> list[np.ndarray]:
        stem_ends = self._ends - (lowercased[self._ends - 1] == ord("s"))
        stems = hash_spans(lowercased, self._starts, stem_ends) + self._rows.astype(
            np.uint64
        )
        order = np.argsort(stems, kind="stable")
        edges = np.array([order[:-1], order[1:]])[
            :, (np.diff(stems[order]) == 0) & (np.diff(nodes[order]) > 1)
        ]
        left, right = hash_spans(codes, self._starts, self._ends)[edges]
        return [edges[:, left == right], edges[:, left != right]]


def _to_code_units(text: str) -> np.ndarray:
    """Encode each code point as a uint16. Code points outside the BMP, mainly emoji, are treated as punctuation."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), 2**16 - 1
    ).astype(np.uint16)


def _hash_feature(template_id: int, parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id + 1, np.uint64)
    for part in parts:
        hashes = hashes * GOLDEN_RATIO_64 + part.astype(np.uint64)
    return mix64(hashes)


def _chain_edges(nodes: np.ndarray, gaps_after: np.ndarray) -> list[np.ndarray]:
    offsets = lengths_to_offsets([len(gap) for gap in [" ", *_JOINERS]])
    space_hash, *joiner_hashes = hash_spans(
        _to_code_units("".join([" ", *_JOINERS])), offsets[:-1], offsets[1:]
    )
    left = np.flatnonzero(np.diff(nodes) == 1)
    is_space = gaps_after[left] == space_hash
    is_joiner = np.isin(gaps_after[left], joiner_hashes)
    return [
        np.array([left[mask], left[mask] + 1])
        for mask in (is_space, is_joiner, ~is_space & ~is_joiner)
    ]
