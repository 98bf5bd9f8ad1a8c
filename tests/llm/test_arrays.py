"""Test the NumPy helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import HashSet, RollingHash
from tillhouse.llm.words import ALPHANUMERIC, AS_WRITTEN, Words

TEXTS = st.lists(st.text("abAé1 \n.\x00", max_size=40), max_size=6)
HASHES = st.lists(
    st.sampled_from([0, 1, 2, 2**40, 2**63, 2**63 + 1, 2**64 - 1]), max_size=12
)
FAST_SETTINGS = settings(max_examples=150, deadline=None, database=None)


@FAST_SETTINGS
@given(TEXTS)
def test_splits_text_into_alphanumeric_words(texts):
    words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
    expected = [re.findall("[abé1]+", text.replace("A", "a")) for text in texts]
    indices = np.arange(words.first[-1])
    assert words.counts.tolist() == [len(doc) for doc in expected]
    assert list(words.spaced.phrases(indices, indices + 1)) == [
        word.encode() for doc in expected for word in doc
    ]


@FAST_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, length):
    words = Words(pa.array(texts, pa.string()), AS_WRITTEN)
    starts, ends, _ = words.shingles(length)
    hashes = RollingHash(words.hashes()).of(starts, ends).tolist()
    phrases = list(words.spaced.phrases(starts, ends))
    assert (
        len(set(hashes))
        == len(set(phrases))
        == len(set(zip(hashes, phrases, strict=True)))
    )


@FAST_SETTINGS
@given(HASHES, HASHES)
def test_hash_set_finds_all_matching_pairs(stored, queries):
    stored = sorted(stored)
    matches = HashSet(np.array(stored, np.uint64)).matches(np.array(queries, np.uint64))
    expected = [
        (i, j)
        for i, left in enumerate(queries)
        for j, right in enumerate(stored)
        if left == right
    ]
    assert (
        list(zip(*(indices.tolist() for indices in matches), strict=True)) == expected
    )
