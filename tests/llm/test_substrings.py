"""Tests comparing substring deduplication with a brute-force sliding-window count."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.substrings import remove_duplicate_substrings


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(texts, window):
    def extract_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for text in texts for ngram in extract_ngrams(words_of(text))
    )
    for words in map(words_of, texts):
        removed = {
            i + offset
            for i, ngram in enumerate(extract_ngrams(words))
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, texts, window):
    rows = (
        remove_duplicate_substrings(create_documents_df(spark, texts), window)
        .sort("doc_id")
        .collect()
    )
    assert [
        (row.n_words, row.n_removed, words_of(row.kept_text)) for row in rows
    ] == list(brute_force_dedup(texts, window))


@pytest.mark.parametrize("window", [1, 6, 7])
def test_frequent_random_duplicates(spark, window):
    rng = random.Random(window)
    texts = [
        rng.choice([" ", "\n ", "\t"]).join(random_words(rng, rng.randrange(40), 4))
        for _ in range(120)
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, window)


def test_duplicates_near_window_length_at_every_offset(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng, texts = random.Random(2), []
    for offset in range(19):
        for length in (34, 35, 36, 70):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, offset) + passage + random_words(rng, offset % 3),
                random_words(rng, rng.randrange(19)) + passage,
            ]
    shared_passage = random_words(rng, 60)
    repeated_passage = random_words(rng, 40)
    texts += [
        random_words(rng, rng.randrange(30)) + shared_passage + random_words(rng, 5)
        for _ in range(300)
    ]
    texts += [
        [*repeated_passage, *random_words(rng, 40_000), *repeated_passage],
        ["la"] * 35,
        ["ha"] * 36,
        ["tick", "tock"] * 5000,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, [" ".join(words) for words in texts], 35)


def brute_force_dedup_keep_first(texts, window):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        yield [word for i, word in enumerate(words) if i not in removed]


@pytest.mark.parametrize("window", [6, 35])
def test_keep_first_retains_first_occurrence(spark, window):
    rng = random.Random(window)
    shared_passage = random_words(rng, 60)
    texts = [
        random_words(rng, rng.randrange(40), 4)
        + shared_passage[: rng.choice([0, 40, 60])]
        for _ in range(150)
    ]
    texts = [*map(" ".join, [*texts, ["tick", "tock"] * 100]), *EDGE_CASE_TEXTS]
    expected = list(brute_force_dedup_keep_first(texts, window))
    indices = [*range(len(texts)), *range(10)]
    rng.shuffle(indices)
    docs = create_documents_df(
        spark, [texts[i] for i in indices], [i - 70 for i in indices]
    )
    rows = (
        remove_duplicate_substrings(docs, window, keep_first=True)
        .sort("doc_id")
        .collect()
    )
    assert [words_of(row.kept_text) for row in rows] == [
        expected[i] for i in sorted(indices)
    ]


def test_duplicate_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = (
        remove_duplicate_substrings(
            create_documents_df(spark, ["Title\n\na b c d e\nend", "a  b c d e"]), 3
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.repeats, row.kept_text) for row in rows] == [
        ([(1, 6)], "Title\n\nend"),
        ([(0, 5)], ""),
    ]


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    texts = ["a b c", "a b c", "d e f g", "h i j", "x h i j", None]
    ids = [1, 1, 1, None, None, 2]
    rows = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, texts, ids), "n_words"), 3
    ).collect()
    expected = [
        (1, 3, ""),
        (1, 3, ""),
        (1, 4, "d e f g"),
        (None, 3, ""),
        (None, 4, "x "),
        (2, 0, None),
    ]
    assert Counter((row.doc_id, row.n_words, row.kept_text) for row in rows) == Counter(
        expected
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
