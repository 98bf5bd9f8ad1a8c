"""Test length bucket boundaries against exhaustive search, and the batches built from those buckets."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.packing import (
    optimal_boundaries,
    pack_documents,
    pack_lengths,
    build_token_batches,
)
from tillhouse.llm.token_counts import TOKENIZER_FILE, default_tokenizer


def padded_size(histogram, boundaries):
    return sum(
        count * min(limit for limit in boundaries if limit >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(40):
        histogram = {
            rng.randint(1, 60): rng.choice([1, 1, 7, 10**9])
            for _ in range(rng.randint(1, 14))
        }
        *shorter, longest = sorted(histogram)
        candidates = combinations(shorter, min(buckets - 1, len(shorter)))
        actual = optimal_boundaries(histogram, buckets)
        assert len(actual) <= buckets and actual == sorted(set(actual))
        assert padded_size(histogram, actual) == min(
            padded_size(histogram, [*limits, longest]) for limits in candidates
        )


def test_assigns_every_token_to_one_batch_within_budget(spark):
    rng = random.Random(4)
    lengths = [
        (doc_id, rng.choice([7, 50, rng.randint(1, 170)])) for doc_id in range(600)
    ]
    lengths += [(600, 5000), (None, 9), lengths[0]]
    lengths_df = spark.createDataFrame(lengths, "doc_id long, n_tokens long")
    rows = pack_lengths(
        lengths_df, max_length=50, buckets=4, token_budget=200
    ).collect()

    chunks = [
        (doc_id, start, min(50, total - start))
        for doc_id, total in lengths
        for start in range(0, total, 50)
    ]
    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in rows
    ) == Counter(chunks)
    boundaries = optimal_boundaries(Counter(length for *_, length in chunks), 4)
    assert all(
        row.padded_length == min(limit for limit in boundaries if limit >= row.n_tokens)
        for row in rows
    )

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, boundaries[row.bucket]].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 200 for (_, length), slots in batches.items())
    partial_batch_counts = Counter(
        length for (_, length), slots in batches.items() if len(slots) < 200 // length
    )
    assert max(partial_batch_counts.values()) == 1
    assert Counter(
        pack_lengths(lengths_df.repartition(3), 50, 4, 200).collect()
    ) == Counter(rows)


def test_handles_texts_without_tokens_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [None, " ", "one two three"]), "n_tokens", "batch_id"
    )
    rows = (
        pack_documents(docs, max_length=2, token_budget=4)
        .sort("doc_id", "token_start")
        .collect()
    )
    no_batch = (0, 0, None, None, None, None)
    assert rows == [
        (0, *no_batch),
        (1, *no_batch),
        (2, 0, 2, 1, 2, 1, 0),
        (2, 2, 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_batches_preserve_all_tokens(spark, name):
    rng = random.Random(5)
    path = str(Path(default_tokenizer()).with_name(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(50)),
    ]
    texts, ids = [*texts, texts[-1], "no id"], [
        *range(len(texts)),
        len(texts) - 1,
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "input_ids", "slot", "sequences"
    )
    batches = build_token_batches(
        docs, path, max_length=40, buckets=3, token_budget=200, pad_id=-1
    ).collect()

    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    doc_tokens = [
        (doc_id, encoding.ids) for doc_id, encoding in zip(ids, encodings, strict=True)
    ]
    expected = [
        (doc_id, i, *tokens[i : i + 40])
        for doc_id, tokens in doc_tokens
        for i in range(0, len(tokens), 40)
    ]
    sequences = [
        (batch, slot, seq)
        for batch in batches
        for slot, seq in enumerate(batch.sequences)
    ]
    assert Counter(
        (*seq[:2], *seq.input_ids[: seq.n_tokens]) for *_, seq in sequences
    ) == Counter(expected)
    for batch, slot, seq in sequences:
        assert seq.input_ids[seq.n_tokens :] == [-1] * (
            batch.padded_length - seq.n_tokens
        )
        assert (slot + 1) * batch.padded_length <= 200
    if name == TOKENIZER_FILE:
        plan = [
            (*seq[:3], batch.bucket, batch.padded_length, batch.batch_id, slot)
            for batch, slot, seq in sequences
        ]
        assert Counter(plan) == Counter(
            pack_documents(docs, path, 40, 3, 200).filter("n_tokens > 0").collect()
        )


def test_handles_empty_table_and_rejects_budget_below_max_length(spark):
    empty_df = spark.createDataFrame([], "doc_id long, n_tokens long")
    assert pack_lengths(empty_df).collect() == []
    assert [
        build_token_batches(create_documents_df(spark, texts)).count()
        for texts in ([], [None, " "])
    ] == [0, 0]
    with pytest.raises(ValueError, match="budget"):
        pack_lengths(empty_df, max_length=10, token_budget=9)
