"""Tests comparing the compiled tokenizer with the `tokenizers` library, and the chunked scan with a sequential run."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.bpe_rules import BpeRules
from tillhouse.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_tokens
from tillhouse.llm.transducer import Transducer

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
TEXT_FRAGMENTS = [
    *"aeinst'''rvlmd \n!.0²İßΣς̸́ \x1c\x85中😀<|>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "the",
]


def reference_token_counts(texts):
    encodings = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


@pytest.fixture(scope="module")
def rules():
    return BpeRules(TOKENIZER_PATH)


def test_contractions_special_tokens_and_random_unicode(rules):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(4000)
    ]
    code_point_ranges = [range(0x3000), range(0xE000, 0x20000)]
    texts += [
        "".join(chr(rng.choice(rng.choice(code_point_ranges))) for _ in range(30))
        for _ in range(500)
    ]
    assert TokenCounter(rules).count(
        pa.array(texts)
    ).to_pylist() == reference_token_counts(texts)


def test_words_that_span_many_chunks(rules):
    random_word = "".join(random.Random(9).choices("abcdefghijklmnop", k=9000))
    texts = ["b" + "a" * 20_000, "ha" * 7001, "!" * 5003, random_word]
    assert TokenCounter(rules).count(
        pa.array(texts)
    ).to_pylist() == reference_token_counts(texts)


def test_scan_matches_sequential_run_for_non_synchronizing_transducer():
    def step(state, symbol):
        return (3 * state + symbol) % 7, state - 2

    chunks = np.random.default_rng(0).integers(0, 50, (25_000, 5), np.int32)
    state, expected = 0, []
    for symbol in chunks.ravel().tolist():
        state, count = step(state, symbol)
        expected.append(count)
    counts = Transducer(0, step, max_transitions=10).counts(chunks)
    assert counts.tolist() == np.reshape(expected, chunks.shape).sum(axis=1).tolist()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        BpeRules(str(Path(TOKENIZER_PATH).with_name("byte_bpe_50k.json")))


def test_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "It's a long text. " * 100_000]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "n_tokens"
    )
    rows = count_tokens(docs).drop("text").collect()
    assert [row.n_tokens for row in rows] == reference_token_counts(texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []
