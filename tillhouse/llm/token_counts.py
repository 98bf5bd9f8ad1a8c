"""Exact token counts from a tokenizer compiled into a finite-state transducer, without materializing tokens.

The tokenizer's rules are broadcast; their size scales with its vocabulary. Each task splits its texts into
equal-length chunks, processes them in parallel, and composes their state maps with a prefix scan, so one long text
vectorizes as well as many short ones. No shuffle is required.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from tillhouse.llm.bpe_rules import START_STATE, BpeRules
from tillhouse.llm.tasks import broadcast_with_code, make_text_udf
from tillhouse.llm.transducer import Transducer

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TRANSITIONS = 1_000_000

# Prime, so that the chunks of a long periodic word start at every phase and their state maps converge in a few passes.
_CHUNK_LENGTH = 127


def default_tokenizer() -> str:
    """Return the path to `TOKENIZER_FILE` in the directory set by the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_transitions: int = MAX_TRANSITIONS,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, the number of tokens the `tokenizers` library produces for `text`.

    No tokens are added, there is no padding or truncation, and a special token in the text counts as one token. The
    tokenizer defaults to `TOKENIZER_FILE` in TOKENIZER_DIR; see `BpeRules` for the supported tokenizers.
    `max_transitions` limits the size of each worker's compiled transition table and does not affect the counts.

    Returns one row per input row, regardless of duplicates or other column values. A null or empty text has zero
    bytes and zero tokens. Existing columns with the added names are replaced. Empty input produces an empty result.
    """
    counter = broadcast_with_code(
        docs.sparkSession,
        TokenCounter(BpeRules(tokenizer_path or default_tokenizer()), max_transitions),
    )
    n_tokens = make_text_udf(lambda texts: counter.value.count(texts), "long")("text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class TokenCounter:
    """Count tokens with a transducer that each worker compiles lazily from the tokenizer's rules."""

    def __init__(self, rules: BpeRules, max_transitions: int = MAX_TRANSITIONS):
        self._rules = rules
        self._transducer = Transducer(START_STATE, rules.step, max_transitions)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text. Padding to whole chunks with spaces ends the last word and resets the transducer."""
        segments_by_text = [self._rules.segments(text) for text in texts.to_pylist()]
        padded = [
            text + " " * (_CHUNK_LENGTH - len(text) % _CHUNK_LENGTH)
            for text in map(" ".join, segments_by_text)
        ]
        chunks = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").reshape(
            -1, _CHUNK_LENGTH
        )
        rows = np.repeat(
            np.arange(len(texts)), [len(text) // _CHUNK_LENGTH for text in padded]
        )
        special_token_counts = np.array(
            [len(segments) - 1 for segments in segments_by_text], np.int64
        )
        return pa.array(
            np.bincount(rows, self._transducer.counts(chunks), len(texts)).astype(
                np.int64
            )
            + special_token_counts
        )
