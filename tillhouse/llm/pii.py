"""PII detection and masking with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect fixed-format PII. The CRF tags the remaining text for names, account and other personal numbers,
secrets and street addresses. Its skip edges propagate a label from a mention with a context cue, such as
"Dr. Okafor", to mentions without one elsewhere in the document. Lower-case mentions of a name inherit its label in
post-processing and do not influence it, since a few of them would otherwise outweigh the cue. The model is no larger
than its bounded training sample and is broadcast; documents are never shuffled.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, substring

from tillhouse.llm.crf import Crf
from tillhouse.llm.pii_examples import generate_synthetic_example
from tillhouse.llm.pii_patterns import Span, pattern_spans
from tillhouse.llm.skip_chain import LABELS, SkipChain
from tillhouse.llm.tasks import (
    bounded_sample,
    broadcast_with_code,
    make_text_udf,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

MAX_EXAMPLES = 1000
PASSAGE_LENGTH = 800
MIN_CONFIDENCE = 0.6

_FINDINGS_SCHEMA = "struct<spans: array<struct<kind: string, start: long, end: long>>, masked_text: string>"
_WORD_PATTERN = re.compile(r"[^\W_]{2,}")


class PiiTagger(NamedTuple):
    """A trained CRF (`field`) and the lower-case words seen outside PII spans during training (`ordinary`)."""

    field: Crf
    ordinary: frozenset[str]


def fit_tagger(annotated_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiTagger:
    """Train on at most `max_examples` rows of `text` and its `spans` (kind, start, end), with kinds from `LABELS`."""
    sample = bounded_sample(
        annotated_df.select("text", "spans").dropna().distinct(),
        max_examples,
        "text",
        "spans",
    )
    return train_on_examples(sample.collect())


def bootstrap_tagger(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    passage_length: int = PASSAGE_LENGTH,
) -> PiiTagger:
    """Train a tagger without annotations by injecting synthetic PII into a sample of the corpus.

    Samples `max_examples` passages of `passage_length` characters at pseudo-random offsets, which teach the tagger
    what non-PII text looks like in this corpus. If there are too few, random words are used to fill the gap.
    """
    num_offsets = greatest(F.length(text_or_empty()) - passage_length, lit(0)) + 1
    passage = substring(
        text_or_empty(), pmod(F.hash("doc_id"), num_offsets) + 1, passage_length
    )
    passages = docs.select("doc_id", passage.alias("passage"))
    sample = [
        row.passage
        for row in bounded_sample(passages, max_examples, "doc_id", "passage").collect()
    ]
    sample += [""] * (max_examples - len(sample))
    return train_on_examples(
        [
            generate_synthetic_example(passage, seed)
            for seed, passage in enumerate(sample)
        ]
    )


def train_on_examples(examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiTagger:
    """Train a tagger on (text, spans) pairs."""
    chain = SkipChain(
        [_replace_with_kind_hints(text, pattern_spans(text)) for text, _ in examples]
    )
    crf = Crf.fit(
        chain.graph, chain.labels([spans for _, spans in examples]), len(LABELS)
    )
    words_per_example = (
        _find_lower_case_words(text, [*spans, *pattern_spans(text)])
        for text, spans in examples
    )
    return PiiTagger(
        crf, frozenset(word[0] for words in words_per_example for word in words)
    )


def find_pii(
    docs: DataFrame, tagger: PiiTagger, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Detect PII in `text` and add its `spans` (kind, start, end in code points) and `masked_text`.

    Spans are sorted by start, then by kind in `PATTERN_KINDS` order. Pattern matches may overlap each other. The
    tagger adds tokens whose label probability is at least `min_confidence`; these never overlap a pattern match.

    Each row is processed independently and produces one output row, including null ids and duplicates. Null or empty
    texts have no spans and are unchanged. Long texts are not truncated. Existing columns are preserved unless an
    output column overwrites them. Empty input returns an empty DataFrame.
    """
    findings_df = with_struct_fields(
        docs, _build_findings_column(docs, tagger, min_confidence)
    )
    return findings_df.withColumn("masked_text", coalesce("masked_text", "text"))


def mask_pii(
    docs: DataFrame, tagger: PiiTagger, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder such as <EMAIL>, keeping the same rows and columns."""
    findings_col = unique_column_name(docs, "findings")
    findings_df = docs.withColumn(
        findings_col, _build_findings_column(docs, tagger, min_confidence)
    )
    return findings_df.withColumn(
        "text", coalesce(col(findings_col)["masked_text"], "text")
    ).drop(findings_col)


def tag_texts(
    texts: Sequence[str], tagger: PiiTagger, min_confidence: float = MIN_CONFIDENCE
) -> list[list[Span]]:
    """Return the PII spans for each text."""
    regex_spans = [pattern_spans(text) for text in texts]
    chain = SkipChain(list(map(_replace_with_kind_hints, texts, regex_spans)))
    marginals = tagger.field.marginals(chain.graph)
    labels = marginals.argmax(axis=1)
    crf_spans = chain.spans(
        np.where(marginals[np.arange(len(labels)), labels] >= min_confidence, labels, 0)
    )
    findings = zip(texts, regex_spans, crf_spans, strict=True)
    return [
        _with_repeated_names(text, matched + predicted, tagger.ordinary)
        for text, matched, predicted in findings
    ]


def _with_repeated_names(
    text: str, spans: list[Span], common_words: frozenset[str]
) -> list[Span]:
    """Add lower-case mentions of detected names and sort by start. Skips common words, e.g. "day" for "Dr. Day"."""
    name_stems = {
        _stem(word)
        for kind, start, end in spans
        if kind == "name"
        for word in _WORD_PATTERN.findall(text, start, end)
    }
    words = _find_lower_case_words(text, spans) if name_stems else []
    mentions = [
        Span("name", *word.span())
        for word in words
        if word[0] not in common_words and _stem(word[0]) in name_stems
    ]
    return sorted(spans + mentions, key=lambda span: span.start)


def _find_lower_case_words(text: str, spans: list[Span]) -> Iterator[re.Match]:
    masked_text = _replace_spans(
        text, sorted(spans, key=lambda span: span[1]), lambda _, length: " " * length
    )
    return (word for word in _WORD_PATTERN.finditer(masked_text) if word[0].islower())


def _stem(word: str) -> str:
    return word.lower().removesuffix("s")


def _build_findings_column(
    docs: DataFrame, tagger: PiiTagger, min_confidence: float
) -> Column:
    tagger_bc = broadcast_with_code(docs.sparkSession, tagger)

    def tag_and_mask(batch: pa.Array) -> list[tuple]:
        texts = batch.to_pylist()
        findings = zip(
            texts, tag_texts(texts, tagger_bc.value, min_confidence), strict=True
        )
        return [
            (spans, _mask_spans(text, spans) if spans else None)
            for text, spans in findings
        ]

    return make_text_udf(tag_and_mask, _FINDINGS_SCHEMA)("text")


def _mask_spans(text: str, spans: list[Span]) -> str:
    return _replace_spans(text, spans, lambda kind, _: f"<{kind.upper()}>")


def _replace_with_kind_hints(text: str, spans: list[Span]) -> str:
    """Replace each span with a prefix of its kind as a context token, preserving character offsets."""
    return _replace_spans(
        text, spans, lambda kind, length: f" {kind[:3]}"[: length - 1].ljust(length)
    )


def _replace_spans(
    text: str, spans: list[Span], make_replacement: Callable[[str, int], str]
) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            parts += [
                text[cursor:start],
                make_replacement(kind, end - max(start, cursor)),
            ]
            cursor = end
    return "".join([*parts, text[cursor:]])
