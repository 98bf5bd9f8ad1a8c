"""Tests for PII patterns (vs. reference regexes), belief propagation (vs. exact enumeration) and the trained tagger.

All names, numbers, addresses and secrets here are synthetic.
"""

import random
import re
from itertools import batched, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.crf import PRIOR_BIAS, Crf, Graph
from tillhouse.llm.pii import (
    bootstrap_tagger,
    find_pii,
    fit_tagger,
    mask_pii,
    tag_texts,
)
from tillhouse.llm.pii_examples import generate_synthetic_example
from tillhouse.llm.pii_patterns import PATTERN_KINDS, pattern_spans

FILLER = "and the rest of the day went by without any news. " * 40


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(create_documents_df(spark, [None, FILLER]))


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


def plain_spans(text):
    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda value: max(
            map(int, value.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda value: is_luhn_valid(
            re.findall("[0-9]", value)
        ),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda value: 9
        <= len(re.findall("[0-9]", value))
        <= 15,
    }
    rules = enumerate(validators.items())
    matches = [
        (m.start(), i, m.end())
        for i, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return [
        (PATTERN_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(matches)
    ]


def extract_pii(text, tagger):
    return [
        (kind, text[start:end]) for kind, start, end in tag_texts([text], tagger)[0]
    ]


def test_patterns_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"0012559..  --+@()a_é😀٣",
        "4111 1111",
        "1.2.3",
        "b@c.d",
        "+1 (5",
        "0000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    expected = list(map(plain_spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert {kind for spans in expected for kind, *_ in spans} == set(PATTERN_KINDS)


def test_patterns_handle_long_character_runs():
    assert (
        pattern_spans(
            "a" * 10**6 + " @ " + "7" * 10**6 + " x " + "9" * 10**5 + ".1.1.1"
        )
        == []
    )


def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    features = np.arange(5, dtype=np.uint64)
    weights = rng.normal(size=(5, 3))
    potentials = rng.normal(size=(2, 3, 3)) / 2
    crf = Crf(features, weights - [PRIOR_BIAS, 0, 0], potentials)
    chain_edges = np.array([[0, 1, 2], [1, 2, 3]])
    for skip_edges, tolerance in (([[1], [4]], 0.005), ([[1, 0], [4, 3]], 0.02)):
        edges, exact = [chain_edges, np.array(skip_edges)], np.zeros((5, 3))
        for labels in map(np.array, product(range(3), repeat=5)):
            pairwise_score = sum(
                potentials[edge_type][*labels[endpoints]].sum()
                for edge_type, endpoints in enumerate(edges)
            )
            exact[range(5), labels] += np.exp(
                weights[range(5), labels].sum() + pairwise_score
            )
        marginals = crf.marginals(Graph(features[None], edges))
        assert np.abs(marginals - exact / exact[0].sum()).max() < tolerance


def test_tagger_detects_pii_missed_by_patterns(tagger):
    text = '😀 write to Dr. Ada Okafor at 12 Mill Street or ada@example.org, call 555-010-2233, token = "{}" in 2024.'
    assert extract_pii(text.format("9f" * 20), tagger) == [
        ("name", "Ada Okafor"),
        ("address", "12 Mill Street"),
        ("email", "ada@example.org"),
        ("number", "555-010-2233"),
        ("secret", "9f" * 20),
    ]


def test_skip_edges_propagate_labels_only_within_a_document(tagger):
    suffix = f" {FILLER} and then Okafor left {FILLER} so we asked Okafor again {FILLER} until Lisbon called"
    assert (
        extract_pii("we met Mrs. Okafor" + suffix, tagger) == [("name", "Okafor")] * 3
    )
    assert extract_pii("we met Mrs. Brandt" + suffix, tagger) == [("name", "Brandt")]
    assert [
        len(spans)
        for spans in tag_texts(
            ["we met Mrs. Okafor", suffix, "we met Mrs.", "Okafor"], tagger
        )
    ] == [1, 0, 0, 0]


def test_detects_lowercase_mentions_of_tagged_name(tagger):
    suffix = f" {FILLER} and then okafor left"
    assert extract_pii("we met Dr. Okafor" + suffix, tagger) == [
        ("name", "Okafor"),
        ("name", "okafor"),
    ]
    assert [
        len(spans) for spans in tag_texts(["we met Dr. Okafor", suffix], tagger)
    ] == [1, 0]
    assert extract_pii("we met Dr. Day " + FILLER, tagger) == [("name", "Day")]


@pytest.mark.parametrize("name", ["王伟", "محمد", "राम", "김민준"])
def test_detects_names_in_caseless_scripts(tagger, name):
    assert extract_pii(f"we met Dr. {name} and left", tagger) == [("name", name)]
    assert extract_pii("今天 天气 很好 。 الطقس جميل اليوم", tagger) == []


def test_repeated_name_does_not_overlap_pattern_span(tagger):
    entities = extract_pii("we met Dr. Ip and Mrs. Ip on 10.0.0.1 today", tagger)
    assert entities == [("name", "Ip"), ("name", "Ip"), ("ip", "10.0.0.1")]


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, gold_spans = zip(
        *(generate_synthetic_example("", seed) for seed in range(5000, 5300)),
        strict=True,
    )
    predicted = {
        (i, span) for i, spans in enumerate(tag_texts(texts, tagger)) for span in spans
    }
    predicted = {(i, span) for i, span in predicted if span.kind not in PATTERN_KINDS}
    expected = {(i, span) for i, spans in enumerate(gold_spans) for span in spans}
    assert (
        len(predicted & expected) / len(predicted) > 0.85
        and len(predicted & expected) / len(expected) > 0.8
    )


def test_training_on_annotated_rows(spark):
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefgh", k=6)).title() for _ in range(80)]
    rows = [
        (f"our agent {name} saw {place}", [("name", 10, 16)])
        for name, place in batched(names, 2)
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    assert extract_pii(
        "our agent Quirin saw Zagreb", fit_tagger(annotated_df, max_examples=30)
    ) == [("name", "Quirin")]


def test_edge_case_rows_and_conflicting_columns(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "mail a@b.cd",
        "mail a@b.cd",
        FILLER * 600 + "+4111 1111 1117 at 10.0.0.1",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "spans"
    )
    rows = find_pii(docs, tagger).collect()
    assert [[span.kind for span in row.spans] for row in rows[-3:]] == [
        ["email"],
        ["email"],
        ["phone", "card", "ip"],
    ]
    expected = [
        *EDGE_CASE_TEXTS,
        "mail <EMAIL>",
        "mail <EMAIL>",
        FILLER * 600 + "<PHONE> at <IP>",
    ]
    assert (
        [row.masked_text for row in rows]
        == [row.text for row in mask_pii(docs, tagger).collect()]
        == expected
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_table_and_texts_without_candidates(spark, tagger):
    assert find_pii(create_documents_df(spark, []), tagger).collect() == []
    assert tag_texts(["", "no capitals here"], tagger) == [[], []]
