"""Tests for the block-max index (vs. dense dot products) and for toxicity scores on held-out texts."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.copies import select_dedup_representatives
from tillhouse.llm.toxicity import score_toxicity

# Nonsense words used as placeholders for abusive terms.
INSULTS = ["Grobnak", "zurfle", "plimwit", "drossel", "snarkö", "vexling"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(2)


def generate_corpus(size):
    rng, texts = random.Random(6), []
    for i in range(size):
        words = random_words(rng, rng.randint(20, 400), 2000) + rng.choices(
            INSULTS, k=rng.randint(2, 5) * (i % 5 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_block_max_search_is_exact_with_ties(k):
    rng = np.random.default_rng(3)
    matrix = (
        rng.integers(1, 5, (2000, 30))
        * (rng.random((2000, 30)) < np.linspace(0.002, 0.4, 30))
        / 4
    )
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 30)
    for query in [*matrix[:60], np.zeros(30)]:
        scores = matrix @ query
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable")[:k].tolist() if scores[i] > 0
        ]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (
            actual_ids.tolist() == expected_ids
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )


@pytest.mark.parametrize("bounds", [{}, {"max_examples": 280, "max_postings": 150}])
def test_scores_held_out_texts_and_edge_case_rows(spark, bounds):
    texts = generate_corpus(500)
    ids = [*range(500), *range(1000, 1000 + len(EDGE_CASE_TEXTS)), None, 495]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*texts, *EDGE_CASE_TEXTS, texts[0] * 300, texts[495]], ids
        ),
        "toxic",
    )
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 0),
        (None, 1),
        (301, None),
        (9999, 1),
    ]
    rows = score_toxicity(
        docs, with_conflicting_columns(labels(spark, label_rows), "text"), **bounds
    ).collect()

    assert sorted(map(str, ids)) == sorted(str(row.doc_id) for row in rows)
    flagged = [row for row in rows if row.score >= 0.7]
    assert {row.doc_id for row in flagged} == {*range(0, 500, 5), None}
    assert all(0 < row.score < 0.1 for row in rows if row not in flagged)
    assert all(set(row.terms) & {word.lower() for word in INSULTS} for row in flagged)
    assert all(neighbour.doc_id < 300 for row in rows for neighbour in row.evidence)
    assert all(row.evidence[0].doc_id % 5 == 0 for row in flagged)


def test_benign_words_from_heavily_duplicated_toxic_text_score_low(spark):
    texts = generate_corpus(300)
    benign_words = random_words(random.Random(1), 200, 10**6)
    texts += [" ".join([*benign_words, *INSULTS, str(i)]) for i in range(40)]
    labels_df = labels(
        spark,
        ((doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(340)),
    )
    scores_df = score_toxicity(
        create_documents_df(spark, [*texts, " ".join(benign_words)]), labels_df
    )
    assert scores_df.filter("doc_id = 340").first().score < 0.1


def test_detects_toxic_term_that_only_cooccurs_with_stronger_terms(spark):
    rng, rare_term = random.Random(7), INSULTS[3]
    toxic_texts = [
        " ".join([*random_words(rng, 40), *INSULTS[: 3 + (i < 12)]]) for i in range(30)
    ]
    clean_texts = [" ".join(random_words(rng, 40)) for _ in range(120)]
    labels_df = labels(spark, ((doc_id, int(doc_id < 30)) for doc_id in range(150)))
    scores_df = score_toxicity(
        create_documents_df(
            spark,
            [
                *toxic_texts,
                *clean_texts,
                " ".join([*random_words(rng, 20), *[rare_term] * 3]),
            ],
        ),
        labels_df,
    )
    held_out = scores_df.filter("doc_id = 150").first()
    assert held_out.terms == [rare_term] and held_out.score >= 0.7


def test_deduplicates_per_label_and_keeps_texts_sharing_only_a_prefix(spark):
    rng = random.Random(8)
    words = random_words(rng, 30)
    shared_prefix = random_words(rng, 12)
    near_duplicates = [
        (" ".join([*words[: n % 30], f"x{n}", *words[n % 30 + 1 :]]), 1)
        for n in range(300)
    ]
    distinct_examples = [
        (" ".join(words), 0),
        (None, 1),
        *((" ".join(shared_prefix + random_words(rng, 30)), 1) for _ in range(50)),
    ]
    rows = [
        (i, i, *example)
        for i, example in enumerate(
            [*distinct_examples, *near_duplicates, *[(" ".join(words), 1)] * 50]
        )
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, row long, text string, toxic int"
    ).coalesce(2)
    representative_ids = sorted(
        row.doc_id
        for row in select_dedup_representatives(examples_df, "toxic").collect()
    )
    assert representative_ids[:-1] == list(range(len(distinct_examples)))


@pytest.mark.parametrize(
    ("changed", "bounds"), [(0, {}), (1, {}), (1, {"max_examples": 301})]
)
def test_detects_rare_toxic_terms_when_labels_are_skewed_by_duplicates(
    spark, changed, bounds
):
    # Ten more placeholder insults, with five labelled examples each.
    rng = random.Random(9)
    rare_terms = [f"blorp{i}" for i in range(10)]
    rare_toxic_texts = [
        " ".join([*random_words(rng, 40), *[word] * 3]) for word in rare_terms * 6
    ]
    common_toxic_texts = [
        " ".join([*random_words(rng, 40), *INSULTS]) for _ in range(12)
    ]
    clean_texts = [" ".join(random_words(rng, 40)) for _ in range(238)]
    words = [*random_words(rng, 40), *INSULTS]
    duplicates = [
        " ".join(
            [*words[: n % 40], *random_words(rng, changed), *words[n % 40 + changed :]]
        )
        for n in range(150)
    ]
    docs = create_documents_df(
        spark, [*clean_texts, *common_toxic_texts, *duplicates, *rare_toxic_texts]
    )
    labels_df = labels(
        spark, ((doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(450))
    )
    held_out = (
        score_toxicity(docs, labels_df, **bounds)
        .filter("doc_id >= 450")
        .sort("doc_id")
        .collect()
    )
    assert [row.terms for row in held_out] == [[word] for word in rare_terms]
    assert all(row.score >= 0.7 and row.evidence[0].examples == 5 for row in held_out)


def test_empty_tables(spark):
    assert (
        score_toxicity(
            create_documents_df(spark, []), labels(spark, [(1, 1)])
        ).collect()
        == []
    )
    assert score_toxicity(
        create_documents_df(spark, ["zurfle"]), labels(spark, [])
    ).collect() == [(0, 0.5, [], [])]
