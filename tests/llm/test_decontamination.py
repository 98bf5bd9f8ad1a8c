"""Test benchmark decontamination against a brute-force scan."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.arrays import RollingHash
from tillhouse.llm.decontamination import (
    BenchmarkWindowIndex,
    decontaminate,
    find_contamination,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hits.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hits),
        sorted(map(str, item_ids - {None})),
        [w for i, w in enumerate(words) if i not in hits],
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 400])
def test_matches_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(random_words(rng, rng.randrange(3, 9), 4)))
        for item_id in range(14)
    ]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, "WORD"),
        (100, "two, words"),
        (22, "ÀÉ ß"),
    ]
    texts = [
        ", ".join(random_words(rng, rng.randrange(30), 4)).upper() for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 30_000, 5))]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        4,
        shard_bytes,
    ).sort("doc_id")
    actual = [
        (row.n_words, row.n_hit, row.item_ids, tokenize_words(row.clean_text))
        for row in result_df.collect()
    ]
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_removes_documents_or_spans(spark):
    docs = create_documents_df(
        spark, ["Intro.\nWhat is six times nine? Outro.", "six times", None]
    )
    benchmark_df = create_benchmark_df(spark, [(1, "what is SIX times nine")])
    assert [
        row.text for row in decontaminate(docs, benchmark_df).sort("doc_id").collect()
    ] == ["six times", None]
    cleaned_df = decontaminate(docs, benchmark_df, remove="spans").sort("doc_id")
    assert [row.text for row in cleaned_df.collect()] == [
        "Intro.\nOutro.",
        "six times",
        None,
    ]
    with pytest.raises(ValueError, match="remove"):
        decontaminate(docs, benchmark_df, remove="lines")


def test_hits_are_verified_even_if_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        RollingHash, "of", lambda self, starts, ends: np.zeros(len(starts), np.uint64)
    )
    index = BenchmarkWindowIndex(
        [Row(item_id="1", text="a b c"), Row(item_id="2", text="x y")], 2
    )
    no_hits = pa.nulls(2, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))
    report = index.report(pa.array(["c b a", "q x y"]), no_hits).to_pylist()
    assert [(row["n_hit"], row["item_ids"]) for row in report] == [(0, []), (2, ["2"])]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a b", "a b", "a b c"], [1, 1, None]), "n_hit"
    )
    rows = find_contamination(
        docs, with_conflicting_columns(create_benchmark_df(spark, [(7, "a b")]))
    ).collect()
    assert [(row.doc_id, row.n_hit, row.item_ids) for row in rows] == [
        (1, 2, ["7"]),
        (1, 2, ["7"]),
        (None, 2, ["7"]),
    ]
    assert_conflicting_columns_preserved(rows)
    assert (
        decontaminate(docs, create_benchmark_df(spark, [(7, "c")])).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    [row] = find_contamination(
        create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.hits, row.item_ids, row.clean_text) == (
        2,
        0,
        [],
        [],
        "a b",
    )
