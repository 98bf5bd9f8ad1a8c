"""Tests comparing SimHash fingerprints, BK-tree search and near-duplicate groups with brute-force references."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.bk_tree import BkTree, build_edges
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    assign_component_ids,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def clustered_fingerprints(rng, n_clusters, cluster_size, n_variable_bits):
    fingerprints = []
    for _ in range(n_clusters):
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        fingerprints += [
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(6)))
            for _ in range(cluster_size)
        ]
    rng.shuffle(fingerprints)
    return fingerprints


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def brute_force_components(fingerprints, radius):
    components = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if components[node := stack.pop()] is None:
                components[node] = root
                stack += [
                    i
                    for i, value in enumerate(fingerprints)
                    if (value ^ fingerprints[node]).bit_count() <= radius
                ]
    return components


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\tC  d",
        "a a a a b",
        *(" ".join(random_words(rng, length)) for length in (3, 4, 50, 20_000)),
    ]
    rows = (
        create_documents_df(spark, texts)
        .select("doc_id", fingerprint("text"))
        .sort("doc_id")
        .collect()
    )
    assert [row[1] % 2**64 for row in rows] == [
        plain_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_finds_all_matches_within_radius(radius):
    fingerprints = [
        *clustered_fingerprints(random.Random(radius), 10, 40, 12),
        0,
        2**64 - 1,
    ]
    indexed = fingerprints[100:]
    queries = [*fingerprints[:200], 1]
    matches = BkTree(
        to_signed_int64(indexed), build_edges(to_signed_int64(indexed))
    ).within(to_signed_int64(queries), radius)
    expected = [
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    ]
    assert (
        sorted(zip(*(indices.tolist() for indices in matches), strict=True)) == expected
    )


@pytest.mark.parametrize(("tree_size", "broadcast_limit"), [(4096, "10m"), (24, "-1")])
def test_components_match_brute_force_regardless_of_bucket_splits(
    spark, configure, tree_size, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chain = [2 ** (2 * step) - 1 for step in range(33)]
    fingerprints = [*clustered_fingerprints(random.Random(5), 3, 200, 16), *chain]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(to_signed_int64(fingerprints).tolist())),
        "doc_id long, fingerprint long",
    )
    rows = assign_component_ids(fingerprints_df, 2, tree_size).sort("doc_id").collect()
    assert [row.component_id for row in rows] == brute_force_components(fingerprints, 2)


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(7)
    text_a, text_b = (" ".join(random_words(rng, 4000)) for _ in range(2))
    texts = [text_a, text_a.upper(), text_a + " more", text_b, text_b, None, "", text_a]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [5, 3, 9, 4, 4, 7, 8, None])
    )
    groups = (
        near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .sort("doc_id")
        .collect()
    )
    assert groups == [
        (None, None),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 3),
    ]
    deduped_df = drop_near_duplicates(docs)
    rows = deduped_df.sort("doc_id").collect()
    assert deduped_df.columns == docs.columns and [row.doc_id for row in rows] == [
        None,
        3,
        4,
        7,
    ]
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_shared_doc_id_merges_groups(spark):
    text_a = "one text of several words"
    text_b = "quite another line to read here"
    text_c = "a third and last one"
    docs = create_documents_df(
        spark, [text_a, text_a, text_b, text_b, text_c], [1, 5, 5, 7, 9]
    )
    groups_df = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert sorted(groups_df.collect()) == [(1, 1), (5, 1), (5, 1), (7, 1), (9, 9)]
    assert sorted(drop_near_duplicates(docs).collect()) == [(1, text_a), (9, text_c)]
