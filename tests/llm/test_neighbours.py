"""Test multi-index hashing against a linear scan, and approximate nearest neighbours against exact search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.multi_index import CODE_BITS, SUBSTRING_BITS, BinaryCoder, MultiIndex
from tillhouse.llm.neighbours import (
    VectorIndex,
    nearest_neighbours,
    estimate_rerank_fraction,
)


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(2)


@pytest.mark.parametrize("wanted", [1, 7, 150, 10_000])
def test_probing_retrieves_all_codes_within_hamming_radius(wanted):
    vectors = np.random.default_rng(1).normal(size=(640, 8))
    codes = BinaryCoder(vectors).encode(np.vstack([vectors, -vectors[:20]]))
    stored = codes[20:]
    for code in codes[:40]:
        distances = np.bitwise_count(stored ^ code).sum(axis=1)
        radius = np.sort(distances)[:wanted][-1]
        assert (
            MultiIndex(stored).within(code, radius).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


def test_probing_finds_codes_with_differing_bits_spread_evenly_across_substrings():
    bits = (np.arange(CODE_BITS) < np.arange(CODE_BITS + 1)[:, None]).reshape(
        CODE_BITS + 1, SUBSTRING_BITS, -1
    )
    codes = np.einsum("rbs,b->rs", bits, 1 << np.arange(SUBSTRING_BITS)).astype(
        np.uint16
    )
    for stored in (codes, codes[:, ::-1].copy()):
        index = MultiIndex(stored)
        assert all(
            index.within(stored[0], radius).tolist() == list(range(radius + 1))
            for radius in range(len(stored))
        )


@pytest.mark.parametrize("shape", ["isotropic", "clustered with uneven norms"])
def test_meets_recall_target_with_exact_scores(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    if shape != "isotropic":
        vectors = (
            vectors + 4 * rng.normal(size=(6, 32))[rng.integers(0, 6, 3000)]
        ) * rng.uniform(0.2, 5, (3000, 1))
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    rows = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), sample_rows=1000, shard_rows=200
    ).collect()

    distances = {
        query: np.linalg.norm(vectors - vectors[query], axis=1)
        for query in range(0, 3000, 10)
    }
    assert sorted((row.query_id, row.rank) for row in rows) == [
        (q, rank) for q in distances for rank in range(1, 11)
    ]
    assert all(
        math.isclose(row.score, distances[row.query_id][row.vec_id], rel_tol=1e-12)
        for row in rows
    )
    nearest = {
        query: set(np.argsort(values)[1:11].tolist())
        for query, values in distances.items()
    }
    assert np.mean([row.vec_id in nearest[row.query_id] for row in rows]) >= 0.95


def test_search_results_are_independent_of_sharding_and_partitioning(spark):
    df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(1500, 24)).tolist())
    )
    queries_df = df.filter("vec_id % 10 = 0")
    index = VectorIndex(df, sample_rows=300)
    baseline = sorted(index.search(queries_df, recall=0.7).collect())
    assert len(baseline) == 1500
    assert (
        sorted(index.search(queries_df, recall=0.7, shard_rows=70).collect())
        == baseline
    )
    assert (
        sorted(
            nearest_neighbours(
                df.repartition(7), queries_df, recall=0.7, sample_rows=300
            ).collect()
        )
        == baseline
    )


def test_handles_identical_vectors_and_heavily_duplicated_ids(spark):
    duplicates_df = create_embeddings_df(
        spark, ((vec_id, [1.0, 2.0]) for vec_id in range(300))
    )
    rows = nearest_neighbours(duplicates_df, duplicates_df, k=2).collect()
    expected = [
        (query, [vec_id for vec_id in range(3) if vec_id != query][:2])
        for query in range(300)
    ]
    assert sorted(rows) == [
        (query, rank, vec_id, 0.0)
        for query, ids in expected
        for rank, vec_id in enumerate(ids, 1)
    ]

    skewed_df = create_embeddings_df(spark, ((i % 2, [1.0 + i]) for i in range(5000)))
    assert sorted(
        nearest_neighbours(skewed_df, skewed_df, sample_rows=4).collect()
    ) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]


def test_rerank_fraction_decreases_with_table_size(spark):
    vectors = (
        np.random.default_rng(3)
        .normal(size=(8000, 16))
        .astype(np.float32)
        .astype(np.float64)
    )
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    sample = vectors[:500]
    small_table_fraction, large_table_fraction = (
        estimate_rerank_fraction(
            input_df, np.arange(500), sample, BinaryCoder(sample), k=10, recall=0.98
        )
        for input_df in (df.filter("vec_id < 500"), df)
    )
    assert 0 < large_table_fraction < small_table_fraction / 3


def test_breaks_ties_by_lowest_id_among_many_duplicates(spark):
    df = create_embeddings_df(
        spark, ((i, [1.0, 2.0] if i % 3 else [float(i), 9.0]) for i in range(900))
    )
    rows = nearest_neighbours(df, df.filter("vec_id = 2"), k=3).sort("rank").collect()
    assert rows == [(2, 1, 1, 0.0), (2, 2, 4, 0.0), (2, 3, 5, 0.0)]


def test_handles_invalid_rows_duplicates_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1.0]),
        (0, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = with_conflicting_columns(
        create_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
        ),
        "shard",
        "rank",
    )
    rows = (
        nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)")).sort("rank").collect()
    )
    assert rows == [(0, 1, 2, 1.0), (0, 2, 1, 5.0)]


def test_empty_tables_and_a_single_vector(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(0, [1.0])])
    assert [
        nearest_neighbours(*dfs).count()
        for dfs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
