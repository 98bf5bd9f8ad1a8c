"""Test the generic operators against brute-force results, with settings that force their hot-key code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import create_dataframe, to_sorted_tuples
from tests.comparison import assert_same_rows
from tillhouse.operators.companions import top_cooccurring_items
from tillhouse.operators.graph import connected_components, transitive_closure
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import upsert_newer_wins
from tillhouse.operators.ranking import rank_descending
from tillhouse.operators.timelines import (
    Timelines,
    as_of_join,
    count_before,
    last_before,
    max_before,
    next_after,
)


@pytest.fixture
def chance():
    return random.Random(0)


@pytest.mark.parametrize("chunk_rows", [1, 7, 100_000])
def test_timelines_match_sequential_scan_per_key(spark, chance, chunk_rows):
    keys = ["hot"] * 30 + [None] * 10 + [str(n) for n in range(40)]
    rows = [
        (
            chance.choice(keys),
            n // 50,
            n,
            chance.choice([None, None, chance.randrange(999)]),
        )
        for n in range(400)
    ]
    expected = []
    for key, load, n, value in rows:
        preceding = [row[3] for row in rows[:n] if row[0] == key]
        non_null = [x for x in preceding if x is not None]
        following = next((row[2] for row in rows[n + 1 :] if row[0] == key), None)
        expected.append(
            (
                key,
                load,
                n,
                value,
                len(preceding),
                max(non_null, default=None),
                ([None] + non_null)[-1],
                following,
            )
        )

    df = create_dataframe(
        spark, "key string, load int, n int, value int", chance.sample(rows, len(rows))
    )
    annotated_df = Timelines(df, "key", ["load", "n"], chunk_rows).annotate(
        df,
        count=count_before(),
        greatest=max_before(col("value")),
        last=last_before(col("value")),
        following=next_after(col("n")),
    )
    assert_same_rows(annotated_df.collect(), expected)


def test_timelines_distribute_single_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(20_000).selectExpr("string(id < 0) AS key", "id")
    annotated_df = Timelines(df, "key", ["id"], chunk_rows=100).annotate(
        df, earlier=count_before()
    )
    partition_counts_df = (
        annotated_df.filter("earlier = id")
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 5_000


@pytest.mark.parametrize("chunk_rows", [5, 100_000])
def test_as_of_join_matches_latest_version_at_or_before_event_time(
    spark, chance, chunk_rows
):
    versions = [
        (key, start, chance.choice([None, start]))
        for key in ("hot", "b", None)
        for start in range(5, 40, 5)
    ]
    events = [
        (
            n,
            chance.choice(["hot", "hot", "b", "c", None]),
            chance.choice([None, *range(45)]),
        )
        for n in range(300)
    ]

    def get_version_as_of(key, time):
        candidates = [
            v[1:]
            for v in versions
            if key is not None and time is not None and v[0] == key and v[1] <= time
        ]
        return candidates[-1] if candidates else (None, None)

    joined_df = as_of_join(
        create_dataframe(spark, "id int, key string, time int", events),
        create_dataframe(spark, "key string, start int, price int", versions),
        "key",
        event_time="time",
        event_id="id",
        valid_from="start",
        chunk_rows=chunk_rows,
    )
    assert_same_rows(
        joined_df.collect(),
        [(*event, *get_version_as_of(*event[1:])) for event in events],
    )


def test_rank_counts_strictly_greater_values(spark, chance):
    values = (
        [0] * 50
        + [None, 2**62, 2**62 + 1]
        + [chance.randint(-300, 300) for _ in range(300)]
    )
    expected = [
        (v, None if v is None else 1 + sum(w is not None and w > v for w in values))
        for v in values
    ]
    assert_same_rows(
        rank_descending(
            create_dataframe(spark, "v long", zip(values)), "v", "rank"
        ).collect(),
        expected,
    )


def test_salted_lookup_distributes_hot_and_null_keys_and_preserves_all_rows(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    fact_df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 1 WHEN id >= 6000 THEN id END AS key"
    )
    dimension_df = spark.range(7000).selectExpr("id AS key", "-id AS label")
    joined_df = lookup(
        fact_df, dimension_df, "key", spread=["id"], hot_key_rows=500
    ).withColumn("task", spark_partition_id())
    rows = joined_df.collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(
        row.label == (-row.key if row.key and row.key < 7000 else None) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 2000


@pytest.mark.parametrize("broadcast_bytes", [-1, 500, 10**7])
def test_upsert_applies_only_newer_versions(spark, configure, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    schema = "key int, value string, load int, row int"
    unchanged_rows = [(key, "old", 1, 1) for key in range(10, 200)]
    target_rows = [
        (None, "old", 1, 1),
        (1, "old", 2, 1),
        (2, "old", 2, 1),
        (3, "old", 2, 1),
        (4, "old", None, 1),
        *unchanged_rows,
    ]
    changes = [
        (None, "new", 2, 1),
        (1, None, 2, 2),
        (2, "new", 1, 9),
        (3, "new", 2, 1),
        (4, "new", 1, 1),
    ]
    changes += [(5, "second", 1, 2), (5, "first", 1, 1)]
    merged_df = upsert_newer_wins(
        create_dataframe(spark, schema, target_rows),
        create_dataframe(spark, schema, changes),
        ["key"],
        ["load", "row"],
    )
    assert to_sorted_tuples(merged_df, "key", "value", "action", "replaced.value") == [
        (None, "new", "updated", "old"),
        (1, None, "updated", "old"),
        (2, "old", "ignored", None),
        (3, "old", "ignored", None),
        (4, "new", "updated", "old"),
        (5, "second", "inserted", None),
        *((key, "old", "untouched", None) for key, *_ in unchanged_rows),
    ]


def test_transitive_closure_finds_minimum_depths_in_long_cycle(spark):
    edges = [(n, (n + 1) % 9) for n in range(9)] + [
        (0, 1),
        (3, 3),
        (20, 21),
        (21, 22),
        (20, 22),
    ]
    expected = [(a, b, (b - a) % 9) for a in range(9) for b in range(9)]
    expected += [
        (20, 20, 0),
        (20, 21, 1),
        (20, 22, 1),
        (21, 21, 0),
        (21, 22, 1),
        (22, 22, 0),
    ]
    assert (
        to_sorted_tuples(
            transitive_closure(create_dataframe(spark, "source int, target int", edges))
        )
        == expected
    )


def test_connected_components_of_shuffled_chain_star_and_clique(spark, chance):
    chain = chance.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 199)),
        *permutations(range(-5, 0), 2),
        (300, 300),
    ]
    expected = (
        [(n, -5) for n in range(-4, 0)]
        + [(n, 0) for n in range(1, 60)]
        + [(n, 100) for n in range(101, 200)]
    )
    assert (
        to_sorted_tuples(
            connected_components(
                create_dataframe(spark, "left long, right long", edges)
            )
        )
        == expected
    )


def random_baskets(rng):
    """Generate many small baskets, a few medium ones, and two that contain all or most items."""
    sizes = [rng.randint(1, 4) for _ in range(60)] + [8, 9, 10, 12]
    return [sorted(rng.sample(range(25), size)) for size in sizes] + [
        list(range(50)),
        list(range(3, 45)),
    ]


def create_basket_items_df(spark, baskets):
    return create_dataframe(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )


@pytest.mark.parametrize("narrow_basket", [1, 5, 100])
def test_top_cooccurring_items_are_independent_of_basket_size_threshold(
    spark, chance, narrow_basket
):
    baskets = random_baskets(chance)
    cooccurrences = defaultdict(list)
    for (item, other), pair_count in Counter(
        pair for items in baskets for pair in permutations(items, 2)
    ).items():
        if pair_count > 1:
            cooccurrences[item].append((-pair_count, other))
    expected = [
        (item, other, -negated_count, rank)
        for item, candidates in cooccurrences.items()
        for rank, (negated_count, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert to_sorted_tuples(
        top_cooccurring_items(create_basket_items_df(spark, baskets), 3, narrow_basket)
    ) == sorted(expected)


def test_finds_frequent_itemsets_of_every_size(spark, chance):
    baskets = [
        sorted(chance.sample(range(9), chance.randint(1, 6))) for _ in range(40)
    ] + [list(range(12))]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(1, 13)
        for subset in combinations(items, size)
    )
    expected = sorted(
        (list(subset), count) for subset, count in support_counts.items() if count >= 4
    )
    assert max(len(items) for items, _ in expected) >= 4
    assert (
        to_sorted_tuples(frequent_itemsets(create_basket_items_df(spark, baskets), 4))
        == expected
    )
