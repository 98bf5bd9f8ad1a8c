"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Compute a 64-bit fingerprint per text in one pass, then deduplicate the fingerprints.
2. Fingerprints that differ in at most `radius` bits match on one of `radius + 1` bands, so assign each to that many
   buckets. Split any bucket too large for one tree in the same way on its remaining bits, until all buckets fit.
3. Hash the buckets into shards and build a BK-tree per shard. Broadcast the trees to the probing tasks if their
   total size is within the session's broadcast threshold; otherwise shuffle-join each tree with its probes.
4. Reduce each task's matches to a spanning forest, then merge the forests with connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.bk_tree import BkTree, build_edges
from tillhouse.llm.tasks import make_batch_udf, make_text_udf, unique_column_name
from tillhouse.llm.words import CASE_FOLDED, Words
from tillhouse.operators.frames import union_all
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import is_broadcastable, lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TREE_SIZE = 4096

_SEED = 42
_PROBE_BATCH_SIZE = 256
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a signed long: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle` words is a single
    shingle. A null text, or one without words, has fingerprint 0.
    """
    return make_text_udf(partial(_fingerprints, shingle=shingle), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Documents are connected if their fingerprints differ in at most `radius` bits, and `component_id` is the smallest
    id in the connected component. Texts are not truncated; null and empty texts share fingerprint 0 and are matched
    like any other. Rows with the same id belong to one component and are all returned. A row with a null id adds no
    edges and has a null `component_id`. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = docs.select(
        col("doc_id").cast("long"), fingerprint("text", shingle).alias("fingerprint")
    )
    return assign_component_ids(materialize(fingerprints), radius, tree_size)


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each of its `near_duplicate_groups`.

    Ties on id are broken by ascending text. Rows with a null id are all kept, and the schema is unchanged.
    """
    id_counts = (
        near_duplicate_groups(docs, shingle, radius, tree_size)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    affected_ids = id_counts.filter("doc_id > component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id AS stays"
    )
    affected_ids = materialize(affected_ids)
    unaffected_docs = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    )
    tied_ids = affected_ids.filter("stays")
    if tied_ids.isEmpty():
        return unaffected_docs
    tied_docs = docs.join(tied_ids, docs["doc_id"] == tied_ids["doc_id"], "left_semi")
    rank_column = unique_column_name(docs, "copy")
    return unaffected_docs.union(
        top_per_group(tied_docs, ["doc_id"], ["text"], 1, rank_column).drop(rank_column)
    )


def assign_component_ids(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Add `component_id` to materialized (`doc_id`, `fingerprint`) rows. The result does not depend on `tree_size`."""
    if radius < 0 or tree_size < 2**radius:
        raise ValueError(
            "the radius cannot be negative, and a tree must hold at least 2 ** radius fingerprints"
        )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _near_duplicate_edges(nodes, radius, tree_size).union(
            _shared_id_edges(fingerprints, nodes)
        )
    )
    labels = lookup(nodes, components, "node").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    labelled = lookup(fingerprints, labels, "fingerprint", spread=["doc_id"])
    return labelled.withColumn(
        "component_id", when(isnotnull("doc_id"), col("component_id"))
    )


def _fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = Words(texts, CASE_FOLDED)
    starts, ends, rows = words.shingles(shingle)
    hashes = np.fromiter(
        map(xxh64_intdigest, words.spaced.phrases(starts, ends), repeat(_SEED)),
        "<u8",
        len(rows),
    )
    bit_counts = [
        np.bincount(rows * 256 + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _near_duplicate_edges(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within `radius`."""
    bucketed = _buckets(nodes, radius, tree_size)
    shards = bucketed.groupBy(
        pmod("bucket", lit(bucketed.count() // tree_size + 1)).alias("shard")
    )
    shards = materialize(
        shards.agg(
            sort_array(collect_set(struct("node", "fingerprint"))).alias("members")
        )
    )

    build_edges_udf = make_batch_udf(
        lambda batch: [build_edges(shard.values.to_numpy()) for shard in batch],
        "array<long>",
    )
    trees = materialize(
        shards.withColumn("edges", build_edges_udf("members.fingerprint"))
    )
    probes = shards.withColumnRenamed("members", "probes")
    probes_with_trees = probes.join(
        broadcast(trees) if is_broadcastable(trees) else trees, "shard"
    )
    return probes_with_trees.mapInArrow(
        partial(_search_neighbours, radius=radius), "left long, right long"
    )


def _shared_id_edges(fingerprints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges from each id with multiple fingerprints to the nodes of those fingerprints."""
    flagged_ids = fingerprints.groupBy("doc_id").agg(
        (F.min("fingerprint") < F.max("fingerprint")).alias("several")
    )
    shared_id_rows = fingerprints.join(
        flagged_ids.filter("several"), "doc_id", "left_semi"
    ).distinct()
    return shared_id_rows.join(nodes, "fingerprint").selectExpr(
        "doc_id AS left", "node AS right"
    )


def _buckets(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Assign fingerprints to buckets of at most `tree_size`, so that any two within `radius` share a bucket.

    Fingerprints in a bucket match on the bits of its mask. Each pass adds a band of the unmasked bits, and a bucket
    with f unmasked bits holds at most 2 ** f fingerprints, so the defaults need at most five passes.
    """
    pending, masks, completed = (
        nodes.withColumns({"mask": lit(0).cast("long"), "bucket": lit(0)}),
        [0],
        [],
    )
    while True:
        extended_masks = coalesce(
            *(
                when(col("mask") == mask, _extend_masks(mask, radius + 1))
                for mask in masks
            )
        )
        bucketed = pending.withColumn("mask", explode(extended_masks))
        bucketed = bucketed.withColumn(
            "bucket", xxhash64("bucket", "mask", expr("fingerprint & mask"))
        )
        oversized = materialize(
            bucketed.groupBy("bucket", "mask").count().filter(col("count") > tree_size)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        if not masks:
            return union_all([*completed, bucketed])
        completed.append(bucketed.join(oversized, "bucket", "left_anti"))
        pending = materialize(bucketed.join(oversized, "bucket", "left_semi"))


def _extend_masks(mask: int, num_bands: int) -> Column:
    """Split the unmasked bits into `num_bands` bands and return an array of `mask` combined with each band."""
    unmasked_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & value
    ]
    return array(
        *(
            lit(mask + sum(unmasked_bits[band::num_bands])).cast("long")
            for band in range(num_bands)
        )
    )


def _search_neighbours(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, members, edges in zip(
            batch["probes"], batch["members"], batch["edges"], strict=True
        ):
            probe_ids, probe_fingerprints = (
                field.to_numpy() for field in probes.values.flatten()
            )
            member_ids, member_fingerprints = (
                field.to_numpy() for field in members.values.flatten()
            )
            tree = BkTree(member_fingerprints, edges.values.to_numpy())
            ids, id_indices = np.unique(
                np.append(probe_ids, member_ids), return_inverse=True
            )
            roots = np.arange(len(ids))
            for start in range(0, len(probe_ids), _PROBE_BATCH_SIZE):
                probe_indices, member_indices = tree.within(
                    probe_fingerprints[start : start + _PROBE_BATCH_SIZE], radius
                )
                roots = _merge_components(
                    roots,
                    id_indices[start + probe_indices],
                    id_indices[len(probe_ids) + member_indices],
                )
            non_roots = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.record_batch(
                {"left": ids[non_roots], "right": ids[roots[non_roots]]}
            )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find `roots` and return the smallest element of each element's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
