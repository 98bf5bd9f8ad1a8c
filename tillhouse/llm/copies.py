"""Exact and near-duplicate removal with MinHash (Broder, 1997), so that a model trains on each text only once.

Two texts are near duplicates if the Jaccard similarity of their three-word shingles is about 0.5 or more. This has
much higher recall than a SimHash threshold of a few bits, which misses a short text with a single changed word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
    zip_with,
)

from tillhouse.llm.arrays import RollingHash, group_into_lists, mix64
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.words import ALPHANUMERIC, Words, fold_unicode
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, materialize_step

_SHINGLE_WORDS = 3
_MIN_SIMILARITY = 0.5
_BANDS, _BAND_WIDTH = 32, 3
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, _BANDS * _BAND_WIDTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def select_dedup_representatives(df: DataFrame, label_col: str) -> DataFrame:
    """Return the `doc_id` and `row` of one representative per duplicate group.

    `df` must be materialized and have the columns `doc_id`, `text` and a unique `row`. Duplicates with different
    values of `label_col` belong to different groups. The output column `digest` is a hash of the label and the text.
    """

    def build() -> DataFrame:
        signature = make_text_udf(_compute_minhash_signatures, "array<int>")(
            "text"
        ).alias("sketch")
        signatures_df = df.select(
            xxhash64(label_col, "text").alias("node"),
            label_col,
            "doc_id",
            "row",
            signature,
        )
        first_record = F.min(struct("doc_id", "row", "sketch")).alias("first")
        distinct_df = materialize(
            signatures_df.groupBy("node", label_col)
            .agg(first_record)
            .select("node", label_col, "first.*")
        )
        representatives_df = distinct_df.join(
            connected_components(_find_near_duplicate_edges(distinct_df, label_col)),
            "node",
            "left_anti",
        )
        return representatives_df.selectExpr("doc_id", "row", "node AS digest")

    return materialize_step(df.sparkSession, build)


def _compute_minhash_signatures(texts: pa.Array) -> pa.ListArray:
    """Return each text's minimum shingle hash per multiplier. Texts without words all get the same signature."""
    words = Words(fold_unicode(texts), ALPHANUMERIC)
    starts, ends, row_indices = words.shingles(_SHINGLE_WORDS)
    hashes = RollingHash(words.hashes()).of(starts, ends).astype(np.uint32)
    nonempty_rows, row_offsets = np.unique(row_indices, return_index=True)
    signatures = np.zeros((len(texts), len(_MINHASH_MULTIPLIERS)), np.uint32)
    for column, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        signatures[nonempty_rows, column] = np.minimum.reduceat(
            hashes * multiplier, row_offsets
        )
    return group_into_lists(
        signatures.view(np.int32).ravel(),
        np.repeat(np.arange(len(texts)), len(_MINHASH_MULTIPLIERS)),
        len(texts),
    )


def _find_near_duplicate_edges(distinct_df: DataFrame, label_col: str) -> DataFrame:
    """Return near-duplicate edges. Comparing only with the minimum node of each LSH bucket keeps the work linear."""
    band_hashes = (
        xxhash64(label_col, lit(n), F.slice("sketch", n * _BAND_WIDTH + 1, _BAND_WIDTH))
        for n in range(_BANDS)
    )
    bands_df = distinct_df.select("node", explode(array(*band_hashes)).alias("band"))
    buckets_df = (
        bands_df.groupBy("band")
        .agg(F.min("node").alias("other"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    pairs_df = lookup(
        bands_df, materialize(buckets_df.drop("texts")), "band", spread=["node"]
    )
    pairs_df = pairs_df.filter("other < node").select("node", "other").distinct()
    pairs_df = materialize(pairs_df.join(distinct_df.select("node", "sketch"), "node"))
    pairs_df = lookup(
        pairs_df,
        distinct_df.selectExpr("node AS other", "sketch AS other_sketch"),
        "other",
        spread=["node"],
    )
    match_count = size(
        array_remove(zip_with("sketch", "other_sketch", lambda x, y: x == y), False)
    )
    return pairs_df.filter(
        match_count >= _MIN_SIMILARITY * len(_MINHASH_MULTIPLIERS)
    ).selectExpr("node AS left", "other AS right")
