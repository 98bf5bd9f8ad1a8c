"""Approximate nearest neighbour search by multi-index hashing, reranked on the original vectors.

1. Each vector is materialised once with its learned binary code. This is the only shuffle of the vectors.
2. Each query gets a Hamming radius that covers a fixed fraction of the sampled codes. The fraction is calibrated so
   that sample queries reach the target recall against an exact scan of the full table. True neighbours get closer as
   the table grows, so the fraction shrinks.
3. Queries are broadcast in blocks of bounded size. Each task reads its rows one shard at a time, indexes the codes by
   substring, retrieves all candidates within each query's radius and computes their exact distances. Retrieval
   depends only on the query and candidate codes, so the result is independent of partitioning.
4. The per-shard candidates are reduced to the top `k` before the shuffle.

Duplicates are cheap: a shard reranks only as many duplicates of a vector as could appear in the result, and
identical queries in a block are searched once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import changes, lengths_to_offsets, expand_ranges, records
from tillhouse.llm.multi_index import BinaryCoder, MultiIndex, hamming_distances
from tillhouse.llm.tasks import (
    Slices,
    make_batch_udf,
    bounded_sample,
    broadcast_with_code,
    materialize_and_free_shuffles,
)
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import release

TARGET_RECALL = 0.98
SAMPLE_ROWS = 8192
SHARD_ROWS = 32_768

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_CALIBRATION_QUERIES = 200

# Limit on the total vector components in a shard or query block, regardless of the vector dimension.
_SHARD_COMPONENTS = 2**22


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors: `query_id`, 1-based `rank`, `vec_id`, Euclidean `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id. Ties go to
    the smaller id. The encoder is trained on at most `sample_rows` vectors, but every vector is indexed.

    Rows are dropped if the id or vector is null, or if the vector is all zeros, has a null or non-finite component, or
    does not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Empty input returns an empty DataFrame.
    """
    return VectorIndex(vectors, sample_rows).search(queries, k, recall, shard_rows)


class VectorIndex:
    """Reusable index of vectors and their codes, materialised in shared scratch space. See `nearest_neighbours`."""

    def __init__(self, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS):
        self._spark = vectors.sparkSession
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self._length, _ = dimension_counts.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        if self._length:
            vectors = _deduplicate_by_id(vectors, self._length)
            sample = (
                bounded_sample(vectors, sample_rows, "vec_id")
                .toArrow()
                .sort_by("vec_id")
            )
            self._sample_ids = sample["vec_id"].to_numpy()
            self._sample = _lists_to_matrix(sample["embedding"])
            self._coder = BinaryCoder(self._sample)
            coder_bc = broadcast_with_code(self._spark, self._coder)
            encode_udf = make_batch_udf(
                lambda batch: _matrix_to_lists(
                    coder_bc.value.encode(_lists_to_matrix(batch))
                ),
                "array<smallint>",
            )
            self._rows = materialize_and_free_shuffles(
                vectors.withColumn("code", encode_udf("embedding"))
            )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = TARGET_RECALL,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Search the index as in `nearest_neighbours`. `shard_rows` limits task memory without affecting results."""
        if k < 1 or not 0 <= recall <= 1:
            raise ValueError("k must be positive, and the recall between 0 and 1")
        if not self._length:
            return empty_dataframe(self._spark, StructType.fromDDL(_RESULT_SCHEMA))
        rerank_fraction = estimate_rerank_fraction(
            self._rows, self._sample_ids, self._sample, self._coder, k, recall
        )
        min_candidates = min(
            math.ceil(rerank_fraction * len(self._sample)) + k + 1, len(self._sample)
        )
        queries = materialize_and_free_shuffles(
            self._with_balls(_deduplicate_by_id(queries, self._length), min_candidates)
        )

        shard_rows = max(min(shard_rows, _SHARD_COMPONENTS // self._length), 1)
        num_blocks = queries.count() // shard_rows + 1
        blocks = (
            queries.filter(pmod(F.hash("vec_id"), lit(num_blocks)) == i)
            for i in range(num_blocks)
        )
        results = union_all(
            self._answer(QueryBlock(block.toArrow()), k, shard_rows) for block in blocks
        )
        release(queries)
        return results

    def _with_balls(self, queries: DataFrame, min_candidates: int) -> DataFrame:
        """Add each query's `code` and the smallest Hamming `radius` that covers `min_candidates` sampled codes."""
        coder_and_codes_bc = broadcast_with_code(
            self._spark, (self._coder, self._coder.encode(self._sample))
        )

        def compute_hamming_balls(embeddings: pa.Array) -> pa.StructArray:
            coder, sample_codes = coder_and_codes_bc.value
            codes = coder.encode(_lists_to_matrix(embeddings))
            radii = [
                np.partition(hamming_distances(sample_codes, code), min_candidates - 1)[
                    min_candidates - 1
                ]
                for code in codes
            ]
            return records(
                code=_matrix_to_lists(codes), radius=np.array(radii, np.int32)
            )

        hamming_ball = make_batch_udf(
            compute_hamming_balls, "code array<smallint>, radius int"
        )("embedding")
        return queries.withColumn("ball", hamming_ball).select(
            "vec_id", "embedding", "ball.*"
        )

    def _answer(self, block: "QueryBlock", k: int, shard_rows: int) -> DataFrame:
        block_bc = broadcast_with_code(self._spark, block)

        def search_partition(batches: Slices) -> Slices:
            return (
                block_bc.value.search(shard, k)
                for shard in _iter_shards(batches, shard_rows)
            )

        top_k = _select_top_k(
            self._rows.mapInArrow(search_partition, _CANDIDATE_SCHEMA), k
        )
        results = materialize_and_free_shuffles(
            top_k.select("query_id", "rank", "vec_id", "score")
        )
        block_bc.destroy()
        return results


class QueryBlock:
    """A block of queries, stored as distinct vectors with their codes and radii, plus an id-to-vector mapping."""

    def __init__(self, queries: pa.Table):
        vectors = _lists_to_matrix(queries["embedding"])
        _, unique_idx, self._asked = np.unique(
            _to_row_keys(vectors), return_index=True, return_inverse=True
        )
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = vectors[unique_idx]
        self._codes = _lists_to_matrix(queries["code"], np.uint16)[unique_idx]
        self._radii = queries["radius"].to_numpy()[unique_idx]

    def search(self, shard: pa.Table, k: int) -> pa.RecordBatch:
        """Return the `k + 1` nearest rows of `shard` within each query's radius, allowing for one self-match."""
        ids, vectors, codes = _limit_duplicate_vectors(shard, k + 1)
        index = MultiIndex(codes)
        results = [(ids[:0], np.zeros(0))]
        for query, code, radius in zip(
            self._vectors, self._codes, self._radii, strict=True
        ):
            candidates = index.within(code, radius)
            scores = _euclidean_distances(vectors[candidates], query)
            top_idx = _smallest_indices(scores, k + 1)
            results.append((ids[candidates[top_idx]], scores[top_idx]))
        offsets = lengths_to_offsets([len(scores) for _, scores in results])[1:]
        result_idx, query_idx = expand_ranges(
            offsets[self._asked], offsets[self._asked + 1]
        )
        neighbour_ids, scores = (
            np.concatenate(column)[result_idx] for column in zip(*results, strict=True)
        )
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": neighbour_ids, "score": scores}
        )


def estimate_rerank_fraction(
    vectors: DataFrame,
    sample_ids: np.ndarray,
    sample: np.ndarray,
    coder: BinaryCoder,
    k: int,
    recall: float,
) -> float:
    """Estimate the fraction of `vectors`, ordered by Hamming distance, that must be reranked to reach `recall`.

    Uses at most 200 sampled vectors as calibration queries and collects only `k` rows per query.
    """
    codes = coder.encode(sample)
    query_slice = slice(None, None, math.ceil(len(sample) / _CALIBRATION_QUERIES))
    calibration_bc = broadcast_with_code(
        vectors.sparkSession, (sample_ids[query_slice], sample[query_slice], coder)
    )

    def scan_partition(batches: Slices) -> Slices:
        return (
            _exact_search(batch, *calibration_bc.value, k)
            for batch in batches
            if batch.num_rows
        )

    ground_truth = _select_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_partition, f"{_CANDIDATE_SCHEMA}, bits long"
        ),
        k,
    )
    fractions = [0.0]
    for query_id, neighbour_distances in (
        ground_truth.groupBy("query_id").agg(collect_list("bits")).collect()
    ):
        sample_distances = hamming_distances(
            codes, codes[np.searchsorted(sample_ids, query_id)]
        )
        fractions += [
            np.mean(sample_distances < distance) for distance in neighbour_distances
        ]
    return float(np.quantile(fractions, recall, method="higher"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    valid_df = _filter_valid_vectors(df).filter(size("embedding") == dimension)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates.filter("query_id <> vec_id"),
        ["query_id"],
        ["score", "vec_id"],
        k,
        "rank",
    )


def _lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .astype(dtype)
        .reshape(len(lists), -1 if len(lists) else 1)
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _to_row_keys(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single byte string so that identical rows sort together."""
    return matrix.view(f"S{matrix.shape[1] * matrix.itemsize}").ravel()


def _iter_shards(batches: Slices, shard_rows: int) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of `shard_rows` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        remainder_start = len(table) - len(table) % shard_rows
        yield from (
            table.slice(start, shard_rows)
            for start in range(0, remainder_start, shard_rows)
        )
        buffer = table.slice(remainder_start).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _limit_duplicate_vectors(
    shard: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (ids, vectors, codes) sorted by id, keeping the `max_copies` smallest ids per distinct vector."""
    shard = shard.sort_by("vec_id")
    vectors = _lists_to_matrix(shard["embedding"])
    order = np.argsort(_to_row_keys(vectors), kind="stable")
    positions = np.arange(len(shard))
    group_starts = np.maximum.accumulate(
        positions * changes(_to_row_keys(vectors)[order])
    )
    keep_idx = np.sort(order[positions - group_starts < max_copies])
    return (
        shard["vec_id"].to_numpy()[keep_idx],
        vectors[keep_idx],
        _lists_to_matrix(shard["code"], np.uint16)[keep_idx],
    )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _smallest_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` smallest scores. Ties go to the lower index."""
    threshold = (
        np.partition(scores, count - 1)[count - 1] if len(scores) > count else math.inf
    )
    candidates = np.flatnonzero(scores <= threshold)
    return candidates[np.argsort(scores[candidates], kind="stable")[:count]]


def _exact_search(
    batch: pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    coder: BinaryCoder,
    k: int,
) -> pa.RecordBatch:
    """Return each query's exact `k + 1` nearest rows, allowing for one self-match, with their Hamming distances."""
    batch = batch.sort_by("vec_id")
    ids = batch["vec_id"].to_numpy()
    vectors = _lists_to_matrix(batch["embedding"])
    centre = queries.mean(axis=0)
    # Centre the vectors first: the expanded squared distance loses precision far from the origin.
    centred = vectors - centre
    ranking_scores = np.square(centred).sum(axis=1) - 2 * (queries - centre) @ centred.T
    neighbour_idx = np.array([_smallest_indices(row, k + 1) for row in ranking_scores])
    query_idx = np.repeat(np.arange(len(queries)), neighbour_idx.shape[1])
    neighbour_idx = neighbour_idx.ravel()
    code_distances = np.bitwise_count(
        coder.encode(vectors[neighbour_idx]) ^ coder.encode(queries)[query_idx]
    ).sum(axis=1, dtype=np.int64)
    scores = _euclidean_distances(vectors[neighbour_idx], queries[query_idx])
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[neighbour_idx],
            "score": scores,
            "bits": code_distances,
        }
    )
