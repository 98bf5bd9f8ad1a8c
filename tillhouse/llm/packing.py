"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding.

Documents are split into sequences of at most `max_length` tokens, so the corpus length histogram has at most that
many rows, and dynamic programming over it finds the optimal boundaries. Each bucket is then split into batches in
pseudo-random order. To number a bucket's rows without sorting them in a single task, the bucket is range-partitioned
on that order (the `lane` column), and only the partition counts are brought together to compute offsets.

`pack_documents` returns the batch assignments, shuffling one small row per sequence. `build_token_batches` returns
the same batches with their token ids, ready for training.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from tillhouse.llm.arrays import lengths_to_offsets, expand_ranges
from tillhouse.llm.tasks import Slices, map_texts, broadcast_with_code, text_or_empty
from tillhouse.llm.token_counts import count_tokens, default_tokenizer
from tillhouse.session import materialize

MAX_LENGTH = 2048
BUCKETS = 16
TOKEN_BUDGET = 65_536

_SEQUENCES_PER_LANE = 2_000_000
_TOKENS_PER_LANE = 2**26
_FEWEST_LANES, _MOST_LANES = 128, 32_768
_ORDER_RANGE = 2**40


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Run `count_tokens` on `docs` (doc_id, text), then batch with `pack_lengths`. Null texts have no tokens."""
    lengths = count_tokens(docs.select("doc_id", "text"), tokenizer_path).select(
        "doc_id", "n_tokens"
    )
    return pack_lengths(materialize(lengths), max_length, buckets, token_budget)


def pack_lengths(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign every token of `lengths` (doc_id, n_tokens) to a batch, without truncation.

    Returns one row per sequence: `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length` (the bucket's upper
    boundary), `batch_id` (consecutive from 0) and `slot`. A batch holds as many padded sequences from one bucket as
    fit in `token_budget`; only a bucket's last batch can be partial. The result is independent of partitioning.

    A document with a null or non-positive length produces one row with 0 tokens and no bucket or batch. Null ids and
    duplicate rows are packed normally, other columns are ignored, and empty input returns an empty DataFrame.
    """
    _validate_limits(max_length, buckets, token_budget)
    sequences = _split_into_sequences(lengths, max_length)
    assignments = _assign_batches(
        sequences.filter("n_tokens > 0"), buckets, token_budget, _SEQUENCES_PER_LANE
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def build_token_batches(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per `pack_documents` batch: `batch_id`, `bucket`, `padded_length` and `sequences` in slot order.

    Each sequence has `doc_id`, `token_start`, `n_tokens` and `input_ids`, right-padded to `padded_length` with
    `pad_id`, so a row holds at most `token_budget` ids. Accepts any tokenizer file from the `tokenizers` library.

    Every token is assigned to exactly one batch, regardless of text length. Null ids and duplicate rows are packed
    normally. Null texts and texts with no tokens are dropped. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    _validate_limits(max_length, buckets, token_budget)
    sequences = materialize(
        _encode_sequences(docs, tokenizer_path or default_tokenizer(), max_length)
    )
    assignments = _assign_batches(
        sequences, buckets, token_budget, max(_TOKENS_PER_LANE // max_length, 1)
    )
    padding = array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    sequence = struct(
        "slot",
        "doc_id",
        "token_start",
        "n_tokens",
        concat("input_ids", padding).alias("input_ids"),
    )
    sorted_sequences = transform(
        sort_array(collect_list(sequence)), lambda x: x.dropFields("slot")
    )
    return assignments.groupBy("batch_id", "bucket", "padded_length").agg(
        sorted_sequences.alias("sequences")
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending upper boundaries that minimise total padding.

    `cost[end]` is the minimum padded size of the `end` shortest lengths using the buckets so far. The optimal start of
    the last bucket is non-decreasing in `end`, so each additional bucket takes O(n log n) by divide and conquer.
    """
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = prefix_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(buckets - 1):
        next_cost = cost.copy()
        starts = np.zeros(len(cost), np.int64)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                totals = (
                    cost[candidates]
                    + (prefix_counts[end] - prefix_counts[candidates])
                    * lengths[end - 1]
                )
                next_cost[end], starts[end] = totals.min(), min_start + totals.argmin()
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        cost = next_cost
        backpointers.append(starts)

    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _validate_limits(max_length: int, buckets: int, token_budget: int) -> None:
    if not (buckets >= 1 and 1 <= max_length <= token_budget):
        raise ValueError(
            "there must be a bucket, and a sequence of max_length must fit in the token budget"
        )


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    totals = lengths.select(
        "doc_id", greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    )
    starts = totals.withColumn(
        "token_start",
        expr(f"explode(sequence(0L, greatest(total - 1, 0), {max_length}))"),
    )
    return starts.selectExpr(
        "doc_id", "token_start", f"least(total - token_start, {max_length}) AS n_tokens"
    )


def _encode_sequences(
    docs: DataFrame, tokenizer_path: str, max_length: int
) -> DataFrame:
    """Tokenize the documents and split them into non-empty sequences with their `input_ids`."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Slices) -> Slices:
        for batch in batches:
            encodings = (
                tokenizer_bc.value.encode(text, add_special_tokens=False)
                for text in batch["text"].to_pylist()
            )
            token_ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            chunk_idx, doc_idx = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // max_length)
            )
            starts = chunk_idx * max_length
            lengths = np.minimum(doc_lengths[doc_idx] - starts, max_length)
            input_ids = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), token_ids.values
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "token_start": starts,
                "n_tokens": lengths,
            }
            yield pa.record_batch({**columns, "input_ids": input_ids})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_texts(
        texts,
        tokenize_and_split,
        "doc_id long, token_start long, n_tokens long, input_ids array<int>",
    )


def _assign_batches(
    sequences: DataFrame, buckets: int, token_budget: int, partition_rows: int
) -> DataFrame:
    """Add `bucket`, `padded_length`, `batch_id` and `slot`. All sequences must be non-empty."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)

    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    ).astype(np.int64)
    batch_sizes = token_budget // np.array(boundaries, np.int64)
    batch_counts = -(-bucket_sizes // batch_sizes)
    padded_length, capacity, first_batch_id = (
        lit(list(map(int, values))).cast("array<long>")
        for values in (boundaries, batch_sizes, np.cumsum(batch_counts) - batch_counts)
    )

    bucket = col("bucket")
    bucketed_df = sequences.withColumn(
        "bucket",
        size(F.filter(padded_length, lambda boundary: boundary < col("n_tokens"))),
    )
    numbered_df = _with_bucket_position(
        bucketed_df, sum(histogram.values()) // partition_rows
    ).withColumn("capacity", capacity[bucket])
    return numbered_df.select(
        *sequences.columns,
        bucket,
        padded_length[bucket].alias("padded_length"),
        (first_batch_id[bucket] + expr("position DIV capacity")).alias("batch_id"),
        expr("position % capacity").alias("slot"),
    )


def _with_bucket_position(sequences: DataFrame, target_partitions: int) -> DataFrame:
    """Add a 0-based `position` within each bucket. The broadcast offsets have at most buckets * partitions rows."""
    num_partitions = min(max(target_partitions, _FEWEST_LANES), _MOST_LANES)
    hashed_df = sequences.withColumn(
        "turn", pmod(xxhash64("doc_id", "token_start", "n_tokens"), lit(_ORDER_RANGE))
    )
    hashed_df = hashed_df.withColumn(
        "lane", expr(f"turn * {num_partitions} DIV {_ORDER_RANGE}")
    )
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    offsets_df = (
        hashed_df.groupBy("bucket", "lane")
        .count()
        .select("bucket", "lane", offset.alias("ahead"))
    )
    partition_window = Window.partitionBy("bucket", "lane").orderBy(
        "turn", *sequences.columns
    )
    joined_df = hashed_df.join(broadcast(offsets_df), ["bucket", "lane"])
    return joined_df.withColumn(
        "position", col("ahead") + row_number().over(partition_window) - 1
    )
