"""Join helpers that handle skewed keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import all_of, estimated_bytes
from tillhouse.session import cached

# Keys with fewer rows than this are not worth salting. The sample is just large enough to detect hot keys.
HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 40

# A hot key's dimension rows are replicated once per salt bucket, so these limits bound the replication.
_MAX_HOT_KEYS = 50
_SALT_BUCKETS = 1024

# A task runs several aggregations at once over a clustered partition, each holding up to one entry per row. Keep
# partitions small in both stored bytes and row count, since well-compressed data has many rows per byte.
_CLUSTER_ROWS = 300_000
_CLUSTER_BYTES = 4 * 2**20
_CLUSTER_KEY_ROWS = 200_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread: Sequence[str] = (),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join `facts` to `dimension` on `key`. Null keys never match.

    Dimensions grow with the data, so there is no broadcast hint: Spark broadcasts a dimension only while it is
    under the session's threshold. Above that the join shuffles, and skew is handled in two ways.

    If `spread` names fact columns that vary within a key, hot keys are detected by sampling and their rows
    are salted with a hash of those columns. This needs an extra scan, so it suits facts read from files.

    Adaptive query execution splits any remaining skewed partitions, but only when both sides come directly
    from a shuffle. A dimension that was just grouped by `key` would reuse its existing partitioning, so
    the salt, or otherwise a rebalance hint, forces a new shuffle.
    """
    columns = facts.columns + [name for name in dimension.columns if name != key]
    if is_broadcastable(dimension):
        return facts.join(dimension, key, how).select(*columns)
    if not spread:
        return facts.join(dimension.hint("rebalance"), key, how).select(*columns)

    is_hot = col(key).isin(_find_hot_keys(facts, key, hot_key_rows))
    salt = when(
        is_hot | isnull(key), pmod(F.hash(*spread), lit(_SALT_BUCKETS))
    ).otherwise(0)
    exploded_salt = explode(
        sequence(lit(0), when(is_hot, _SALT_BUCKETS - 1).otherwise(0))
    )
    joined = facts.withColumn("_salt", salt).join(
        dimension.withColumn("_salt", exploded_salt), [key, "_salt"], how
    )
    return joined.select(*columns)


@contextmanager
def clustered(
    rows: DataFrame, key: str, hot_key_rows: int = _CLUSTER_KEY_ROWS
) -> Iterator[list[DataFrame]]:
    """Split stored `rows` into DataFrames with disjoint keys, for repeated aggregations or joins on `key`.

    The first is repartitioned by `key` and cached, so downstream steps do not shuffle it again. Any keys too hot
    for a single task go in a second DataFrame, which is not repartitioned so each step can handle the skew itself.
    """
    size_bytes = estimated_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        rows.count() // _CLUSTER_ROWS + 1,
        size_bytes // _CLUSTER_BYTES,
        min(size_bytes // 2**20, parallelism),
    )
    hot_key_hashes = _find_hot_keys(
        rows.select(xxhash64(key).alias(key)), key, hot_key_rows
    )
    is_hot = xxhash64(key).isin(hot_key_hashes)
    with cached(rows.filter(~is_hot).repartition(num_partitions, key)) as non_skewed_df:
        yield (
            [non_skewed_df, rows.filter(is_hot)] if hot_key_hashes else [non_skewed_df]
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def unmatched_totals(
    totals: DataFrame, known_keys: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the aggregated rows that have no match in `known_keys`, joining on all of its columns.

    This deliberately uses an outer join and a filter. The optimizer would push an anti join below the
    aggregation, where it would shuffle every input row and send all of a hot key's rows to one task.
    """
    keys = known_keys.columns
    flagged = known_keys.withColumn("_known", lit(True))
    joined = (
        null_safe_join(totals, flagged, keys, "left")
        if nulls_match
        else totals.join(flagged, keys, "left")
    )
    return joined.filter("_known IS NULL").select(*totals.columns)


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def _find_hot_keys(facts: DataFrame, key: str, hot_key_rows: int) -> list:
    """Sample for the most frequent keys with about `hot_key_rows` rows or more. A miss only affects performance."""
    sample = (
        facts.select(key)
        .dropna()
        .sample(min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows), seed=0)
    )
    counts = (
        sample.groupBy(key)
        .count()
        .filter(col("count") >= min(hot_key_rows, _SAMPLED_ROWS_PER_HOT_KEY))
    )
    return [row[key] for row in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
