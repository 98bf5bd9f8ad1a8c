"""Helpers for running NumPy kernels over DataFrame texts in bounded-size slices and broadcasting small models."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.session import materialize

# Approximate amount of text a task processes at a time. Texts are never split, so a slice may run over by one text.
SLICE_BYTES = 2**20

Slices = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_BUCKETS = 2**40


def text_or_empty(text: Column | str = "text") -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def make_batch_udf(
    kernel: Callable[..., pa.Array | list], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from `kernel`, which takes one Arrow array per argument and returns one value per row."""
    return _make_arrow_udf(kernel, result_type, lambda _: [slice(None)])


def make_text_udf(
    kernel: Callable[..., pa.Array | list], result_type: str
) -> Callable[..., Column]:
    """Like `make_batch_udf`, with text as the first argument. The kernel receives small slices and no null text."""
    _limit_arrow_batch_size(SparkSession.active())
    udf = _make_arrow_udf(kernel, result_type, _slice_by_bytes)
    return lambda text, *args: udf(text_or_empty(text), *args)


def map_texts(
    df: DataFrame, kernel: Callable[[Slices], Slices], schema: str
) -> DataFrame:
    """Run `kernel` once per partition, on slices bounded by the size of the `text` column, which must be non-null."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: kernel(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch["text"])
        ),
        schema,
    )


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object from this package together with its code. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately instead of at a later garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of `struct_column` as a top-level column, replacing any existing column of the same name."""
    temp_name = unique_column_name(df, "record")
    staged = df.withColumn(temp_name, struct_column)
    return staged.withColumns(
        {
            field: col(temp_name)[field]
            for field in staged.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def is_sampled(fraction: Column | float, *keys: Column | str) -> Column:
    """Return a predicate that selects about `fraction` of all keys, deterministically across runs and task attempts."""
    return _sample_hash(*keys) < fraction * _HASH_BUCKETS


def bounded_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Return the `size` rows with the smallest hash of `keys`, in hash order, or all rows if there are fewer.

    Rows are pre-filtered by hash, so the tasks emit only about twice `size` rows in total.
    """
    candidates = df.filter(is_sampled((2 * size + 100) / max(df.count(), 1), *keys))
    return candidates.orderBy(_sample_hash(*keys), *keys).limit(size)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit.

    The default allows 64 MB per batch, and the JVM and the Python worker hold several copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def _sample_hash(*keys: Column | str) -> Column:
    return pmod(xxhash64(lit("draw"), *keys), lit(_HASH_BUCKETS))


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total_bytes = end_offsets.max(initial=0) + 1
    split_points = (
        np.flatnonzero(
            np.diff(end_offsets * round(total_bytes / SLICE_BYTES) // total_bytes)
        )
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def _make_arrow_udf(
    kernel: Callable, result_type: str, split_batch: Callable
) -> Callable[..., Column]:
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(values: pa.Array | list) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def run(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                cast_result(kernel(*(column[row_slice] for column in columns)))
                for row_slice in split_batch(columns[0])
            ]
        )

    # Kernels are deterministic. The flag only stops the optimizer from re-evaluating one for a filter on its result.
    return arrow_udf(run, spark_type).asNondeterministic()


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Spark broadcasts would otherwise pickle its class by reference."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
