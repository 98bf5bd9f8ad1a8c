"""Spark session setup, shared scratch storage, and job execution utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
_MAX_PARTITIONS = 100_000

# Scratch directory backing each DataFrame returned by `materialize`.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Directories created by `materialize` in the innermost `scratch_scope`.
_SCRATCH_SCOPE: ContextVar[list[str]] = ContextVar("scratch_scope")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single refresh generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    AQE coalesces small partitions but does not split large ones in an aggregation, so the default
    of 200 would give each task of a 100 TB job half a terabyte.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            max(
                _partitions_for(get_input_bytes()),
                spark.sparkContext.defaultParallelism,
            ),
        )


def increase_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Raise AQE's initial partition count to fit an input, unless shuffle partitions are already configured.

    The count never decreases, so every table reader calls this and jobs need not call `set_shuffle_partitions` first.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        num_partitions = _partitions_for(get_input_bytes())
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS, None)
            or spark.conf.get(_SHUFFLE_PARTITIONS)
        ):
            spark.conf.set(_INITIAL_PARTITIONS, num_partitions)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared `spark.checkpoint.dir` directory.

    Only a local session may leave that setting unset, in which case a temporary directory is used.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tillhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to shared scratch storage and reading them back.

    The result survives executor loss and gives the optimizer accurate size statistics for join planning.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path)
    return _write_and_read_back(rows, path)


def materialize_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate results it materialized."""
    path = scratch_folder(spark, "step")
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return _write_and_read_back(df, path)


def release(materialized_df: DataFrame) -> None:
    """Delete the scratch files of a DataFrame returned by `materialize`. It must not be read afterwards."""
    _delete_materialized(
        materialized_df.sparkSession, _MATERIALIZED_PATHS.pop(materialized_df)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit. Results must be saved before then."""
    token = _SCRATCH_SCOPE.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for path in scratch_paths:
            _delete_materialized(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one job's stragglers with another's work. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _partitions_for(input_bytes: int) -> int:
    return min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _SCRATCH_SCOPE.get([]).append(path)
    return materialized_df


def _delete_materialized(spark: SparkSession, path: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)
