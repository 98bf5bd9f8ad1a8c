"""Run pipeline stages over a corpus, each reading the materialized output of the previous stage."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillhouse.llm.jobs import read_table
from tillhouse.operators.frames import union_with_label
from tillhouse.session import materialize_step, release, scratch_scope
from tillhouse.sources import tables
from tillhouse.sources.files import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run `stages` on the `documents` table and return the final result. Scratch space holds two results at a time."""
    docs = source = read_table(spark, data_dir, "documents")
    for _, stage in stages:
        previous = docs
        docs = materialize_step(spark, partial(stage, spark, docs, data_dir))
        if previous is not source:
            release(previous)
    return docs


def store_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like `run_stages`, but write each result to `<output>/<number>-<name>`. Return the input and results by name.

    Writes are atomic and existing results are not recomputed, so an interrupted run resumes where it stopped.
    Raises ValueError if the output directory was initialised with a different corpus directory or different stages.
    """
    root = Location(spark, output)
    manifest = "\n".join([Location(spark, data_dir).uri, *(name for name, _ in stages)])
    docs = read_table(spark, data_dir, "documents")
    if (root / "_recipe").settle(manifest) != manifest:
        raise ValueError(
            f"{output} holds the results of another corpus or of other stages"
        )

    results = {"documents": docs}
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = root / f"{number}-{name}"
        stage_dir.create_once(partial(_write, stage, docs, data_dir))
        docs = results[name] = tables.read_table(stage_dir)
    return results


def count_rows_by_stage(results: dict[str, DataFrame]) -> DataFrame:
    """Count `rows` for each `stage` returned by `store_stages`, and distinct `documents` where `doc_id` is present."""

    def count_rows(df: DataFrame) -> DataFrame:
        document_aggs = (
            [count_distinct("doc_id").alias("documents")]
            if "doc_id" in df.columns
            else []
        )
        return df.agg(count("*").alias("rows"), *document_aggs)

    return union_with_label(
        "stage", {name: count_rows(df) for name, df in results.items()}
    )


def _write(stage: Stage, docs: DataFrame, data_dir: str, path: str) -> None:
    with scratch_scope(docs.sparkSession):
        stage(docs.sparkSession, docs, data_dir).write.parquet(path)
