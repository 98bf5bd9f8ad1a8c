"""Command-line interface for the corpus jobs: `python -m tillhouse.llm <job> <corpus dir> [--output <dir>]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import jobs
from tillhouse.session import build_session, scratch_scope

_JOBS = (
    jobs.benchmark_contamination,
    jobs.embedding_neighbours,
    jobs.simhash_groups,
    jobs.toxicity_scores,
    jobs.repeated_passages,
    jobs.training_batches,
    jobs.personal_data,
    jobs.document_token_counts,
    jobs.corpus_languages,
    jobs.document_licenses,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus directory, write its result or print the first rows, then clean up scratch data."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result_df = arguments.job(spark, arguments.data_dir)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with the corpus's Parquet tables"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
    return parser
