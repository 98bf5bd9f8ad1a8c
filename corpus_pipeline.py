"""Turn raw documents into training batches: language filtering, deduplication, decontamination, PII masking, packing.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns,
including any extra ones, and every stage accepts an empty DataFrame.

Run as a script to persist the output of every stage: `python corpus_pipeline.py <corpus folder> <output folder>`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jobs import CONTEXT_TOKENS, read_table
from tillhouse.llm.language import filter_known_languages
from tillhouse.llm.language_model import fit_language_model
from tillhouse.llm.packing import pack_documents, build_token_batches
from tillhouse.llm.pii import bootstrap_tagger, mask_pii
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.stages import count_rows_by_stage, run_stages, store_stages
from tillhouse.session import build_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages, and set `lang` to the detected language.

    Texts that are null, empty, contain no letters or match no language are dropped. A null `lang` or `source` is only
    treated as missing evidence. Duplicate rows get the same result.
    """
    return filter_known_languages(docs, fit_language_model(docs), address=col("source"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each group of near duplicates to one row with the lowest id. Rows with a null id are all kept.

    Documents are linked if their SimHash fingerprints over three-word shingles differ in at most two bits. Null and
    empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle=3, radius=2)


def uncontaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    All other rows are returned unchanged, including nulls and duplicates.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and a null text stays null."""
    return mask_pii(docs, bootstrap_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row to a batch. A text without tokens yields one row with a null batch."""
    return pack_documents(docs, max_length=CONTEXT_TOKENS)


def filled_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per batch with the padded token ids of its sequences. An alternative to `batches`."""
    return build_token_batches(docs, max_length=CONTEXT_TOKENS)


STAGES = [
    ("language_id", known_languages),
    ("simhash_near_dedup", distinct_documents),
    ("benchmark_decontamination", uncontaminated_documents),
    ("pii", masked_documents),
    ("packing", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a corpus folder's `documents` table, writing each stage's output to shared scratch space."""
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Store the cleaned documents and their batches, and print how much each stage left. A stopped run resumes."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder that gets one Parquet table for each stage"
    )
    parser.add_argument(
        "--token-ids",
        action="store_true",
        help="store the batches' token ids instead of their plan",
    )
    args = parser.parse_args(argv)
    stages = (
        [*STAGES[:-1], ("token_batches", filled_batches)] if args.token_ids else STAGES
    )
    spark = SparkSession.getActiveSession() or build_session()
    count_rows_by_stage(store_stages(spark, stages, args.data_dir, args.output)).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
