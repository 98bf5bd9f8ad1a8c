"""Small synthetic corpora for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "Two words",
    "ÀÉ ß 中文 😀 x y",
    "\x00\x1f",
    "x" * 70_000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_record _report _fresh _owner _checksum _words _copy _salt _row words owner checksum bucket count node stays "
    "fingerprint component_id likelihood host score a.b"
).split()


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, numbered from 0 unless `ids` are given."""
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in dict.fromkeys([*CONFLICTING_COLUMNS, *extra_cols])
        ),
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
