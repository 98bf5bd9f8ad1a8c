"""Jobs that run each corpus operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillhouse.llm import (
    decontamination,
    language,
    licenses,
    neighbours,
    packing,
    pii,
    simhash,
    substrings,
    token_counts,
    toxicity,
)
from tillhouse.llm.language_model import fit_language_model
from tillhouse.llm.pii_patterns import PATTERN_KINDS
from tillhouse.llm.tasks import text_or_empty
from tillhouse.operators.frames import union_with_label
from tillhouse.session import materialize
from tillhouse.sources.tables import ensure_shuffle_partitions

CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from a corpus directory."""
    return ensure_shuffle_partitions(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match ten-word benchmark windows, and summarise the matching items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs_df.select("doc_id", "text"), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting examples. A third of the labels is held out for evaluation."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores_df = toxicity.score_toxicity(docs_df, labels_df.filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "evidence"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as part of a duplicate 35-word span, and hash the remaining text."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(text_or_empty("kept_text"), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences that fit the model's context window, and assign each a length bucket and batch."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), max_length=CONTEXT_TOKENS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched PII, along with all detected spans."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_pii(docs_df, pii.bootstrap_tagger(docs_df)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context window."""
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document, using a text model trained on the document labels.

    Pages also use their URL and markup as evidence, and documents their source. `corpus` names each row's input table.
    """
    docs_df, pages_df = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = fit_language_model(docs_df)
    html = col("html")
    pages_df = pages_df.withColumns(
        {
            "text": language.extract_visible_text(html),
            "declared": language.extract_declared_language(html),
        }
    )
    pages_df = language.add_language_evidence(
        pages_df, model, col("url"), col("declared")
    )
    docs_df = language.add_language_evidence(docs_df, model, col("source"))
    corpora = {
        "documents": docs_df.select("doc_id", "language"),
        "pages": pages_df.select("page_id", "declared", "language"),
    }
    return language.combine_language_evidence(
        materialize(union_with_label("corpus", corpora)), model
    ).selectExpr(
        "corpus",
        "doc_id",
        "page_id",
        "language.code AS lang",
        "language.confidence",
        "language.by_text",
        "declared",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stated licences, their most restrictive category, and the supporting sentences."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")
