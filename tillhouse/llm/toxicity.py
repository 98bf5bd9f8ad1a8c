"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Abuse is usually a few words in a long text, so cosine similarity over all words would compare topics instead. The
vocabulary therefore consists of the significant words, which are significantly more frequent in toxic examples (Yang
and Pedersen, 1997), and two pooled terms: one counting all significant words and one counting all other words. The
pooled terms make texts with a similar density of abuse similar even if they use different words. A term's weight is
the square root of its count times its IDF.

1. Deduplicate exact and near duplicates among the labelled texts. A heavily duplicated toxic text would otherwise
   dominate the sample, make all its words look significant and mask the rarer ones. Aggregate a sample of the examples
   by word to select the terms.
2. Count the terms in the full text of every document in one pass. Document frequencies come from all documents.
3. Build and broadcast a block-max inverted index of the examples. Each document gets a distance-weighted vote from
   its nearest neighbours.
4. Calibrate votes to probabilities with Platt scaling, fitted on the examples' leave-one-out votes.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    monotonically_increasing_id,
    size,
    when,
)

from tillhouse.llm.arrays import HashSet, flatten_lists, group_into_lists, records
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.copies import select_dedup_representatives
from tillhouse.llm.tasks import (
    make_batch_udf,
    bounded_sample,
    broadcast_with_code,
    materialize_and_free_shuffles,
    make_text_udf,
)
from tillhouse.llm.words import ALPHANUMERIC, Words, fold_unicode
from tillhouse.session import materialize

NEIGHBOURS = 9
MAX_EXAMPLES = 100_000
MAX_POSTINGS = 2_000_000

# A term must exceed this lift in toxic examples and have a G statistic significant at p = 0.0001.
# If there are too few examples to reach that, the threshold drops to half the top word's statistic.
_MIN_LIFT = 3
_SIGNIFICANCE_THRESHOLD = 15.1
_MAX_TERM_LENGTH = 100

_POOLED_TERM_COUNT = 2
_SIGNIFICANT_POOL_BOOST = 4.0
_DISTANCE_FLOOR = 0.1
_SEARCHES_PER_TASK = 50_000
_VOTE_SCHEMA = """struct<vote: double, terms: array<string>,
    evidence: array<struct<doc_id: long, similarity: double, examples: long, toxic: long>>>"""


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and its explanation for each row of `docs` (doc_id, text).

    `terms` lists the significant words in the text. `evidence` lists the voting neighbours, nearest first; examples
    with identical term counts form one entry, with their minimum id, their count and how many of them are toxic.

    `labels` (doc_id, toxic) identifies the examples; exact and near duplicates with the same label count once. At most
    `max_examples` are used, and fewer if their index would exceed `max_postings`, which bounds the broadcast size.
    Every significant word in the sample becomes a term.

    Label rows containing a null are ignored, and conflicting labels resolve to toxic. Every row is scored from its text
    alone, including duplicate rows and null ids; a null or empty text is scored like one with no significant words. If
    there are no examples, every score is 0.5. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    labels = materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))

    examples = _sample_examples(texts, labels, max_examples)
    terms = _significant_words(examples)
    term_counts = materialize(_counted(texts, terms))

    entries = _deduplicate_examples(
        materialize(_counted(examples, terms)), max_postings
    )
    index = broadcast_with_code(
        spark,
        ExampleIndex(
            entries.toArrow(), terms, _compute_idf(term_counts, len(terms)), neighbours
        ),
    )
    vote_udf = make_batch_udf(
        lambda counts, held_out_labels: index.value.judge(counts, held_out_labels),
        _VOTE_SCHEMA,
    )

    by_label = entries.selectExpr(
        "counts", "stack(2, 1, toxic, 0, examples - toxic) AS (label, weight)"
    )
    calibration_votes = _repartition_queries(by_label.filter("weight > 0")).withColumn(
        "ballot", vote_udf("counts", "label")
    )
    slope, intercept = _fit_platt_scaling(
        calibration_votes.groupBy(F.round("ballot.vote", 2), "label")
        .sum("weight")
        .collect()
    )

    doc_votes = _repartition_queries(term_counts).withColumn(
        "ballot", vote_udf("counts", lit(None).cast("int"))
    )
    score = 1 / (1 + exp(-slope * col("ballot.vote") - intercept))
    return doc_votes.select(
        "doc_id", score.alias("score"), "ballot.terms", "ballot.evidence"
    )


class Vocabulary:
    """Maps significant words to term ids from 0. The last two ids pool all significant words and all other words."""

    def __init__(self, terms: list[str]):
        hashes = Words(pa.array(terms, pa.string()), ALPHANUMERIC).hashes()
        self._numbers = np.argsort(hashes)
        self._hashes = HashSet(hashes[self._numbers])

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's term ids and counts. Texts with no significant words are collinear and get equal counts."""
        words = Words(fold_unicode(texts), ALPHANUMERIC)
        vocab_size = len(self._numbers) + _POOLED_TERM_COUNT
        matched_words, positions = self._hashes.matches(words.hashes())
        rows = words.rows_of(matched_words)
        significant_counts = np.bincount(rows, minlength=len(texts))
        keys = [
            rows * vocab_size + self._numbers[positions],
            (rows + 1) * vocab_size - 2,
            (np.arange(len(texts)) + 1) * vocab_size - 1,
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows, term_ids = np.divmod(keys, vocab_size)
        counts[term_ids == vocab_size - 1] = np.where(
            significant_counts > 0, np.maximum(words.counts - significant_counts, 1), 1
        )
        return group_into_lists(records(term=term_ids, count=counts), rows, len(texts))


class ExampleIndex:
    """Index of distinct examples as unit TF-IDF vectors, sorted by term so that similar vectors share a block."""

    def __init__(
        self, entries: pa.Table, terms: list[str], idf: np.ndarray, neighbours: int
    ):
        self._terms = terms
        self._idf = idf
        self._neighbours = neighbours
        keys = _keys(entries["counts"].combine_chunks())
        entries = entries.take(
            np.array(
                sorted(range(len(keys)), key=lambda i: (len(keys[i]), keys[i])),
                np.int64,
            )
        )
        self._ids, self._sizes, self._toxic = (
            entries[name].to_numpy() for name in ("doc_id", "examples", "toxic")
        )
        postings, rows = flatten_lists(entries["counts"].combine_chunks())
        term_ids, counts = (field.to_numpy() for field in postings.flatten())
        self._index = BlockMaxIndex(
            rows, term_ids, self._unit_weights(term_ids, counts, rows), len(idf)
        )

    def judge(self, counts: pa.ListArray, held_out_labels: pa.Array) -> list[dict]:
        """Return each row's neighbour vote. For a leave-one-out vote, pass the example's label in `held_out_labels`."""
        cached_vote = lru_cache(None)(self._ballot)
        return list(map(cached_vote, _keys(counts), held_out_labels.to_pylist()))

    def _unit_weights(
        self, term_ids: np.ndarray, counts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        weights = np.sqrt(counts) * self._idf[term_ids]
        return weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    def _ballot(self, key: bytes, held_out_label: int | None) -> dict:
        term_ids, counts = np.frombuffer(key, ">i4").reshape(2, -1).astype(np.int64)
        weights = self._unit_weights(term_ids, counts, np.zeros_like(term_ids))
        nearest, similarities = self._index.nearest(
            term_ids, weights, self._neighbours + 1
        )
        sizes = self._sizes[nearest]
        toxic_counts = self._toxic[nearest]
        if held_out_label is not None:
            sizes[0], toxic_counts[0] = sizes[0] - 1, np.clip(
                toxic_counts[0] - held_out_label, 0, sizes[0] - 1
            )
        # Each entry gets one vote per example among the k nearest, split by the label ratio of the whole entry.
        neighbour_counts = np.diff(
            np.minimum(np.cumsum(sizes), self._neighbours), prepend=0
        )
        vote_weights = neighbour_counts / (1 - similarities + _DISTANCE_FLOOR) ** 2
        evidence_columns = (
            column[neighbour_counts > 0].tolist()
            for column in (
                self._ids[nearest],
                np.minimum(similarities, 1),
                sizes,
                toxic_counts,
            )
        )
        return {
            "vote": (
                vote_weights
                @ (toxic_counts / np.maximum(sizes, 1))
                / vote_weights.sum()
                if vote_weights.any()
                else 0.0
            ),
            "terms": [
                self._terms[term_id] for term_id in term_ids[:-_POOLED_TERM_COUNT]
            ],
            "evidence": list(zip(*evidence_columns, strict=True)),
        }


def _keys(counts: pa.ListArray) -> list[bytes]:
    """Encode each row's term ids followed by their counts as big-endian bytes, which sort in numeric order."""
    postings, rows = flatten_lists(counts)
    table = np.array([field.to_numpy() for field in postings.flatten()], ">i4")
    offsets = np.searchsorted(rows, np.arange(len(counts) + 1)).tolist()
    return [table[:, start:end].tobytes() for start, end in pairwise(offsets)]


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    words = Words(fold_unicode(texts), ALPHANUMERIC)
    _, rows = words.windows(1)
    first_indices = np.sort(
        np.unique(words.hashes() + rows.astype(np.uint64), return_index=True)[1]
    )
    return group_into_lists(
        pa.array(words.spaced.phrases(first_indices, first_indices + 1), pa.string()),
        rows[first_indices],
        len(texts),
    )


def _counted(texts: DataFrame, terms: list[str]) -> DataFrame:
    vocabulary = broadcast_with_code(texts.sparkSession, Vocabulary(terms))
    count_udf = make_text_udf(
        lambda batch: vocabulary.value.count(batch),
        "array<struct<term: int, count: int>>",
    )
    return texts.withColumn("counts", count_udf("text")).drop("text")


def _repartition_queries(queries: DataFrame) -> DataFrame:
    """Repartition by row count, since each row is only a few bytes but costs a full index search."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    return queries.repartition(max(queries.count() // _SEARCHES_PER_TASK, parallelism))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deduplicate the labelled texts, then sample up to `max_examples` of them."""
    labelled = texts.join(
        broadcast(labels) if labels.count() <= max_examples else labels, "doc_id"
    )
    labelled = materialize_and_free_shuffles(
        labelled.withColumn("row", monotonically_increasing_id())
    )
    sample = materialize(
        bounded_sample(
            select_dedup_representatives(labelled, "toxic"),
            max_examples,
            "doc_id",
            "digest",
        ).select("row")
    )
    return labelled.join(broadcast(sample), "row").drop("row")


def _significant_words(examples: DataFrame) -> list[str]:
    """Return words associated with toxicity, most significant first. An empty word added to each text gives the totals."""
    doc_words = examples.select(
        "toxic", make_text_udf(_distinct_words, "array<string>")("text").alias("words")
    )
    doc_words = doc_words.select(
        "toxic", explode(array_append("words", "")).alias("word")
    )
    doc_words = doc_words.filter(length("word") <= _MAX_TERM_LENGTH).groupBy("word")
    word_counts = materialize(
        doc_words.agg(
            F.sum("toxic").alias("toxic"), count_if(col("toxic") == 0).alias("clean")
        )
    )
    _, total_toxic, total_clean = word_counts.filter("word = ''").first() or ("", 0, 0)

    toxic, clean = col("toxic"), col("clean")
    total_entropy = _entropy(lit(total_toxic), lit(total_clean))
    g_statistic = 2 * (
        total_entropy
        - _entropy(toxic, clean)
        - _entropy(total_toxic - toxic, total_clean - clean)
    )
    candidates = word_counts.filter(
        toxic * total_clean > _MIN_LIFT * clean * total_toxic
    ).select("word", g_statistic.alias("gain"))
    significant = candidates.filter(
        col("gain")
        >= min(
            _SIGNIFICANCE_THRESHOLD, (candidates.agg(F.max("gain")).first()[0] or 0) / 2
        )
    )
    return [row.word for row in significant.orderBy(desc("gain"), "word").collect()]


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Return the binary entropy of two class counts in nats, multiplied by their total."""
    return sum(
        when(count > 0, count * log((count_a + count_b) / count)).otherwise(0)
        for count in (count_a, count_b)
    )


def _compute_idf(doc_vectors: DataFrame, term_count: int) -> np.ndarray:
    """Compute smoothed IDF by term id. The last term occurs in every document, so it gives the document count."""
    doc_frequencies = np.zeros(term_count + _POOLED_TERM_COUNT)
    for term_id, doc_count in (
        doc_vectors.select(explode("counts.term").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term_id] = doc_count
    idf = 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))
    idf[-_POOLED_TERM_COUNT] *= _SIGNIFICANT_POOL_BOOST
    return idf


def _deduplicate_examples(sample: DataFrame, max_postings: int) -> DataFrame:
    """Return one row per distinct term vector, halving the sample until the result fits in `max_postings`."""
    while True:
        aggregates = (
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("examples"),
            F.sum("toxic").alias("toxic"),
        )
        entries = materialize(sample.groupBy("counts").agg(*aggregates))
        if (entries.agg(F.sum(size("counts"))).first()[0] or 0) <= max_postings:
            return entries
        sample = bounded_sample(sample, sample.count() // 2, "doc_id")


def _fit_platt_scaling(
    weighted_votes: list[tuple[float, int, int]],
) -> tuple[float, float]:
    """Fit slope and intercept to (vote, label, weight) rows by Newton's method with Platt's (1999) smoothed targets."""
    votes, labels, weights = (
        np.array(sorted(weighted_votes), np.float64).reshape(-1, 3).T
    )
    toxic_count = weights @ labels
    clean_count = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(100):
        scores = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (targets - scores)) - ridge * coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])
