"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams of lower-cased words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, xxhash64

from tillhouse.llm.arrays import GOLDEN_RATIO_64, group_into_lists, records
from tillhouse.llm.tasks import Slices, is_sampled, map_texts, text_or_empty
from tillhouse.llm.words import ALPHABETIC, Words, fold_unicode

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 5000
MAX_LANGUAGES = 200

_TRIGRAM_BITS = 16
_TRIGRAM_BUCKETS = 2**_TRIGRAM_BITS

# Fraction of each language's probability mass spread uniformly over all trigrams, for names, quotations and noise.
_BACKGROUND_WEIGHT = 0.1

# Every byte appears in three trigrams, which naive Bayes would otherwise count as three independent observations.
_TRIGRAM_OVERLAP = 3


class LanguageModel:
    """A trigram model. The last of `languages` is `UNDETERMINED`, a uniform distribution for unrecognised text."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, UNDETERMINED]
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        self._log_odds = (
            np.log(
                (1 - _BACKGROUND_WEIGHT) * frequencies * _TRIGRAM_BUCKETS
                + _BACKGROUND_WEIGHT
            )
            / _TRIGRAM_OVERLAP
        ).astype("f4")

    def likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's trigram count and its per-language likelihoods, normalised to sum to 1."""
        trigrams, lengths = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        for language_index, log_odds in enumerate(self._log_odds):
            scores[lengths > 0, language_index] = np.add.reduceat(
                log_odds.take(trigrams), starts
            )
        probabilities = np.exp(scores - scores.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        row_indices = np.repeat(np.arange(len(texts)), len(self.languages))
        return records(
            trigrams=lengths,
            likelihood=group_into_lists(probabilities.ravel(), row_indices, len(texts)),
        )


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train on the `max_languages` most frequent `lang` values, sampling about `examples_per_language` texts for each.

    Duplicate texts count once, and rows without a language are ignored. If there are no labelled rows, the model has
    no trained languages.
    """
    labelled_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    distinct_df = (
        labelled_df.filter(~col("lang").isin("", UNDETERMINED))
        .select("lang", xxhash64("text"))
        .distinct()
    )
    text_counts = distinct_df.groupBy("lang").count()
    text_counts = dict(
        sorted(text_counts.orderBy(desc("count"), "lang").take(max_languages))
    )
    counts = np.zeros((len(text_counts), _TRIGRAM_BUCKETS), np.float32)
    if text_counts:
        language_index = (array_position(lit(list(text_counts)), col("lang")) - 1).cast(
            "int"
        )
        sample_fraction = get(
            lit([examples_per_language / count for count in text_counts.values()]),
            language_index,
        )
        examples_df = (
            labelled_df.filter(is_sampled(sample_fraction, "text"))
            .select(language_index.alias("language"), "text")
            .distinct()
        )
        partial_counts_df = map_texts(
            examples_df,
            lambda batches: _count_trigrams(batches, len(text_counts)),
            "cell long, count long",
        )
        total_counts = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return LanguageModel(list(text_counts), counts)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hashes of all texts and the trigram count per text. Words are space-padded on both sides."""
    words = Words(fold_unicode(texts), ALPHABETIC)
    padded = b" " + words.spaced.data + b"  "
    four_byte_windows = np.ndarray(len(words.spaced.data), "<u4", padded, strides=(1,))
    hashes = (
        (four_byte_windows & 0xFFFFFF) * np.uint32(GOLDEN_RATIO_64 >> 32)
        >> 32 - _TRIGRAM_BITS
    ).astype(np.uint16)
    text_offsets = words.spaced.offsets[words.first]
    has_words = words.counts > 0
    return (
        np.delete(hashes, text_offsets[1:][has_words] - 1).astype(np.int64),
        np.diff(text_offsets) - has_words,
    )


def _count_trigrams(batches: Slices, language_count: int) -> Slices:
    counts = np.zeros(language_count * _TRIGRAM_BUCKETS, np.int64)
    for batch in batches:
        trigrams, lengths = _hash_trigrams(batch["text"])
        np.add.at(
            counts,
            np.repeat(batch["language"].to_numpy(), lengths) * _TRIGRAM_BUCKETS
            + trigrams,
            1,
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})
