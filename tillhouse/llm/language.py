"""Bayesian language identification that combines a document's text with its source metadata.

    P(language | all)  ~  P(text | language) * P(declared language | language) * P(language | host, domain, suffix)

The last two factors are estimated from the corpus itself, in one grouped aggregation of the per-row text likelihoods,
so a declared language is weighted by the observed accuracy of declarations. Priors are smoothed hierarchically, from
host to domain to suffix to corpus, so a new host under ".fr" starts with a prior that favours French. Each row is
excluded from its own priors (leave-one-out). A long text outweighs the metadata; a short one does not.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    from_json,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.language_model import UNDETERMINED, LanguageModel
from tillhouse.llm.tasks import (
    broadcast_with_code,
    make_text_udf,
    text_or_empty,
    unique_column_name,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

MIN_CONFIDENCE = 0.5

_DOMAIN_LEVELS = ("suffix", "domain", "host")

# The prior accuracy of a declared language, and the weight of each prior in documents. The same pseudocount smooths
# each domain level towards its parent's language distribution.
_PRIOR_TRUST = 0.9
_PRIOR_PSEUDOCOUNT = 5.0


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    address: Column | None = None,
    declared: Column | None = None,
    into: str = "language",
) -> DataFrame:
    """Add the struct column `into`: the predicted language `code`, its `confidence` and the text-only code `by_text`.

    `address` is a URL, host name or source name, and `declared` is a language tag such as "en-GB". Either is ignored
    when omitted or null. Ties are broken by the order of the languages in the model.

    Returns one row per input row, including duplicates and null ids. A null text, or one without letters, is
    `UNDETERMINED` with confidence 0. Long texts are not truncated. Other columns pass through, but an existing
    `into` column is overwritten. An empty input gives an empty result.

    The texts are scanned twice and never materialized. If they are not needed downstream, save a scan by materializing
    the result of `add_language_evidence` without them and passing it to `combine_language_evidence`.
    """
    return combine_language_evidence(
        add_language_evidence(docs_df, model, address, declared, into), model, into
    )


def filter_known_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    address: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep the rows that `identify_languages` confidently assigns to a known language, and set `lang` to its code.

    If the model has no trained languages, only texts without letters are dropped.
    """
    if model.languages == [UNDETERMINED]:
        return docs_df.filter(text_or_empty().rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs_df, "language")
    prediction = col(prediction_col)
    predictions_df = identify_languages(docs_df, model, address, into=prediction_col)
    filtered_df = predictions_df.filter(
        (prediction["code"] != UNDETERMINED)
        & (prediction["confidence"] >= min_confidence)
    )
    return filtered_df.withColumn("lang", prediction["code"]).drop(prediction_col)


def add_language_evidence(
    docs_df: DataFrame,
    model: LanguageModel,
    address: Column | None = None,
    declared: Column | None = None,
    into: str = "language",
) -> DataFrame:
    """Add the struct column `into` with each row's evidence: its text likelihoods, host and declared language."""
    broadcast_model = broadcast_with_code(docs_df.sparkSession, model)
    likelihood_udf = make_text_udf(
        lambda texts: broadcast_model.value.likelihoods(texts),
        "trigrams long, likelihood array<double>",
    )
    address, declared = (
        lower(text_or_empty(lit(None) if c is None else c)) for c in (address, declared)
    )
    host = regexp_extract(
        address, r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    tags = lit([language.lower() for language in model.languages[:-1]]).cast(
        "array<string>"
    )
    declared_index = (
        array_position(tags, regexp_extract(declared, r"^\s*([a-z]+)", 1)).cast("int")
        - 1
    )
    evidence = (
        col(into)
        .withField("host", _empty_to_null(host))
        .withField("declared", declared_index)
    )
    return docs_df.withColumn(into, likelihood_udf("text")).withColumn(into, evidence)


def combine_language_evidence(
    df: DataFrame, model: LanguageModel, into: str = "language"
) -> DataFrame:
    """Convert the column added by `add_language_evidence` into the prediction described in `identify_languages`."""
    language_count = len(model.languages)
    evidence_df = df.select(struct("*").alias("row"), f"{into}.*")
    observations_df = evidence_df.filter("trigrams > 0").withColumnRenamed(
        "likelihood", "counts"
    )
    counts_df = materialize(
        _sum_counts_by_key(
            observations_df, ["host", "declared"], language_count, "counts"
        )
    )

    # One row per declared language plus a last row for undeclared, so at most language_count**2 values are collected.
    confusion_matrix = np.zeros((language_count, language_count))
    for declared_index, counts in _sum_counts_by_key(
        counts_df, ["declared"], language_count, "counts"
    ).collect():
        confusion_matrix[declared_index] = counts
    prior = _array_literal(
        (confusion_matrix.sum(axis=0) + 1) / (confusion_matrix.sum() + language_count)
    )
    for level in _DOMAIN_LEVELS:
        prior = _smooth_counts(col(f"{level}_counts"), prior)

    weights = _elementwise_product(
        _elementwise_product(
            prior,
            _array_literal(_fit_declaration_model(confusion_matrix))[
                pmod("declared", language_count)
            ],
        ),
        "likelihood",
    )
    weighted_df = lookup(
        evidence_df,
        _aggregate_host_counts(counts_df, language_count),
        "host",
        spread=["trigrams"],
    ).withColumn("weights", weights)

    def predict_language(scores_col: str) -> Column:
        top_language = element_at(
            lit(model.languages),
            array_position(scores_col, array_max(scores_col)).cast("int"),
        )
        return when(col("trigrams") > 0, top_language).otherwise(UNDETERMINED)

    confidence = when(
        col("trigrams") > 0, array_max("weights") / _array_sum(col("weights"))
    ).otherwise(0.0)
    code = predict_language("weights")
    by_text = predict_language("likelihood")
    result_col = unique_column_name(df, "result")
    result = struct(
        code.alias("code"), confidence.alias("confidence"), by_text.alias("by_text")
    )
    return (
        weighted_df.select("row.*", result.alias(result_col))
        .withColumn(into, col(result_col))
        .drop(result_col)
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language tag of the <html> element, falling back to the Content-Language <meta> tag, then null."""
    root_pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
    meta_pattern = (
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
    )
    return coalesce(
        *(
            _empty_to_null(regexp_extract(html, pattern, 1))
            for pattern in (root_pattern, meta_pattern)
        )
    )


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments and entities from a page, along with its scripts, styles, navigation and footers."""
    boilerplate_pattern = r"(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    return regexp_replace(
        html, rf"(?is)<(?:{boilerplate_pattern}|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;", " "
    )


def _empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def _array_literal(values: np.ndarray) -> Column:
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _elementwise_product(left: Column, right: Column | str) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _sum_counts_by_key(
    df: DataFrame, keys: list[str], language_count: int, output_col: str
) -> DataFrame:
    """Sum `counts` element-wise by `keys`. Partial aggregation reduces a skewed host to one row per task."""
    return df.groupBy(keys).agg(
        array(*(F.sum(col("counts")[i]) for i in range(language_count))).alias(
            output_col
        )
    )


def _aggregate_host_counts(counts_df: DataFrame, language_count: int) -> DataFrame:
    """Return each host's expected document counts per language at the host, domain and suffix levels."""
    domain = regexp_extract(
        "host",
        r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z]+))$",
        1,
    )
    suffix = regexp_extract("host", r"\.([a-z]+)$", 1)
    counts_df = counts_df.filter("host IS NOT NULL").withColumns(
        {"domain": _empty_to_null(domain), "suffix": _empty_to_null(suffix)}
    )
    hosts_df = _sum_counts_by_key(
        counts_df, list(_DOMAIN_LEVELS), language_count, "host_counts"
    )
    for level in ("domain", "suffix"):
        hosts_df = lookup(
            hosts_df,
            _sum_counts_by_key(counts_df, [level], language_count, f"{level}_counts"),
            level,
            spread=["host"],
        )
    return materialize(hosts_df.drop("domain", "suffix"))


def _smooth_counts(counts: Column, parent_prior: Column) -> Column:
    """Return the leave-one-out Dirichlet posterior mean of a level's languages, or `parent_prior` if `counts` is null."""
    leave_one_out_counts = zip_with(
        coalesce(counts, "likelihood"),
        "likelihood",
        lambda count, likelihood: greatest(count - likelihood, lit(0)),
    )
    total_weight = greatest(_array_sum(counts) - 1, lit(0)) + _PRIOR_PSEUDOCOUNT
    return zip_with(
        leave_one_out_counts,
        parent_prior,
        lambda count, prior: (count + _PRIOR_PSEUDOCOUNT * prior) / total_weight,
    )


def _fit_declaration_model(confusion_matrix: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language), with one row per declared language and a last row of ones for undeclared."""
    known_language_count = len(confusion_matrix) - 1
    prior = _PRIOR_TRUST * np.eye(known_language_count, len(confusion_matrix)) + (
        1 - _PRIOR_TRUST
    ) / max(known_language_count, 1)
    counts = confusion_matrix[:-1] + _PRIOR_PSEUDOCOUNT * prior
    return np.vstack([counts / counts.sum(axis=0), np.ones(len(confusion_matrix))])
