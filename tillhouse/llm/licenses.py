"""Sentence-based licence detection (German, Manabe and Inoue, 2010) using native Spark expressions.

Each text is split into sentences, which are normalised and labelled with the name of the licence sentence pattern
they match, if any. The label sequence is then matched against the ordered rules. No shuffle or Python worker is needed.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillhouse.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from tillhouse.llm.tasks import text_or_empty, unique_column_name
from tillhouse.operators.frames import any_of, with_column_evaluated_once

# Sentence boundaries: a full stop (except in "v. 2"), a colon at the end of a line, a line with no words, or a line
# that starts a licence or copyright notice. Other line breaks are treated as line wrapping.
_SENTENCE_END = r"""\.(?<!\b[vV]\.)["')]*\s|:[ \r]*\n|\n(?=[^\w\n]*+(?:\n|Copyright|SPDX|Licen[sc]ed|Released|All [rR]ights))"""

# (pattern, replacement) pairs, applied in order to each lower-cased sentence.
_NORMALISATION_RULES = [
    (r"(?<=\d)\+", " or later"),
    (r"[^a-z0-9]+", " "),
    ("licenc", "licens"),
    (r"(?: |(?<=gpl))v(?:er)? ?(?=\d)", " version "),
]

_UNMATCHED_SENTENCE = ""
_MATCHES_SCHEMA = "array<struct<license: string, category: string>>"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add the sorted `licenses` detected in `text` and their most restrictive `license_category`.

    Also adds `license_sentences` as evidence: the index, pattern name and normalised text of each matched sentence.
    Every pattern in `patterns` must contain one of `keywords`.

    Returns one row per input row, including null ids and duplicates. Null or empty texts and texts with no detected
    licence get an empty array and the category "none". Long texts are not truncated. Existing columns are preserved
    unless an output column overwrites them. Empty input returns an empty DataFrame.
    """
    sentences_col = unique_column_name(docs, "sentences")
    matches_col = unique_column_name(docs, "found")
    classified_df = with_column_evaluated_once(
        docs, sentences_col, _classify_sentences(text_or_empty(), patterns, keywords)
    )
    evidence = F.filter(
        sentences_col, lambda sentence: sentence["name"] != _UNMATCHED_SENTENCE
    )
    matches = when(
        size(evidence) > 0, _match_rules(col(sentences_col)["name"], rules)
    ).otherwise(array().cast(_MATCHES_SCHEMA))
    strictest_category = get(
        array_intersect(lit(list(CATEGORIES)), col(matches_col)["category"]), 0
    )
    return (
        with_column_evaluated_once(classified_df, matches_col, matches)
        .withColumn("licenses", sort_array(array_distinct(col(matches_col)["license"])))
        .withColumn("license_category", coalesce(strictest_category, lit("none")))
        .withColumn("license_sentences", evidence)
        .drop(sentences_col, matches_col)
    )


def _classify_sentences(
    text: Column, patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Return a (number, name, wording) struct per sentence, skipping fragments with no words, such as list numbers."""

    def has_keyword(lowercased: Column) -> Column:
        return any_of(lowercased.contains(keyword) for keyword in keywords)

    def normalise(lowercased: Column) -> Column:
        normalised = reduce(
            lambda acc, rule: regexp_replace(acc, *rule),
            _NORMALISATION_RULES,
            lowercased,
        )
        return when(has_keyword(lowercased), trim(normalised))

    def classify(sentence: Column, index: Column) -> Column:
        label = when(sentence.isNull(), _UNMATCHED_SENTENCE)
        for pattern_name, pattern in patterns.items():
            label = label.when(sentence.rlike(rf"\b(?:{pattern})\b"), pattern_name)
        return struct(
            index.alias("number"),
            label.otherwise(_UNMATCHED_SENTENCE).alias("name"),
            sentence.alias("wording"),
        )

    fragments = when(
        exists(array(lower(text)), has_keyword), split(text, _SENTENCE_END)
    ).otherwise(array())
    sentences = transform(
        F.filter(fragments, lambda x: x.rlike(r"\p{L}{2}")), lambda x: lower(x)
    )
    return transform(transform(sentences, normalise), classify)


def _match_rules(labels: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the concatenated sentence labels, masking each match so later rules skip it."""
    rules_json = json.dumps(
        [{**rule._asdict(), **_compiled(rule.sentences.split())} for rule in rules]
    )
    rules_array = from_json(
        lit(rules_json),
        "array<struct<license: string, category: string, key: string, regex: string>>",
    )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(
            acc["rest"], rule["regex"], lit(f"<{_UNMATCHED_SENTENCE}>")
        )
        license_match = struct(
            rule["license"].alias("license"), rule["category"].alias("category")
        )
        is_match = acc["rest"].contains(rule["key"]) & regexp_like(
            acc["rest"], rule["regex"]
        )
        updated_acc = struct(
            remaining.alias("rest"),
            array_append(acc["found"], license_match).alias("found"),
        )
        return when(is_match, updated_acc).otherwise(acc)

    sequence = concat(lit("<"), array_join(labels, "><"), lit(">"))
    return aggregate(
        rules_array,
        struct(sequence.alias("rest"), array().cast(_MATCHES_SCHEMA).alias("found")),
        apply_rule,
    )["found"]


def _compiled(labels: list[str]) -> dict[str, str]:
    """Return a rule's `regex` and its prefilter `key`, the first required sentence label."""
    regex_parts = [
        f"(?:<{re.escape(label.rstrip('?'))}>)" + "?" * label.endswith("?")
        for label in labels
    ]
    return {
        "regex": "".join(regex_parts),
        "key": next(f"<{label}>" for label in labels if not label.endswith("?")),
    }
