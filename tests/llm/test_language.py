"""Test language identification on synthetic languages that all share the word "hotel"."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tillhouse.llm.language import (
    extract_declared_language,
    identify_languages,
    filter_known_languages,
    extract_visible_text,
)
from tillhouse.llm.language_model import fit_language_model

SYLLABLES = {
    "de": "sch ung ei ber zu ö",
    "en": "th ing wh ly ed ea",
    "fr": "eau oi qu é ais ç",
}
SCHEMA = "doc_id long, text string, lang string, url string, declared string"


def random_sentence(rng, lang, n_words=30):
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
        )
        + " hotel"
    )


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, random_sentence(rng, lang), lang, None, None)
        for lang in SYLLABLES
        for _ in range(80)
    ]
    return fit_language_model(
        table(spark, [*rows, (1, None, "en", None, None), (2, "x", None, None, None)]),
        50,
    )


def test_metadata_determines_language_of_short_text_but_not_long_text(
    spark, configure, model
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)
    hosts = {"de": "news.alpha.com", "en": "www.beta.com", "fr": "gamma.fr"}
    base_rows = [
        (None, random_sentence(rng, lang), lang, f"https://{hosts[lang]}/x", lang)
        for lang in hosts
        for _ in range(40)
    ]
    cases = [
        ("Hotel", "de", "http://user@NEWS.alpha.com:80/?q=a.fr", None),
        ("Hotel", "en", "https://new.beta.com", None),
        ("Hotel", "fr", "https://never-seen.fr/page", "xx"),
        ("Hotel", "de", None, "de-AT"),
        ("Hotel", "en", "not a url", "EN"),
        (random_sentence(rng, "en", 20_000), "en", "https://gamma.fr", "fr"),
    ]
    docs = table(
        spark, base_rows + [(doc_id, *case) for doc_id, case in enumerate(cases)]
    )
    rows = (
        identify_languages(docs, model, col("url"), col("declared"))
        .drop("text")
        .collect()
    )
    assert len(rows) == 126 and [row.language.code for row in rows] == [
        row.lang for row in rows
    ]
    assert len({row.language.by_text for row in rows if row.doc_id in range(5)}) == 1
    assert all(0.8 < row.language.confidence <= 1 for row in rows)


def test_language_declared_by_all_pages_gives_low_confidence(spark, model):
    rng = random.Random(3)
    rows = [
        (None, random_sentence(rng, lang), lang, None, "en")
        for lang in SYLLABLES
        for _ in range(60)
    ]
    result_df = identify_languages(
        table(spark, [*rows, (1, "hotel", None, None, "en")]),
        model,
        declared=col("declared"),
    )
    assert result_df.filter("doc_id = 1").first().language.confidence < 0.5


def test_drops_texts_with_no_known_language(spark, model):
    rng = random.Random(4)
    french = (1, random_sentence(rng, "fr"), "en", "src", None)
    rejected = [
        (2, text, "en", "src", None)
        for text in (None, "", "12 … 34!", "Съешь же ещё этих мягких булок")
    ]
    docs = table(
        spark,
        [
            french,
            french,
            (None, random_sentence(rng, "de"), None, None, None),
            *rejected,
        ],
    )
    docs = with_conflicting_columns(
        docs, "row", "language", "_language", "_result", "weights", "trigrams"
    )
    filtered_df = filter_known_languages(docs, model, col("url"))
    rows = filtered_df.sort("doc_id").collect()
    assert filtered_df.columns == docs.columns and [
        (r.doc_id, r.lang) for r in rows
    ] == [(None, "de"), (1, "fr"), (1, "fr")]
    assert_conflicting_columns_preserved(rows)


def test_empty_and_unlabelled_tables(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    unlabelled_df = table(
        spark, [(1, "hotel", None, None, None), (2, None, None, None, None)]
    )
    empty_model = fit_language_model(unlabelled_df)
    assert [
        row.language.code
        for row in identify_languages(unlabelled_df, empty_model).collect()
    ] == ["und", "und"]
    assert [
        row.doc_id
        for row in filter_known_languages(unlabelled_df, empty_model).collect()
    ] == [1]


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        (
            '<HTML class=a lang="fr-CA"><script>var p="</p>"</script><!-- <b> --><p>Un&nbsp;mot</p><nav>Menu</nav>',
        ),
        ("<meta content=de http-equiv='Content-Language'>Wort <style>p{",),
        ("<p lang=en>word",),
        (None,),
    ]
    html = col("html")
    rows = (
        spark.createDataFrame(pages, "html string")
        .select(extract_declared_language(html), extract_visible_text(html))
        .collect()
    )
    actual = [(tag, text and text.split()) for tag, text in rows]
    assert actual == [
        ("fr-CA", ["Un", "mot"]),
        ("de", ["Wort"]),
        (None, ["word"]),
        (None, None),
    ]


def test_heavily_duplicated_text_does_not_skew_language_model(spark):
    rng = random.Random(5)
    docs = table(
        spark,
        [
            (n, random_sentence(rng, lang), lang, None, None)
            for lang in SYLLABLES
            for n in range(20)
        ],
    )
    duplicates_df = spark.range(200_000).selectExpr(
        "id", "repeat('oui ', 20)", "'fr'", "NULL", "NULL"
    )
    filtered_df = filter_known_languages(
        docs, fit_language_model(docs.union(duplicates_df))
    )
    assert sorted(filtered_df.collect()) == sorted(docs.collect())
