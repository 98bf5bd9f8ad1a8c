"""Stage-by-stage tests for the corpus pipeline, using sample documents with injected test cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, inline

import corpus_pipeline
from tests.comparison import get_sample_data_dir
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.jobs import read_table
from tillhouse.session import materialize


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.001")


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    sample_df = read_table(spark, data_dir, "documents")
    words = " ".join(
        row.text for row in sample_df.filter("lang = 'en'").sort("doc_id").collect()
    ).split()
    words = [word for word in reversed(words) if word.isalpha() and word.islower()]
    text_a, text_b, text_c, text_d = (" ".join(words[start::4]) for start in range(4))
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    # The email address is synthetic.
    texts = [
        None,
        "",
        "1234",
        text_a,
        text_a.upper(),
        text_a + " the",
        f"{text_b} {benchmark_text}",
        f"{text_c} ann@example.org",
    ]
    injected_rows = [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    injected_rows += [injected_rows[-1], (None, text_d, "de", "elsewhere", 0)]
    docs = with_conflicting_columns(
        sample_df.union(
            spark.createDataFrame(injected_rows, sample_df.schema).coalesce(1)
        )
    )

    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        rows = docs.filter("doc_id >= 1000 OR doc_id IS NULL").sort("doc_id").collect()
        ids_by_stage.append([row.doc_id for row in rows])
    assert ids_by_stage[0] == [None, 1003, 1004, 1005, 1006, 1007, 1007]
    assert ids_by_stage[1:] == [
        [None, 1003, 1006, 1007],
        [None, 1003, 1007],
        [None, 1003, 1007],
    ]
    expected_texts = [text_d, text_a, f"{text_c} <EMAIL>"]
    assert [(row.text, row.lang, row.n_chars) for row in rows] == [
        (text, "en", len(text)) for text in expected_texts
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter(
        col("token_start") == 0
    )
    assert Counter(packed_df.select("doc_id").collect()) == Counter(
        docs.select("doc_id").collect()
    )
    sequences_df = corpus_pipeline.filled_batches(spark, docs, data_dir).select(
        inline("sequences")
    )
    assert Counter(
        sequences_df.filter("token_start = 0").select("doc_id", "n_tokens").collect()
    ) == Counter(packed_df.select("doc_id", "n_tokens").collect())
    assert docs.count() > 0.7 * sample_df.count()


def test_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
