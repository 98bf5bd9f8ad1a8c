"""Test the corpus jobs on the sample tables against SQL definitions, brute-force results or held-out labels."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, get_sample_data_dir
from tests.llm.test_pii import plain_spans
from tests.llm.test_simhash import brute_force_components, plain_fingerprint
from tests.llm.test_token_counts import reference_token_counts
from tillhouse.definitions import SqlDefinitions
from tillhouse.llm import jobs
from tillhouse.llm.pii_patterns import PATTERN_KINDS

DATA_DIR = get_sample_data_dir("sf0.01")


def column(table_name, key_col, value_col):
    table = pq.read_table(Path(DATA_DIR, f"{table_name}.parquet")).sort_by(key_col)
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts():
    return column("documents", "doc_id", "text")


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.repeated_passages])
def test_job_matches_sql_definition(spark, job):
    assert_matches_sql(
        job(spark, DATA_DIR), SqlDefinitions().statement(job.__name__), DATA_DIR
    )


def test_embedding_neighbours_meet_recall_target(spark):
    vectors = column("embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    nearest = {
        q: ids[np.argsort(np.linalg.norm(matrix - vectors[q], axis=1))[1:11]]
        for q in ids[ids % 100 == 0]
    }
    result_df = jobs.embedding_neighbours(spark, DATA_DIR)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sum(
        row.vec_id in nearest[row.query_id] for row in result_df.collect()
    ) >= 0.9 * 10 * len(nearest)


def test_simhash_groups_match_brute_force(spark, texts):
    ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    groups = zip(
        ids, fingerprints, brute_force_components(fingerprints, 2), strict=True
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[min_index])
        for doc_id, fingerprint, min_index in groups
    ]
    assert jobs.simhash_groups(spark, DATA_DIR).sort("doc_id").collect() == expected


def test_toxicity_precision_and_recall_on_held_out_labels(spark, texts):
    labels = column("labels", "doc_id", "toxic")
    rows = sorted(jobs.toxicity_scores(spark, DATA_DIR).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts
    ]
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 2 * false_negatives and true_positives >= 10 * false_positives
    )


def test_pii_spans_match_reference(spark, texts):
    for row in jobs.personal_data(spark, DATA_DIR).collect():
        base_spans = plain_spans(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert row[1:5] == tuple(
            sum(kind == pattern_kind for kind, *_ in base_spans)
            for pattern_kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == expected_spans
        assert not row.spans or any(map(str.isdigit, texts[row.doc_id]))


def test_token_counts_match_reference(spark, texts):
    counts = dict(zip(texts, reference_token_counts(texts.values()), strict=True))
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert sorted(jobs.document_token_counts(spark, DATA_DIR).collect()) == expected


def test_identifies_languages_of_pages_and_documents_with_held_out_labels(
    spark, tmp_path
):
    docs, pages = (
        jobs.read_table(spark, DATA_DIR, name) for name in ("documents", "pages")
    )
    docs = docs.selectExpr(
        "doc_id", "text", "source", "IF(hash(text) > 0, lang, NULL) AS lang"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    labels = column("documents", "doc_id", "lang")
    rows = jobs.corpus_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(labels) + pages.count()
    assert (
        np.mean([row.lang == labels.get(row.doc_id, row.declared) for row in rows])
        > 0.99
    )


def test_detects_licenses_iff_text_has_license_keyword(spark, texts):
    for row in jobs.document_licenses(spark, DATA_DIR).collect():
        assert bool(row.licenses) == any(
            term in texts[row.doc_id] for term in ("License", "All rights reserved.")
        )
