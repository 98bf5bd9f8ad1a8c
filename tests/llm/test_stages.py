"""Tests for the stage runner: persisted results, checkpoint cleanup and resuming after a failure."""

from pathlib import Path

import pytest

from tests.llm.corpus import create_documents_df
from tillhouse.llm.stages import count_rows_by_stage, run_stages, store_stages
from tillhouse.session import CHECKPOINT_SETTING, materialize


def with_text(spark, docs, data_dir):
    return materialize(docs).dropna()


def twice(spark, docs, data_dir):
    return materialize(docs.union(docs))


def failing(spark, docs, data_dir):
    return materialize(docs).selectExpr(
        "doc_id", "string(raise_error('stopped')) AS text"
    )


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the paths added to the checkpoint directory since the test began."""
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    return lambda: set(checkpoint_dir.iterdir()) - existing_paths


@pytest.fixture
def data_dir(spark, tmp_path):
    create_documents_df(spark, ["one", None, "three"]).write.parquet(
        str(tmp_path / "corpus/documents.parquet")
    )
    return str(tmp_path / "corpus")


def test_only_final_checkpoint_is_retained(spark, data_dir, new_scratch):
    result_df = run_stages(
        spark, [("with_text", with_text), ("twice", twice)], data_dir
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 0, 2, 2]
    assert len(new_scratch()) == 1


def test_document_count_is_null_without_doc_id_column(spark):
    assert count_rows_by_stage(
        {"documents": create_documents_df(spark, ["one"]), "batches": spark.range(2)}
    ).collect() == [
        ("documents", 1, 1),
        ("batches", 2, None),
    ]


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, data_dir, new_scratch, tmp_path
):
    output_dir = str(tmp_path / "output")
    with pytest.raises(Exception, match="stopped"):
        store_stages(
            spark, [("with_text", with_text), ("twice", failing)], data_dir, output_dir
        )
    results = store_stages(
        spark, [("with_text", failing), ("twice", twice)], data_dir, output_dir
    )
    assert count_rows_by_stage(results).collect() == [
        ("documents", 3, 3),
        ("with_text", 2, 2),
        ("twice", 4, 2),
    ]
    assert not new_scratch()
    with pytest.raises(ValueError, match="other stages"):
        store_stages(spark, [("twice", twice)], data_dir, output_dir)
