"""Test running corpus jobs from the command line."""

from pathlib import Path

import pytest

from tests.llm.corpus import create_documents_df
from tillhouse.llm.cli import main
from tillhouse.session import CHECKPOINT_SETTING


def test_job_writes_output_cleans_up_checkpoints_and_does_not_overwrite(
    spark, tmp_path
):
    create_documents_df(spark, ["one two three", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    output_dir = str(tmp_path / "batches")
    paths_before = set(checkpoint_dir.iterdir())
    argv = ["training_batches", str(tmp_path), "--output", output_dir]
    main(argv)
    with pytest.raises(Exception, match="already exists"):
        main(argv)
    assert sorted(
        spark.read.parquet(output_dir).select("doc_id", "n_tokens").collect()
    ) == [(0, 3), (1, 0)]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["read_table", "anywhere"])
    assert "document_licenses" in capsys.readouterr().err
