"""Tests for Parquet compression of stored tables. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.builders import append, list_parquet_files, make_raw_json_row
from tillhouse.sources.tables import staged


def get_compression_codecs(location):
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_parquet_files(location.path)
    }


@pytest.mark.parametrize(("setting", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_appended_staged_and_rewritten_files_use_zstd_unless_overridden(
    configure, warehouse, setting, codec
):
    if setting:
        configure("spark.sql.parquet.compression.codec", setting)
    append(warehouse, "products_raw", make_raw_json_row(1, sku="A"))
    raw_table = warehouse.raw("products_raw")
    with staged(
        warehouse.root / "ops/staging/copy", raw_table.schema, raw_table.read
    ) as staged_df:
        assert (
            get_compression_codecs(raw_table.location)
            == get_compression_codecs(warehouse.root / "ops")
            == {codec}
        )
        raw_table.rewrite(raw_table.parts()[0], staged_df)
    assert get_compression_codecs(raw_table.location) == {codec}
