"""Test that stored tables compress to near the entropy of their IDs."""

from pathlib import Path

import pytest

from tillsight.sources.layouts import Layout


@pytest.mark.parametrize("layout", [None, Layout("'all'")])
def test_hex_ids_compress_to_about_half_size(spark, warehouse, warehouse_dir, layout):
    warehouse.store(
        "ids", spark.range(20_000).selectExpr("md5(string(id)) AS id"), layout
    )
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse_dir).rglob("*.parquet")
    )
    assert 0 < total_bytes < 0.7 * 32 * 20_000
