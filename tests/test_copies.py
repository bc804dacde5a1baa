"""Test that large batches are deduplicated without shuffling rows that have unique keys."""

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, watching_writes
from tillsight.operators.incremental import append_new_keys
from tillsight.sources.stored import Load


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_compares_only_rows_with_duplicate_keys(
    spark, warehouse, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tillsight.operators.copies.TINY_BYTES", 0)
    monkeypatch.setattr("tillsight.operators.copies.BROADCAST_KEYS", broadcast_keys)
    df = spark.range(1010).selectExpr("nullif(id % 1000, 3) AS key", "id = 5 AS odd")
    plans = []
    with watching_writes(
        lambda written_df: plans.append(get_physical_plan(written_df))
    ):
        stored_df = append_new_keys(warehouse.table("log"), df, ["key"], Load(1))
    assert (
        collect_sorted_rows(stored_df) == collect_sorted_rows(df.distinct())
        and stored_df.count() == 1001
    )
    assert ("LeftAnti, BuildRight" in plans[-1]) == bool(broadcast_keys)
