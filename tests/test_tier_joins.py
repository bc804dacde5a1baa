"""Tests that loads and merchant updates avoid shuffling or rejoining most wide tier rows."""

import pytest

from tests.support import (
    attempt,
    make_fee_line,
    get_physical_plan,
    collect_sorted_rows,
    stopping_before_commit_of,
)
from tillsight.operators.changes import with_keys, without_keys
from tillsight.operators.joins import lookup_join
from tillsight.plans.tiers import definitions
from tillsight.plans.tiers.refresh import TierPipeline
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse


def test_filtering_by_small_key_set_avoids_shuffle(cluster_like):
    df = cluster_like.range(4)
    keys = cluster_like.range(1, 3)
    for key_filter, expected in (
        (with_keys, [(1,), (2,)]),
        (without_keys, [(0,), (3,)]),
    ):
        filtered_df = key_filter(df, keys, "id")
        assert (
            "hashpartitioning" not in get_physical_plan(filtered_df)
            and collect_sorted_rows(filtered_df) == expected
        )


def test_sized_join_derives_partition_count_from_input_size(cluster_like, monkeypatch):
    monkeypatch.setattr("tillsight.sources.sizing.TASK_INPUT_BYTES", 1000)
    facts = cluster_like.range(2000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    dimension = cluster_like.range(500).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(
        facts, dimension, "key", spread_by="id", how="left", sized=True
    )
    assert joined.rdd.getNumPartitions() == 20
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(dimension, "key", "left")
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_refresh_applies_fee_and_auth_merchant_changes_incrementally(
    cluster_like, warehouse_dir, tables_of, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tillsight.operators.joins.BROADCAST_KEYS", broadcast_keys)
    ids = [1, 2, 3, None]
    data_dir = tables_of(
        merchants=[{"merchant_id": i, "mcc": str(i)} for i in ids[:3]],
        payment_products=[{"product_id": 1}],
        authorisations=[
            *(attempt(str(i), i) for i in ids),
            attempt("x", payment_product_id=9),
        ],
        fee_lines=[
            make_fee_line(f"{a} {b}", str(a), merchant_id=b)
            for a in [*ids, "x"]
            for b in ids
        ],
    )
    source = open_tables(cluster_like, data_dir)
    warehouse = Warehouse(cluster_like, warehouse_dir)
    initial_tables, updated_tables = (
        source.replacing(
            merchants=source["merchants"].filter(f"merchant_id != {excluded_id}")
        )
        for excluded_id in (2, 3)
    )
    with stopping_before_commit_of("fact_transactions"):
        TierPipeline(warehouse, initial_tables).refresh()
    fee_lines, fact = map(warehouse.table, ("enriched_fee_lines", "fact_transactions"))
    for tables in (initial_tables, updated_tables):
        TierPipeline(warehouse, tables).refresh()
        assert collect_sorted_rows(fee_lines.read()) == collect_sorted_rows(
            definitions.build_enriched_fee_lines(tables)
        )
        assert collect_sorted_rows(fact.read()) == collect_sorted_rows(
            definitions.build_transaction_fact_from_raw(tables)
        )
    rejoined_df = warehouse.table("fact_transactions_last_joined").read()
    assert collect_sorted_rows(rejoined_df, "fee_line_id") == [("1 3",), ("3 1",)]
