"""Tests that full-rebuild verification joins only keys and digests but detects wrong values."""

import pytest
from pyspark.sql.functions import col

from tests.support import attempt, make_fee_line, write_tables
from tillsight.operators.joins import lookup_join
from tillsight.operators.reconcile import find_mismatched_tables
from tillsight.plans.tiers import definitions, verification
from tillsight.plans.tiers.refresh import TIER_TABLES, TierPipeline
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse

WIDE_TABLES = list(TIER_TABLES)[:3]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        merchants=[{"merchant_id": i, "mcc": str(i)} for i in (1, 2)],
        payment_products=[{"product_id": 1}],
        authorisations=[attempt(str(i), i, card_scheme=str(i)) for i in (1, 2, 2)],
        fee_lines=[make_fee_line(str(i), str(i), merchant_id=3 - i) for i in (1, 2)],
    )
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark)
    TierPipeline(warehouse, tables).refresh()
    return warehouse, tables


def test_only_keys_and_digests_are_joined(built, monkeypatch):
    column_counts = []

    def lookup_join_spy(facts, dimension, *args, **kwargs):
        column_counts.extend([len(facts.columns), len(dimension.columns)])
        return lookup_join(facts, dimension, *args, **kwargs)

    for module in (definitions, verification):
        monkeypatch.setattr(module, "lookup_join", lookup_join_spy)
    TierPipeline(*built).verify()
    assert max(column_counts) <= 4


@pytest.mark.parametrize("column", ["mcc", "card_scheme", "auth_id", "merchant_id"])
def test_detects_values_swapped_between_rows(built, column):
    warehouse, tables = built
    tier_dfs = [warehouse.table(name).read() for name in TIER_TABLES]
    swapped_value = (3 - col(column).cast("long")).cast(
        dict(tier_dfs[0].dtypes)[column]
    )
    tier_dfs[:3] = [df.withColumn(column, swapped_value) for df in tier_dfs[:3]]
    pairs = verification.build_comparison_pairs(tables, *tier_dfs)[:2]
    tier_dfs[0] = warehouse.table(WIDE_TABLES[0]).read()
    pairs.append(verification.build_comparison_pairs(tables, *tier_dfs)[2])
    assert find_mismatched_tables(dict(zip(WIDE_TABLES, pairs))) == WIDE_TABLES
