"""Test that optimised metric aggregations match the unoptimised results."""

import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.plans.metrics.model import PAYMENTS
from tillsight.sources.raw import open_tables

DIMENSION_SUBSETS = [
    ["fee_type", "acquiring_region"],
    ["auth_month", "payment_channel"],
    [],
]


def test_aggregates_dimension_subsets_in_single_pass(cluster_like, odd_dir):
    tables = open_tables(cluster_like, odd_dir)
    dimensions = DIMENSION_SUBSETS[0] + DIMENSION_SUBSETS[1]
    totals_df = PAYMENTS.totals(
        tables, ["total_fees"], dimensions, subsets=DIMENSION_SUBSETS
    )
    assert get_physical_plan(totals_df).count("partial_sum(") == 1
    for i, subset in enumerate(DIMENSION_SUBSETS):
        expected_df = PAYMENTS.totals(tables, ["total_fees"], subset)
        assert collect_sorted_rows(
            totals_df.filter(f"subset = {i}"), *expected_df.columns
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("metric", ["total_fees", "merchant_count"])
def test_key_filter_preserves_totals_for_selected_keys(spark, odd_dir, metric):
    tables = open_tables(spark, odd_dir)
    keys_df = tables["merchants"].select("merchant_id").filter("merchant_id % 2 = 1")
    filtered_df, expected_df = (
        PAYMENTS.totals(tables, [metric], ["merchant_id"], needed_keys=x).join(
            keys_df, "merchant_id"
        )
        for x in ({"merchants": keys_df}, None)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(expected_df) != []
