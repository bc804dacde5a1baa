"""Tests that physical plans retain the optimisations needed for large tables."""

import re

from tests.support import get_physical_plan
from tillsight.plans.metrics.requests import metric_drill_across
from tillsight.plans.reports.volume import (
    peer_group_pair_counts,
    top_categories_per_region,
)
from tillsight.plans.telemetry.events import telemetry_flatten_events
from tillsight.plans.tiers.definitions import build_enriched_fee_lines
from tillsight.sources.raw import open_tables


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster_like, small_dir):
    plan = get_physical_plan(top_categories_per_region(cluster_like, small_dir))
    (scan,) = re.findall(r"FileScan parquet \[auth_id.*", plan)
    assert "(auth_result,Approved)" in scan
    assert re.findall(r"(\w+)#", scan.split("]")[0]) == [
        "auth_id",
        "merchant_id",
        "auth_amount",
        "auth_result",
    ]


def test_metrics_at_three_grains_scan_each_table_once(cluster_like, small_dir):
    plan = get_physical_plan(metric_drill_across(cluster_like, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 5)


def test_fee_join_reuses_deduplication_shuffle(cluster_like, small_dir):
    plan = get_physical_plan(
        build_enriched_fee_lines(open_tables(cluster_like, small_dir))
    )
    assert plan.count("Exchange hashpartitioning(auth_id") == 2


def test_peers_are_counted_without_a_self_join(cluster_like, small_dir):
    assert (
        get_physical_plan(peer_group_pair_counts(cluster_like, small_dir)).count("Join")
        == 1
    )


def test_each_payload_is_parsed_once(cluster_like, small_dir):
    assert (
        get_physical_plan(telemetry_flatten_events(cluster_like, small_dir)).count(
            "parseJson"
        )
        == 1
    )
