"""Tests that metrics aggregate at their own grain and respect access policies."""

from decimal import Decimal

import pytest

from tests.support import attempt, make_fee_line, collect_sorted_rows, write_tables
from tillsight.operators.metrics import (
    Dimension,
    Entity,
    Fact,
    FanOutError,
    Metric,
    MetricModel,
    UnknownNameError,
)
from tillsight.plans.fees.fanout import fanout_audit
from tillsight.plans.governance.access import (
    CONTACT_MASK,
    REGION_POLICY,
    standard_policies,
)
from tillsight.plans.governance.samples import governed_feedback_sample
from tillsight.plans.metrics.model import PAYMENTS
from tillsight.sources.policies import MaskPolicy
from tillsight.sources.raw import open_tables

TOTAL_METRICS = ["merchant_count", "attempt count", "TPV", "total_fees", "our revenue"]


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        merchants=[
            {"merchant_id": 1, "acquiring_region": "Southern Europe"},
            {"merchant_id": 2, "acquiring_region": "Benelux"},
            {"merchant_id": 3, "acquiring_region": "Southern Europe"},
        ],
        authorisations=[
            attempt("a", amount="100"),
            attempt("a", amount="100"),
            attempt("b", amount="50", result="Declined"),
            attempt("c", 2, amount="200"),
            attempt("d", 404, amount="7"),
        ],
        fee_lines=[
            make_fee_line("1", "a", "0.2", "Pass-through"),
            make_fee_line("2", "a", "0.1", "Pass-through"),
            make_fee_line("3", "a", "0.3"),
            make_fee_line("4", "c", "0.6"),
            make_fee_line("5", "gone", "5"),
        ],
        # The email address is synthetic test data.
        merchant_feedback=[
            {"feedback_id": "f", "merchant_id": 1, "contact_email": "jo@x.example"}
        ],
    )


@pytest.fixture
def tables(spark, ledger_dir):
    return open_tables(spark, ledger_dir)


def test_grouped_metrics_sum_to_grand_total(tables):
    (total,) = collect_sorted_rows(PAYMENTS.query(tables, TOTAL_METRICS))
    assert total == (3, 4, 307, Decimal("6.2"), Decimal("5.9"))
    regions = collect_sorted_rows(PAYMENTS.query(tables, TOTAL_METRICS, ["REGION"]))
    assert regions[1] == ("Southern Europe", 2, 2, 100, Decimal("0.6"), Decimal("0.3"))
    assert tuple(map(sum, list(zip(*regions))[1:])) == total


def test_fanout_audit_reports_volume_inflation_from_fee_line_join(spark, ledger_dir):
    audit = collect_sorted_rows(
        fanout_audit(spark, ledger_dir), "acquiring_region", "inflation_ratio"
    )
    assert audit == [("Benelux", 1), ("Southern Europe", 3)]


def test_filters_accept_any_reachable_dimension(tables):
    filters = {
        "region": lambda region: region == "Southern Europe",
        "fee category": lambda category: category == "Pass-through",
    }
    assert collect_sorted_rows(
        PAYMENTS.query(tables, ["gross fees"], where=filters)
    ) == [(Decimal("0.3"),)]


def test_query_rejects_fanout_and_unknown_names(tables):
    with pytest.raises(FanOutError, match="processed_volume by fee_type"):
        PAYMENTS.query(tables, ["total_fees", "volume"], ["fee type"])
    with pytest.raises(FanOutError):
        PAYMENTS.query(
            tables, ["merchant_count"], where={"month": lambda month: month.isNull()}
        )
    with pytest.raises(UnknownNameError, match="profit"):
        PAYMENTS.query(tables, ["profit"])


def test_fact_tables_with_shared_parent_do_not_fan_out(tables):
    foreign_keys = {"merchants": "merchant_id"}
    model = MetricModel(
        [
            Entity("merchants", "merchant_id"),
            Entity("fee_lines", "fee_line_id", foreign_keys),
            Entity("merchant_feedback", "feedback_id", foreign_keys),
        ],
        [Dimension("region", "merchants", "acquiring_region")],
        [
            Metric("lines", Fact("line", "fee_lines", "1")),
            Metric("comments", Fact("comment", "merchant_feedback", "1")),
            Metric("accounts", Fact("account", "merchants", "1")),
        ],
    )
    result_df = model.query(tables, ["lines", "comments", "accounts"], ["region"])
    assert collect_sorted_rows(result_df) == [
        ("Benelux", 0, 0, 1),
        ("Southern Europe", 5, 1, 2),
    ]


def test_ambiguous_models_are_rejected():
    parents = {"a": {"b": "k", "c": "k"}, "b": {"c": "k"}, "c": {}}
    entities = [
        Entity(table, "k", foreign_keys) for table, foreign_keys in parents.items()
    ]
    with pytest.raises(ValueError, match="more than one path"):
        MetricModel(entities, [], [])
    with pytest.raises(ValueError, match="would mean both"):
        MetricModel(
            [],
            [Dimension("size", "a", "1"), Dimension("tier", "a", "2", ("Size",))],
            [],
        )


def test_row_policies_apply_to_grand_totals(tables, warehouse):
    policies = standard_policies(warehouse)
    manager, analyst = (
        policies.as_role(tables, r) for r in ("SOUTHERN_EUROPE_MANAGER", "ANALYST")
    )
    assert collect_sorted_rows(PAYMENTS.query(manager, TOTAL_METRICS)) == [
        (2, 2, 100, Decimal("0.6"), Decimal("0.3"))
    ]
    assert collect_sorted_rows(
        PAYMENTS.query(manager, ["total_fees"], ["channel"])
    ) == [(None, Decimal("0.6"))]
    assert collect_sorted_rows(
        PAYMENTS.query(analyst, ["attempt count", "total_fees"])
    ) == [(0, None)]
    assert manager.replacing(fee_lines=tables["fee_lines"]).hides_rows_of("merchants")
    assert manager.replacing(merchants=tables["merchants"])["merchants"].count() == 2


def test_policies_attach_idempotently_and_can_be_listed(warehouse):
    assert warehouse.policies.attach(REGION_POLICY) == [REGION_POLICY]
    registry = warehouse.policies
    assert registry.attach(REGION_POLICY, CONTACT_MASK) == [CONTACT_MASK]
    assert collect_sorted_rows(
        registry.listing(), "policy_kind", "table_name", "column_name"
    ) == [
        ("column_mask", "merchant_feedback", "contact_email"),
        ("row_policy", "merchants", "acquiring_region"),
    ]
    assert [registry.detach(CONTACT_MASK) for _ in range(2)] == [True, False]


def test_views_and_exports_inherit_column_mask(spark, ledger_dir, warehouse):
    tables = open_tables(spark.newSession(), ledger_dir)
    analyst = standard_policies(warehouse).as_role(tables, "ANALYST")
    analyst.create_views("merchant_feedback")
    exported_df = warehouse.store(
        "export", tables.spark.sql("SELECT * FROM merchant_feedback")
    )
    assert collect_sorted_rows(exported_df, "contact_email") == [("****@x.example",)]
    assert analyst["merchant_feedback"].filter("contact_email LIKE 'jo%'").count() == 0
    assert collect_sorted_rows(tables["merchant_feedback"], "contact_email") == [
        ("jo@x.example",)
    ]


def test_stored_sample_is_masked(spark, ledger_dir, warehouse, warehouse_dir):
    governed_feedback_sample(spark, ledger_dir, warehouse_dir)
    analyst = warehouse.policies.as_role(warehouse.raw_tables(), "ANALYST")
    assert collect_sorted_rows(analyst["feedback_sample"], "contact_email") == [
        ("****@x.example",)
    ]


def test_row_policy_filters_on_unmasked_values(tables, warehouse):
    registry = warehouse.policies
    region_mask = MaskPolicy("blur", "merchants", "acquiring_region", (), ".+", "?")
    registry.attach(region_mask, REGION_POLICY)
    merchants_df = registry.as_role(tables, "SOUTHERN_EUROPE_MANAGER")["merchants"]
    assert collect_sorted_rows(merchants_df, "merchant_id", "acquiring_region") == [
        (1, "?"),
        (3, "?"),
    ]
