"""Tests that monitors, data tests and check suites detect seeded data quality issues."""

import logging
from datetime import datetime

from tests.support import attempt, make_fee_line, collect_sorted_rows
from tillsight.operators.monitors import Monitor, MonitorRegistry
from tillsight.plans.marts.checks import staging_assertions
from tillsight.plans.marts.staging import StagingViews
from tillsight.plans.quality.monitoring import (
    monitor_coverage_gap,
    quality_monitor_results,
)
from tillsight.plans.quality.suites import (
    STANDARD_COUNTS,
    LoadExpectations,
    setup_check_suite,
)
from tillsight.sources.raw import open_tables


def test_reassigning_monitor_closes_coverage_gap(
    spark, warehouse, warehouse_dir, tables_of, caplog
):
    data_dir = tables_of(fee_lines=[make_fee_line("f", "a", calculated_on_amount=1)])

    def get_coverage_gaps():
        coverage_df = monitor_coverage_gap(spark, data_dir, warehouse_dir)
        return collect_sorted_rows(coverage_df.filter("is_gap"), "column_name")

    assert get_coverage_gaps() == [("fee_type",)]
    registry = MonitorRegistry(warehouse)
    monitor = Monitor("fee_lines", "fee_type", "null_count")
    assert registry.detach(Monitor("fee_lines", "fee_category", "null_count"))
    with caplog.at_level(logging.INFO, "tillsight"):
        assert [registry.attach(monitor) for _ in range(2)] == [[monitor], []]
    assert "already attached" in caplog.text
    assert get_coverage_gaps() == []
    assert collect_sorted_rows(
        registry.listing(), "column_name", "schedule_minutes"
    ) == [
        ("auth_amount", 60),
        ("fee_amount_eur", 60),
        ("fee_type", 60),
    ]


def test_monitor_results_are_appended_to_history(
    spark, warehouse, warehouse_dir, tables_of
):
    data_dir = tables_of(authorisations=[attempt("a", day="2025-07-01 00:00:00.5")])
    for hour in (0, 1):
        now = datetime(2025, 7, 1, hour)
        assert quality_monitor_results(spark, data_dir, warehouse_dir, now).count() == 9
    history_df = warehouse.table("monitor_results").read()
    freshness_df = history_df.filter("metric_name = 'freshness'").dropna()
    assert collect_sorted_rows(freshness_df, "measured_at", "metric_value") == [
        (datetime(2025, 7, 1, 0), -1),
        (datetime(2025, 7, 1, 1), 3599),
    ]


def test_staging_assertions_expose_failing_rows(spark, tables_of):
    attempts = [
        attempt("twice"),
        attempt("twice"),
        attempt("orphan", 404),
        attempt("nobody", None),
    ]
    attempts += [attempt("misspelt", result="approved"), attempt("open", result=None)]
    data_dir = tables_of(merchants=[{"merchant_id": 1}], authorisations=attempts)
    assertions = staging_assertions(StagingViews(open_tables(spark, data_dir)))

    def get_failing_ids(column, check_type):
        failing_df = assertions["authorisations", column, check_type].offending_rows
        return [row.auth_id for row in failing_df.collect()]

    assert get_failing_ids("auth_id", "unique") == ["twice", "twice"]
    assert get_failing_ids("merchant_id", "relationships") == ["orphan"]
    assert get_failing_ids("merchant_id", "not_null") == ["nobody"]
    assert get_failing_ids("auth_result", "accepted_values") == ["misspelt"]


def test_check_suite_fails_only_unmet_load_expectations(spark, tables_of):
    declined = attempt(
        "c", day="2025-08-01", result="Declined", decline_reason="Issuer Unavailable"
    )
    data_dir = tables_of(
        authorisations=[attempt("a"), attempt("b", day="2025-08-01"), declined]
    )
    counts = dict.fromkeys(STANDARD_COUNTS, 0) | {
        "authorisations_rows": 3,
        "support_cases_rows": 1,
    }
    expectations = LoadExpectations(counts, 50, 100, spike_rows_above=0)
    suite_df = setup_check_suite(spark, data_dir, expectations)
    checks = collect_sorted_rows(suite_df, "position", "status", "actual")
    assert checks[0] == (1, "FAIL", "0")
    assert [status for _, status, _ in checks[1:]] == ["PASS"] * 10
