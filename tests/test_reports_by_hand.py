"""Tests for reports using small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assert_same_rows, attempt, make_fee_line, collect_sorted_rows
from tillsight.plans.fees.schedule import fee_billing_audit
from tillsight.plans.marts.missing_money import null_group_trace
from tillsight.plans.reports.declines import approval_dip_investigation
from tillsight.plans.reports.weekly import weekly_decline_alert
from tillsight.plans.workload.comparison import (
    latency_by_concurrency,
    warehouse_workload_comparison,
)

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)


def make_daily_attempts(
    day: date, approved_count: int = 0, **decline_counts: int
) -> list[dict]:
    reasons = [None] * approved_count + [
        name for name, count in decline_counts.items() for _ in range(count)
    ]
    outcomes = [
        {"result": "Declined", "decline_reason": x} if x else {} for x in reasons
    ]
    return [
        attempt(f"{day} {i}", day=str(day), **outcome)
        for i, outcome in enumerate(outcomes)
    ]


def test_approval_dip_is_attributed_to_largest_increase_not_most_common_reason(
    spark, tables_of
):
    attempts = make_daily_attempts(JULY, 9, funds=1) + make_daily_attempts(
        AUGUST, 5, funds=3, issuer=2
    )
    cases = [(AUGUST, "ISSUER down"), (AUGUST, "Printer jams"), (JULY, "Declined once")]
    data_dir = tables_of(
        authorisations=attempts + attempts[-1:],
        support_cases=[
            dict(case_id=text, opened_date=day, case_text=text) for day, text in cases
        ],
    )
    assert collect_sorted_rows(approval_dip_investigation(spark, data_dir)) == [
        (JULY, 90, False, "issuer", 0, 1, 0),
        (AUGUST, 50, True, "issuer", 40, 1, 0),
    ]


def test_decline_alert_fires_only_beyond_five_points_from_four_week_baseline(
    spark, tables_of
):
    counts = [2, 2, 2, 2, 3, 4]
    attempts = [
        row
        for week, count in enumerate(counts)
        for row in make_daily_attempts(
            JULY + timedelta(weeks=week), issuer=count, funds=20 - count
        )
    ]
    alerts_df = weekly_decline_alert(spark, tables_of(authorisations=attempts))
    actual = collect_sorted_rows(alerts_df.filter("decline_reason = 'issuer'"))
    expected = [*[(2, 10, None, False)] * 4, (3, 15, 10, False), (4, 20, 11.25, True)]
    assert_same_rows([row[2:] for row in actual], expected)
    assert actual[0][0] == date(2025, 6, 30)


def test_billing_audit_detects_each_error_type(spark, tables_of):
    billed_fees = [
        ("a", "Interchange", "0.30"),
        ("a", "Scheme Fee", "0.0501"),
        ("a", "Gateway Fee", "0.02"),
        ("b", "Interchange", "0.20"),
        ("b", "Interchange", "0.20"),
        ("b", "Scheme Fee", None),
        ("b", "Acquirer Margin", "0.30"),
    ]
    data_dir = tables_of(
        payment_products=[{"product_id": 1, "channel": "Card present"}],
        authorisations=[attempt("a", amount="100"), attempt("b", amount="100")],
        fee_lines=[
            make_fee_line(str(i), x[0], x[2], fee_type=x[1])
            for i, x in enumerate(billed_fees)
        ],
    )
    assert collect_sorted_rows(fee_billing_audit(spark, data_dir)) == [
        ("a", "Acquirer Margin", "missing", 0, None),
        ("a", "Gateway Fee", "not_due", 1, Decimal("0.02")),
        ("a", "Scheme Fee", "mispriced", 1, Decimal("0.0501")),
        ("b", "Interchange", "repeated", 2, Decimal("0.4")),
        ("b", "Scheme Fee", "no_amount", 1, None),
    ]


def test_null_trace_flags_group_only_when_all_amounts_are_null(spark, tables_of):
    data_dir = tables_of(
        merchants=[{"merchant_id": 1}],
        authorisations=[
            attempt("filled"),
            attempt("beside", amount=None),
            attempt("alone", day=str(AUGUST), amount=None),
        ],
        fee_lines=[
            make_fee_line("kept", "filled", None),
            make_fee_line("passed on", "filled", None, "Pass-through"),
        ],
    )
    assert collect_sorted_rows(null_group_trace(spark, data_dir)) == [
        ("authorisations", "alone", 1, AUGUST, 1, 1, True),
        ("authorisations", "beside", 1, JULY, 2, 1, False),
        ("fee_lines", "kept", 1, JULY, 1, 1, True),
    ]


def statement(
    query_id: str, start_ms: int, duration_ms: int, warehouse="etl_main", **overrides
) -> dict:
    return {
        "query_id": query_id,
        "session_id": 1,
        "warehouse_name": warehouse,
        "query_text": f" SELECT\n'{query_id}',  {duration_ms}",
        "start_time": datetime(2025, 7, 1) + timedelta(milliseconds=start_ms),
        "execution_time": duration_ms,
        "total_elapsed_time": duration_ms,
        **overrides,
    }


def test_workload_comparison_excludes_warm_up_runs(spark, tables_of):
    log = [statement("a", 0, 900), statement("b", 0, 30), *[statement("c", 5, 50)] * 2]
    log += [statement("d", 0, 700, "etl_next"), statement("e", 1, 10, "etl_next")]
    log += [statement("f", 9, 800, session_id=2), statement("g", 9, 1, "elsewhere")]
    comparison_df = warehouse_workload_comparison(spark, tables_of(query_history=log))
    assert collect_sorted_rows(comparison_df) == [
        (date(2025, 6, 30), "select ?, ?", 2, 1, 40, 10, 4)
    ]


def test_query_concurrency_uses_inclusive_start_and_exclusive_end(spark, tables_of):
    log = [statement("a", 0, 10, queued_overload_time=4), statement("b", 0, 2**62)]
    log += [statement("c", 9, 1), statement("d", 10, 20), statement("e", 5, 3, None)]
    assert collect_sorted_rows(
        latency_by_concurrency(spark, tables_of(query_history=log))
    ) == [
        ("etl_main", 2, 3, 20, 4, 4),
        ("etl_main", 3, 1, 1, None, None),
        (None, 1, 1, 3, None, None),
    ]
