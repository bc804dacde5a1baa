"""Tests for exactly-once streaming across micro-batches, late data, duplicates and restarts."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    attempt,
    make_fee_line,
    collect_sorted_rows,
    stopping_before_commit_of,
)
from tillsight.catalogue import get_reference_sql
from tillsight.sources.raw import open_tables
from tillsight.streaming.authorisations import (
    ENRICHED_TABLE,
    METRICS_TABLE,
    follow_daily_metrics,
    follow_enriched_authorisations,
    stream_daily_metrics,
)
from tillsight.streaming.fees import (
    MATCHED_TABLE,
    follow_fee_matches,
    open_live_fee_matches,
)
from tillsight.streaming.runtime import LandingZone
from tillsight.streaming.search import stream_search_index
from tillsight.streaming.telemetry import SUMMARY_TABLE, follow_event_summary


@pytest.fixture
def deliver(spark, warehouse, tables_of):
    """Provide a helper that writes rows to a table's landing zone and returns its stream."""

    def write_to_landing_zone(table, *rows):
        landing_zone = LandingZone(warehouse, "test", table)
        if rows:
            landing_zone.deliver(
                open_tables(spark, tables_of(**{table: list(rows)}))[table]
            )
        return landing_zone.stream()

    return write_to_landing_zone


@pytest.fixture
def parents(spark, tables_of):
    data_dir = tables_of(
        merchants=[{"merchant_id": 1}], payment_products=[{"product_id": 1}]
    )
    return open_tables(spark, data_dir)


def test_late_duplicate_is_not_appended(warehouse, deliver, parents):
    def run_batch(*rows):
        stream = deliver("authorisations", *rows)
        follow_enriched_authorisations(stream, parents, warehouse).awaitTermination()

    june = attempt("june", day="2025-06-01")
    october = attempt("october", day="2025-10-20")
    run_batch(june, october, attempt("stranger", 404))
    with stopping_before_commit_of(ENRICHED_TABLE):
        run_batch(june, attempt("late", day="2025-06-01"))
    run_batch(october)
    stored_ids = collect_sorted_rows(warehouse.table(ENRICHED_TABLE).read(), "auth_id")
    assert stored_ids == [("june",), ("late",), ("october",)]


def test_query_with_trigger_interval_stays_active(warehouse, deliver, parents):
    stream = deliver("authorisations", attempt("a"))
    query = follow_enriched_authorisations(
        stream, parents, warehouse, interval="1 second"
    )
    try:
        query.processAllAvailable()
        deliver("authorisations", attempt("b"))
        query.processAllAvailable()
        assert query.isActive and warehouse.table(ENRICHED_TABLE).read().count() == 2
    finally:
        query.stop()


def test_rejects_existing_table_without_checkpoint(spark, warehouse, deliver):
    warehouse.store(METRICS_TABLE, spark.range(1))
    with pytest.raises(RuntimeError, match="has no checkpoint"):
        follow_daily_metrics(deliver("authorisations"), warehouse)


def test_active_merchant_count_is_exact_across_batches(warehouse, deliver):
    def run_batch(*rows):
        follow_daily_metrics(
            deliver("authorisations", *rows), warehouse
        ).awaitTermination()

    run_batch(attempt("a"), attempt("b", None, result="Declined"))
    with stopping_before_commit_of(METRICS_TABLE):
        run_batch(attempt("a"), attempt("c"), attempt("d", 2, amount=None))
    run_batch()
    (daily_metrics,) = collect_sorted_rows(warehouse.table(METRICS_TABLE).read())
    assert daily_metrics[2:] == (4, 3, Decimal(75), Decimal(20), 2)


def test_fee_lines_are_buffered_until_authorisation_arrives(warehouse, deliver):
    def run_batch(fee_lines, attempts):
        streams = deliver("fee_lines", *fee_lines), deliver("authorisations", *attempts)
        follow_fee_matches(*streams, warehouse).awaitTermination()

    matches = open_live_fee_matches(warehouse)
    run_batch(
        [
            make_fee_line("early", "a"),
            make_fee_line("never", "x"),
            make_fee_line("nobody's", None),
        ],
        [],
    )
    assert collect_sorted_rows(matches.waiting(), "fee_line_id") == [
        ("early",),
        ("never",),
    ]
    with stopping_before_commit_of(MATCHED_TABLE):
        run_batch([], [attempt("a"), attempt("a")])
    run_batch([make_fee_line("late", "a")], [attempt("a")])
    assert collect_sorted_rows(matches.matched.read(), "fee_line_id") == [
        ("early",),
        ("late",),
    ]
    assert collect_sorted_rows(matches.waiting(), "fee_line_id") == [("never",)]


def test_telemetry_events_are_counted_exactly_once(warehouse, deliver):
    def run_batch(*payloads):
        stream = deliver(
            "terminal_telemetry", *[{"payload": payload} for payload in payloads]
        )
        follow_event_summary(stream, warehouse).awaitTermination()

    # All payloads are synthetic, including the truncated one.
    run_batch(
        '{"events": [{"type": "boot", "latency_ms": 1}, {"type": "idle"}]}',
        '{"events": [{',
    )
    with stopping_before_commit_of(SUMMARY_TABLE):
        run_batch('{"events": [{"type": "boot", "latency_ms": "2"}, {"type": "jam"}]}')
    run_batch()
    summary = warehouse.table(SUMMARY_TABLE).read()
    assert collect_sorted_rows(
        summary, "event_type", "event_count", "avg_latency_ms"
    ) == [
        ("boot", 2, Decimal("1.5")),
        ("idle", 1, None),
        ("jam", 1, None),
    ]


@pytest.mark.parametrize(
    "job, table, batches",
    [
        (stream_search_index, "live_case_terms", 4),
        (stream_daily_metrics, METRICS_TABLE, 1),
    ],
)
def test_interrupted_replay_completes_on_rerun(
    spark, small_dir, warehouse_dir, job, table, batches
):
    with stopping_before_commit_of(table):
        job(spark, small_dir, warehouse_dir, batches)
    result_df = job(spark, small_dir, warehouse_dir, batches)
    assert_matches_sql(result_df.collect(), small_dir, get_reference_sql(job))
