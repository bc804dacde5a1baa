"""Tests that incremental refreshes match full rebuilds, even when interrupted or rerun."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    assert_matches_sql,
    attempt,
    append_table_files,
    make_fee_line,
    collect_sorted_rows,
    stopping_before_commit_of,
    watching_writes,
)
from tillsight.catalogue import get_reference_sql
from tillsight.operators.arrivals import INPUTS_CHANGED, IngestionLog
from tillsight.operators.changes import delete_where, point_lookup
from tillsight.operators.reconcile import ReconciliationError
from tillsight.plans.provisioning.product import provision_data_product
from tillsight.plans.quality.suites import get_fully_refreshed_tables
from tillsight.plans.reports.weekly import weekly_business_report
from tillsight.plans.serving.tables import DisputeLookup, merchant_serving_table
from tillsight.plans.telemetry.refresh import MaintainedEventSummary
from tillsight.plans.tiers.chargebacks import chargeback_by_segment_month
from tillsight.plans.tiers.definitions import enrich_raw_authorisations
from tillsight.plans.tiers.merchant_changes import MerchantEnrichment
from tillsight.plans.tiers.rebuild import payment_product_performance
from tillsight.plans.tiers.refresh import TIER_TABLES, TierPipeline
from tillsight.sources.raw import open_tables
from tillsight.sources.schemas import FEEDS
from tillsight.sources.stored import Load

PARENT_TABLES = {
    "merchants": [{"merchant_id": i, "risk_tier": "Low"} for i in range(1, 41)],
    "payment_products": [{"product_id": 1, "product_name": "Web"}],
}
LATE = datetime(2025, 10, 5)


def get_input_files(table) -> set[str]:
    return set(table.read().inputFiles())


def test_pipeline_recovers_from_interruption_at_each_tier(
    spark, warehouse, warehouse_dir, tables_of
):
    data_dir = tables_of(
        **PARENT_TABLES,
        authorisations=[
            attempt("june", day="2025-06-01"),
            attempt("july"),
            attempt("stranger", 404, day="2025-07-02"),
            attempt("late"),
            attempt("next_day", 2, day="2025-07-02"),
        ],
        fee_lines=[
            make_fee_line("early", "late"),
            make_fee_line("lone", "stranger"),
            make_fee_line("slow", "july"),
        ],
    )
    tables = open_tables(spark, data_dir)
    auths_df = tables["authorisations"]
    fees_df = tables["fee_lines"]
    auth_id = col("auth_id")
    first_batch = auths_df.filter(
        auth_id.isin("june", "july", "stranger")
    ), fees_df.filter(auth_id != "july")
    second_batch = auths_df.filter(
        auth_id.isin("july", "late", "next_day")
    ), fees_df.filter(auth_id == "july")
    pipeline = TierPipeline(warehouse, tables)
    daily = warehouse.table("daily_merchant_metrics")

    pipeline.apply(Load(1), *first_batch)
    assert collect_sorted_rows(
        warehouse.table("enriched_fee_lines").read(), "fee_line_id"
    ) == [("lone",)]
    assert collect_sorted_rows(daily.read(), "auth_date") == [
        (date(2025, 6, 1),),
        (date(2025, 7, 1),),
    ]
    files_before = {
        name: get_input_files(warehouse.table(name)) for name in TIER_TABLES
    }

    for name in (
        "enriched_fee_lines_last_tried",
        "enriched_fee_lines",
        "daily_totals",
        daily.name,
    ):
        with stopping_before_commit_of(name):
            pipeline.apply(Load(2), *second_batch)
    for _ in range(2):
        pipeline.apply(Load(2), *second_batch)
    pipeline.verify()
    assert collect_sorted_rows(
        daily.read(), "auth_attempts", "active_merchants", "total_fees_eur"
    ) == [
        (1, 1, Decimal(1)),
        (1, 1, None),
        (2, 1, Decimal(2)),
    ]
    assert files_before["enriched_authorisations"] < get_input_files(
        warehouse.table("enriched_authorisations")
    )
    assert len(files_before[daily.name] & get_input_files(daily)) == 1
    modes = collect_sorted_rows(
        pipeline.refresh_log(), "load_number", "refresh_mode", "full_reason"
    )
    assert modes == [(1, "FULL", "first load")] * 5 + [(2, "INCREMENTAL", None)] * 5
    assert collect_sorted_rows(get_fully_refreshed_tables(warehouse)) == []

    payment_product_performance(spark, data_dir, warehouse_dir)
    rebuilt = [("payment_product_performance", "written whole")]
    assert collect_sorted_rows(get_fully_refreshed_tables(warehouse)) == rebuilt
    delete_where(warehouse.table("fact_transactions"), col("fee_line_id") == "slow")
    with pytest.raises(ReconciliationError, match="fact_transactions$"):
        pipeline.verify()


def test_downstream_tiers_catch_up_on_demand(spark, warehouse, tables_of):
    rows = {
        "authorisations": [attempt("1"), attempt("2")],
        "fee_lines": [make_fee_line("1", "2")],
    }
    tables = open_tables(spark, tables_of(**PARENT_TABLES, **rows))
    pipeline = TierPipeline(warehouse, tables)
    for i in (1, 2):
        batch = [
            tables[name].filter(col(tables[name].columns[0]) == str(i)) for name in rows
        ]
        pipeline.apply(Load(i), *batch, through_tier=1)
    assert not warehouse.table("fact_transactions").exists
    pipeline.catch_up()
    pipeline.verify()


def test_maintained_table_loads_are_idempotent(
    spark, warehouse, warehouse_dir, tables_of
):
    late_dispute = attempt("b", chargeback_flag=True, posted_at=LATE)
    data_dir = tables_of(
        **PARENT_TABLES, authorisations=[attempt("a"), late_dispute, late_dispute]
    )
    for _ in range(2):
        rates_df = chargeback_by_segment_month(spark, data_dir, warehouse_dir)
        assert collect_sorted_rows(rates_df) == [
            (None, date(2025, 7, 1), 2, 2, 1, Decimal(50))
        ]
    history_df = warehouse.table("chargeback_by_segment_month").history()
    assert collect_sorted_rows(history_df, "refresh_mode", "rows_read") == [
        ("FULL", 1),
        ("INCREMENTAL", 1),
    ]


def test_incremental_run_reads_only_newly_posted_rows(
    spark, warehouse, warehouse_dir, tables_of
):
    posted = [attempt("a"), attempt("b", posted_at=LATE)]
    for _ in range(2):
        data_dir = tables_of(**PARENT_TABLES, authorisations=posted)
        rates_df = chargeback_by_segment_month(spark, data_dir, warehouse_dir)
        assert collect_sorted_rows(rates_df, "auth_attempts") == [(len(posted),)]
        posted.append(attempt("c", posted_at=LATE + timedelta(microseconds=1)))
    history_df = warehouse.table("chargeback_by_segment_month").history()
    assert collect_sorted_rows(history_df, "rows_read") == [(1,)] * 3


@pytest.mark.parametrize("full", [False, True])
def test_interrupted_refresh_completes_before_loading_new_rows(
    spark, warehouse, tables_of, full
):
    def make_pipeline(num_days):
        timestamps = [LATE + timedelta(days=day) for day in range(num_days)]
        attempts = [attempt(str(ts), posted_at=ts) for ts in timestamps]
        fee_lines = [make_fee_line(str(ts), str(ts), posted_at=ts) for ts in timestamps]
        data_dir = tables_of(
            **PARENT_TABLES, authorisations=attempts, fee_lines=fee_lines
        )
        return TierPipeline(warehouse, open_tables(spark, data_dir))

    make_pipeline(1).rebuild("first load")
    with stopping_before_commit_of("enriched_authorisations"):
        if full:
            make_pipeline(2).rebuild("asked for")
        else:
            make_pipeline(2).refresh()
    pipeline = make_pipeline(3)
    pipeline.refresh()
    pipeline.verify()


def test_ingestion_misses_no_rows_when_source_lags_or_ends_before_cutoff(
    spark, warehouse, tmp_path
):
    ingestion_log = IngestionLog(warehouse, "authorisations", "fee_lines")

    def append_and_ingest(**days_by_table):
        rows = {
            name: [
                {FEEDS[name].key: str(day), "posted_at": datetime(2025, 7, day)}
                for day in days
            ]
            for name, days in days_by_table.items()
        }
        tables = open_tables(spark, append_table_files(tmp_path, **rows))
        loads = list(ingestion_log.take(tables, cut_offs=[date(2025, 7, 20)]))
        batches = [
            [log.read_load(load).collect() for log in ingestion_log.logs.values()]
            for load in loads
        ]
        return [
            [sorted(row.posted_at.day for row in rows) for rows in batch]
            for batch in batches
        ]

    assert append_and_ingest(authorisations=[1, 9]) == [[[1, 9], []], [[], []]]
    assert append_and_ingest() == []
    assert append_and_ingest(authorisations=[9, 10, 20], fee_lines=[2]) == [
        [[10, 20], [2]]
    ]
    with stopping_before_commit_of("arrived_fee_lines"):
        append_and_ingest(authorisations=[3], fee_lines=[2, 3])
    assert append_and_ingest(authorisations=[4]) == [[[3], [3]], [[4], []]]


def test_file_io_per_load_does_not_grow_with_history(spark, warehouse, tables_of):
    def make_daily_tables(day, *extra_auth_ids):
        ts = datetime(2025, 1, 1) + timedelta(days=day)
        fee_lines = [
            make_fee_line(f"{day} {x}", x, posted_at=ts)
            for x in (str(day), *extra_auth_ids)
        ]
        attempts = [attempt(str(day), day=str(ts))]
        return open_tables(
            spark,
            tables_of(**PARENT_TABLES, authorisations=attempts, fee_lines=fee_lines),
        )

    def load_and_count_files(load_number, tables):
        files_read = []
        files_before = set(Path(warehouse.folder.path).rglob("*.parquet"))
        with watching_writes(lambda df: files_read.extend(df.inputFiles())):
            batch = tables["authorisations"], tables["fee_lines"]
            TierPipeline(warehouse, tables).apply(
                Load(load_number), *batch, through_tier=2
            )
        return len(files_read), len(
            set(Path(warehouse.folder.path).rglob("*.parquet")) - files_before
        )

    file_counts = [
        load_and_count_files(i, make_daily_tables(7 * i)) for i in range(1, 12)
    ]
    assert file_counts[-1] == file_counts[1]
    load_and_count_files(12, make_daily_tables(100, "7"))
    late_fee_df = (
        warehouse.table("fact_transactions").read().filter("fee_line_id = '100 7'")
    )
    assert collect_sorted_rows(late_fee_df, "auth_date") == [(date(2025, 1, 8),)]


def test_merchant_changes_propagate_to_all_tiers_after_interruption(
    spark, warehouse, tables_of
):
    attempts = [attempt(str(i), i, f"2025-0{4 + i}-01") for i in range(1, 5)]
    fee_lines = [make_fee_line(f"{i}", str(i), merchant_id=i) for i in range(1, 5)]
    fee_lines += [
        make_fee_line(f"{i} elsewhere", "4", merchant_id=i) for i in range(1, 4)
    ]
    fee_lines += [
        make_fee_line("early", "later", merchant_id=1),
        make_fee_line("gone", "3", merchant_id=4),
    ]
    tables = open_tables(
        spark, tables_of(**PARENT_TABLES, authorisations=attempts, fee_lines=fee_lines)
    )
    merchants_df = tables["merchants"]
    initial_tables = tables.replacing(merchants=merchants_df.filter("merchant_id > 1"))
    TierPipeline(warehouse, initial_tables).refresh()

    new_segment = when(col("merchant_id") == 2, "SMB")
    merchants_df = merchants_df.filter("merchant_id != 3").withColumn(
        "merchant_segment", new_segment
    )
    tables = tables.replacing(merchants=merchants_df)
    with stopping_before_commit_of("daily_totals"):
        TierPipeline(warehouse, tables).refresh()
    new_data_dir = tables_of(
        authorisations=[*attempts, attempt("later", 1, "2025-05-01")]
    )
    tables = tables.replacing(
        authorisations=open_tables(spark, new_data_dir)["authorisations"]
    )
    pipeline = TierPipeline(warehouse, tables)
    pipeline.refresh()
    pipeline.verify()
    log = collect_sorted_rows(pipeline.refresh_log())
    pipeline.refresh()
    assert (
        collect_sorted_rows(pipeline.refresh_log()) == log
        and collect_sorted_rows(get_fully_refreshed_tables(warehouse)) == []
    )


def test_dimension_change_triggers_full_refresh(
    spark, warehouse, warehouse_dir, tmp_path
):
    data_dir = append_table_files(
        tmp_path, **PARENT_TABLES, authorisations=[attempt("a"), attempt("b", 404)]
    )
    TierPipeline(warehouse, open_tables(spark, data_dir)).refresh(through_tier=1)
    assert merchant_serving_table(spark, data_dir, warehouse_dir).count() == 1
    append_table_files(
        tmp_path, merchants=[{"merchant_id": 404}], payment_products=[{"product_id": 2}]
    )
    assert merchant_serving_table(spark, data_dir, warehouse_dir).count() == 2
    TierPipeline(warehouse, open_tables(spark, data_dir)).refresh(through_tier=1)
    for name in ("merchant_summary", "enriched_authorisations"):
        assert warehouse.table(name).last_full_reason() == INPUTS_CHANGED


def test_only_live_tables_read_appended_files(spark, tables_of, tmp_path):
    new_row_df = open_tables(spark, tables_of(authorisations=[attempt("a")]))[
        "authorisations"
    ]
    snapshot, live = (
        open_tables(spark, str(tmp_path), live=flag) for flag in (False, True)
    )
    for expected in ([1, 1], [1, 2]):
        new_row_df.write.mode("append").parquet(
            str(tmp_path / "authorisations.parquet")
        )
        assert [
            tables["authorisations"].count() for tables in (snapshot, live)
        ] == expected


def test_serving_refresh_rewrites_one_bucket(
    spark, warehouse, warehouse_dir, tables_of
):
    attempts = [attempt(str(i), i) for i in range(1, 41)] + [
        attempt("new", posted_at=LATE)
    ]
    data_dir = tables_of(**PARENT_TABLES, authorisations=attempts)
    for _ in range(2):
        merchant_serving_table(spark, data_dir, warehouse_dir)
    table = warehouse.table("merchant_summary")
    assert table.version == 2
    assert (
        len(get_input_files(table)) == 8
        and len(get_input_files(table) - set(table.read(1).inputFiles())) == 1
    )


def test_merchant_changes_update_only_affected_authorisations(
    spark, warehouse, tables_of
):
    attempts = [attempt(str(i), i) for i in range(1, 41)]
    tables = open_tables(spark, tables_of(**PARENT_TABLES, authorisations=attempts * 2))
    enrichment = MerchantEnrichment(warehouse, tables)
    enrichment.build(tables["merchants"].filter("merchant_id > 1"))
    files_before = get_input_files(enrichment.enriched)
    changes_df = (
        tables["merchants"]
        .filter("merchant_id <= 4")
        .withColumns(
            {
                "risk_tier": expr("if(merchant_id = 2, 'High', risk_tier)"),
                "change_type": expr(
                    "elt(int(merchant_id), 'insert', 'update', 'delete', 'update')"
                ),
            }
        )
    )
    with stopping_before_commit_of(enrichment.enriched.name):
        enrichment.apply(changes_df)
    assert collect_sorted_rows(
        enrichment.apply(changes_df), "change_type", "old.risk_tier", "new.risk_tier"
    ) == [
        ("delete", "Low", None),
        ("insert", None, "Low"),
        ("update", "Low", "High"),
    ]
    assert collect_sorted_rows(enrichment.apply(changes_df)) == []
    updated_tables = tables.replacing(merchants=enrichment.merchants.read())
    rebuilt = collect_sorted_rows(
        enrich_raw_authorisations(tables["authorisations"], updated_tables)
    )
    assert (
        collect_sorted_rows(enrichment.enriched.read()) == rebuilt
        and len(rebuilt) == 39
    )
    assert len(files_before & get_input_files(enrichment.enriched)) >= 4


def test_dispute_merge_upserts_rows(spark, warehouse, tables_of):
    def make_duplicated_auths(*rows):
        return open_tables(spark, tables_of(authorisations=[*rows, *rows]))[
            "authorisations"
        ]

    lookup = DisputeLookup(warehouse)
    lookup.build(make_duplicated_auths(attempt("a", day="2025-01-01"), attempt("b")))
    january_files = {
        path for path in get_input_files(lookup.table) if "2025-01" in path
    }
    lookup.merge(
        make_duplicated_auths(attempt("b", chargeback_flag=True), attempt("c"))
    )
    assert collect_sorted_rows(
        lookup.table.read(), "auth_id", "chargeback_flag", "last_action"
    ) == [
        ("a", None, "kept"),
        ("b", True, "updated"),
        ("c", None, "inserted"),
    ]
    lookup.merge(make_duplicated_auths(*[attempt(str(i)) for i in range(100)]))
    assert january_files and january_files < get_input_files(lookup.table)
    result_df = point_lookup(lookup.table, "auth_id", ["a"])
    assert result_df.count() == 1 and len(result_df.inputFiles()) == 2


def test_rerunning_a_week_replaces_only_that_week(spark, warehouse_dir, tables_of):
    sunday = attempt("a", day="2025-07-06 23:59")
    monday = attempt("b", day="2025-07-07")
    weekly_business_report(
        spark, tables_of(authorisations=[sunday, monday]), warehouse_dir
    )
    attempts = [sunday, monday, sunday | {"auth_id": "c"}, monday | {"auth_id": "d"}]
    reports_df = weekly_business_report(
        spark,
        tables_of(authorisations=attempts),
        warehouse_dir,
        only_week_of=date(2025, 7, 9),
    )
    expected = [(date(2025, 6, 30), 1), (date(2025, 7, 7), 2)]
    assert collect_sorted_rows(reports_df, "week_start", "auth_attempts") == expected


def test_event_summary_is_rebuilt_only_when_existing_reports_change(
    spark, warehouse, tables_of
):
    report = {
        "report_id": 1,
        "received_at": LATE,
        "payload": '{"events": [{"type": "boot"}]}',
    }
    reports_df = open_tables(spark, tables_of(terminal_telemetry=[report]))[
        "terminal_telemetry"
    ]
    event_summary = MaintainedEventSummary(warehouse)
    event_summary.reports.append(reports_df)
    assert [event_summary.refresh("MANUAL") for _ in range(2)] == ["FULL", "NO_DATA"]
    assert event_summary.summary.version == 1
    event_summary.reports.append(reports_df)
    assert event_summary.refresh("MANUAL") == "INCREMENTAL"
    assert collect_sorted_rows(event_summary.summary.read(), "event_count") == [(2,)]
    event_summary.reports.replace(reports_df)
    assert event_summary.refresh("MANUAL") == "FULL"
    assert collect_sorted_rows(event_summary.summary.read(), "event_count") == [(1,)]


def test_provisioning_is_resumable_and_idempotent(
    spark, small_dir, warehouse, warehouse_dir
):
    with stopping_before_commit_of("fact_transactions"):
        provision_data_product(spark, small_dir, warehouse_dir)
    assert not warehouse.table("auth_lookup").exists
    resumed_df = provision_data_product(
        spark, small_dir, warehouse_dir, ["maintained", "serving"]
    )
    assert warehouse.table("merchants").version == 1
    for inventory_df in (
        resumed_df,
        provision_data_product(spark, small_dir, warehouse_dir),
    ):
        assert_matches_sql(
            inventory_df.collect(), small_dir, get_reference_sql(provision_data_product)
        )
    serving_df = merchant_serving_table(spark, small_dir, warehouse_dir)
    assert_matches_sql(
        serving_df.collect(), small_dir, get_reference_sql(merchant_serving_table)
    )
    assert len(warehouse.registry("monitors").entries()) == 3
    assert (
        "verified query volume_by_region"
        in warehouse.registry("metric_model").entries()
    )
    assert spark.table("verified_approval_rate_by_month").count() == 4
    with pytest.raises(ValueError, match="unknown steps"):
        provision_data_product(spark, small_dir, warehouse_dir, ["everything"])
