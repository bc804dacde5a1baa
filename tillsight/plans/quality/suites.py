"""Data quality suites: post-load validation and recurring health checks."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    isnull,
    lit,
    month,
    try_element_at,
    when,
)

from tillsight.functions.arithmetic import rounded_percent, sum_or_zero
from tillsight.functions.payments import ONE_CENT, approved_amount, is_approved
from tillsight.operators.assertions import verdict
from tillsight.operators.joins import union_all
from tillsight.operators.ranking import global_row_number
from tillsight.plans.marts.models import daily_mart, monthly_mart
from tillsight.plans.marts.staging import StagingViews
from tillsight.plans.quality.monitoring import attached_monitors, get_null_coverage
from tillsight.plans.tiers.refresh import TIER_TABLES, TierPipeline
from tillsight.session import run_concurrently
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.schemas import SOURCE_TABLES
from tillsight.sources.stored import FIRST_LOAD
from tillsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Columns known to contain invalid nulls.
NULL_CHECK_COLUMNS = {
    "authorisations": ("auth_amount",),
    "fee_lines": ("fee_amount_eur", "fee_type"),
}

# Expected row and null counts for a complete standard load.
STANDARD_COUNTS = {
    "merchants_rows": 2_000_000,
    "authorisations_rows": 10_000_000,
    "fee_lines_rows": 30_253_689,
    "payment_products_rows": 10,
    "merchant_feedback_rows": 1_200,
    "support_cases_rows": 1_200,
    "auth_amount_nulls": 189,
    "fee_amount_eur_nulls": 215,
    "fee_type_nulls": 152,
}


@dataclass(frozen=True)
class LoadExpectations:
    """Expected counts and known incident signals for a complete load."""

    counts: Mapping[str, int] = field(default_factory=STANDARD_COUNTS.copy)
    lowest_approval_pct: int = 88
    highest_approval_pct: int = 94
    spike_month: int = 8
    spike_reason: str = "Issuer Unavailable"
    spike_rows_above: int = 30_000


def setup_check_suite(
    spark: SparkSession,
    data_dir: str,
    expectations: LoadExpectations = LoadExpectations(),
) -> DataFrame:
    """Validate a completed load's counts and incident signals, ranking failed checks first."""
    tables = open_tables(spark, data_dir)
    counts = [
        tables[name].agg(
            count("*").alias(f"{name}_rows"),
            *[
                count_if(isnull(c)).alias(f"{c}_nulls")
                for c in NULL_CHECK_COLUMNS.get(name, ())
            ],
        )
        for name in SOURCE_TABLES
    ]
    signals = _detect_incident_signals(tables["authorisations"], expectations)
    expected = {**expectations.counts, **dict.fromkeys(signals.columns, "yes")}
    expected_map = create_map(
        *[lit(str(item)) for pair in expected.items() for item in pair]
    )
    return (
        union_all(
            _unpivot_checks(metrics, "actual", "string")
            for metrics in (*counts, signals)
        )
        .withColumn("expected", try_element_at(expected_map, col("check_name")))
        .withColumn("status", verdict(col("actual") == col("expected")))
        .withColumn(
            "position", global_row_number(col("status") == "PASS", "check_name")
        )
    )


def run_health_checks(tables: RawTables, warehouse: Warehouse) -> DataFrame:
    """Reconcile tier 1 tables and the monthly mart with the raw tables, and check for nulls."""

    def read_table(name: str) -> DataFrame:
        return warehouse.table(name).read()

    coverage = get_null_coverage(
        tables, list(NULL_CHECK_COLUMNS), attached_monitors(warehouse)
    )
    checked_columns = [name for names in NULL_CHECK_COLUMNS.values() for name in names]
    column = col("column_name")
    nulls = col("null_count")
    actual = [
        read_table("enriched_authorisations").agg(
            count("*").alias("enriched_authorisations_rows")
        ),
        read_table("enriched_fee_lines").agg(
            count("*").alias("enriched_fee_lines_rows")
        ),
        read_table("merchant_monthly_performance").agg(
            F.sum("processed_volume_eur").alias("volume_reconciles")
        ),
        coverage.agg(
            *[
                F.sum(when(column == name, nulls)).alias(f"{name}_nulls")
                for name in checked_columns
            ],
            count_if("is_gap").alias("unmonitored_null_columns"),
        ),
    ]
    expected = [
        tables.attempts().agg(
            count("*").alias("enriched_authorisations_rows"),
            F.sum(approved_amount()).alias("volume_reconciles"),
        ),
        tables["fee_lines"].agg(count("*").alias("enriched_fee_lines_rows")),
    ]
    metrics_by_side = {"actual": actual, "expected": expected}
    return (
        union_all(
            _unpivot_checks(metrics, side, "decimal(28,2)")
            for side, metric_dfs in metrics_by_side.items()
            for metrics in metric_dfs
        )
        .groupBy("check_name")
        .agg(
            *[
                sum_or_zero(side).cast("decimal(28,2)").alias(side)
                for side in metrics_by_side
            ]
        )
        .withColumn(
            "status", verdict(F.abs(col("actual") - col("expected")) <= ONE_CENT)
        )
    )


def get_fully_refreshed_tables(warehouse: Warehouse) -> DataFrame:
    """Log and return tier tables last refreshed in full, with reasons, excluding initial loads."""
    tables = [table for table in map(warehouse.table, TIER_TABLES) if table.exists]
    reasons = [(table.name, table.last_full_reason()) for table in tables]
    rebuilt = [
        (name, reason) for name, reason in reasons if reason not in (None, FIRST_LOAD)
    ]
    for name, reason in rebuilt:
        log.warning("%s was not refreshed incrementally: %s", name, reason)
    return create_local_dataframe(
        warehouse.spark, rebuilt, "table_name string, full_reason string"
    )


def payments_health_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check for missing rows, invalid or unmonitored nulls, and volume that does not reconcile.

    Missing warehouse tables are built first; existing ones are checked without a refresh. A
    warning is logged for each tier table that was not refreshed incrementally.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def ensure_tier_1_tables() -> None:
        required_tables = ("enriched_authorisations", "enriched_fee_lines")
        if not all(warehouse.table(name).exists for name in required_tables):
            TierPipeline(warehouse, tables).rebuild(FIRST_LOAD, through_tier=1)

    def ensure_monthly_mart() -> None:
        mart = warehouse.table("merchant_monthly_performance")
        if not mart.exists:
            mart.replace(monthly_mart(daily_mart(StagingViews(tables))))

    run_concurrently(spark, ensure_tier_1_tables, ensure_monthly_mart)
    get_fully_refreshed_tables(warehouse)
    return run_health_checks(tables, warehouse)


def _detect_incident_signals(
    authorisations: DataFrame, expectations: LoadExpectations
) -> DataFrame:
    is_spike_row = (month("auth_timestamp") == expectations.spike_month) & (
        col("decline_reason") == expectations.spike_reason
    )
    monthly_stats = authorisations.groupBy(month("auth_timestamp")).agg(
        rounded_percent(count_if(is_approved()), count("*"), 0).alias("rate"),
        count_if(is_spike_row).alias("spike_rows"),
    )
    has_dip = (F.min("rate") == expectations.lowest_approval_pct) & (
        F.max("rate") == expectations.highest_approval_pct
    )
    has_spike = F.sum("spike_rows") > expectations.spike_rows_above
    return monthly_stats.agg(
        _yes_or_no(has_dip).alias("approval_dip"),
        _yes_or_no(has_spike).alias("issuer_spike"),
    )


def _yes_or_no(condition: Column) -> Column:
    return when(condition, "yes").otherwise("no")


def _unpivot_checks(metrics: DataFrame, value_name: str, value_type: str) -> DataFrame:
    """Unpivot a single row with one column per check into one row per check."""
    typed = metrics.select(*[col(name).cast(value_type) for name in metrics.columns])
    return typed.unpivot([], metrics.columns, "check_name", value_name)
