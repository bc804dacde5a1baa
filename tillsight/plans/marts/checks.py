"""Declarative data quality tests for the staging views and marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.payments import (
    APPROVED,
    DECLINED,
    ONE_CENT,
    REFERRED,
    SEGMENTS,
)
from tillsight.operators.assertions import (
    Assertion,
    accepted_values,
    expect_no_rows,
    not_null,
    expect_relationship,
    run_assertions,
    unique,
)
from tillsight.plans.marts.models import MART_TABLES, build_marts
from tillsight.plans.marts.staging import StagingViews
from tillsight.sources.raw import open_tables
from tillsight.sources.schemas import LEDGER_TABLES
from tillsight.sources.warehouse import Warehouse


def staging_assertions(staged: StagingViews) -> dict[tuple[str, str, str], Assertion]:
    """Return staging assertions keyed by (table, column, test). Each exposes ``offending_rows``."""
    views = {name: staged[name] for name in LEDGER_TABLES}
    merchants = views["merchants"]
    authorisations = views["authorisations"]
    tests = {
        ("merchants", "merchant_segment", "accepted_values"): accepted_values(
            merchants, "merchant_segment", SEGMENTS
        ),
        ("authorisations", "auth_result", "accepted_values"): accepted_values(
            authorisations, "auth_result", (APPROVED, DECLINED, REFERRED)
        ),
        ("authorisations", "merchant_id", "not_null"): not_null(
            authorisations, "merchant_id"
        ),
        ("authorisations", "merchant_id", "relationships"): expect_relationship(
            authorisations, "merchant_id", merchants, "merchant_id"
        ),
    }
    for name, df in views.items():
        primary_key = df.columns[0]
        tests[name, primary_key, "unique"] = unique(df, primary_key)
        tests[name, primary_key, "not_null"] = not_null(df, primary_key)
    return tests


def mart_assertions(staged: StagingViews, warehouse: Warehouse) -> dict[str, Assertion]:
    """Return the column tests and financial invariants for the stored marts, keyed by name."""
    daily, monthly, dimension, fees = (
        warehouse.table(name).read() for name in MART_TABLES
    )
    overstated_fee_types = (
        fees.groupBy("fee_type")
        .agg(
            F.sum("net_fee_revenue_eur").alias("kept"),
            F.sum("total_fees_eur").alias("billed"),
        )
        .filter(col("kept") > col("billed"))
    )
    volume = col("processed_volume_eur")
    volume_mismatch = (
        staged.attempts()
        .select(volume)
        .union(monthly.select(-volume))
        .agg(sum_or_zero(volume).alias("lost_eur"))
        .filter(F.abs("lost_eur") > ONE_CENT)
    )
    return {
        "not_null_daily_merchant_id": not_null(daily, "merchant_id"),
        "not_null_daily_auth_date": not_null(daily, "auth_date"),
        "not_null_monthly_merchant_id": not_null(monthly, "merchant_id"),
        "not_null_monthly_volume": not_null(monthly, "processed_volume_eur"),
        "not_null_fees_fee_type": not_null(fees, "fee_type"),
        "not_null_fees_revenue": not_null(fees, "net_fee_revenue_eur"),
        "not_null_dimension_merchant_id": not_null(dimension, "merchant_id"),
        "not_null_dimension_has_transacted": not_null(dimension, "has_transacted"),
        "unique_dimension_merchant_id": unique(dimension, "merchant_id"),
        "accepted_segments": accepted_values(dimension, "merchant_segment", SEGMENTS),
        "approval_rate_in_range": expect_no_rows(
            monthly.filter("approval_rate_pct NOT BETWEEN 0 AND 100")
        ),
        "revenue_not_above_fees": expect_no_rows(overstated_fee_types),
        "volume_reconciles": expect_no_rows(volume_mismatch),
    }


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging views and run their key, value and referential integrity tests."""
    staged = StagingViews(open_tables(spark, data_dir))
    staged.create_views()
    return run_assertions(
        staging_assertions(staged), ["table_name", "column_name", "test_name"]
    )


def mart_build_with_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the four marts, then test the stored tables. Failures are reported, not repaired."""
    staged = StagingViews(open_tables(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    build_marts(staged, warehouse)
    tests = mart_assertions(staged, warehouse)
    return run_assertions(
        {(name,): test for name, test in tests.items()}, ["test_name"]
    )
