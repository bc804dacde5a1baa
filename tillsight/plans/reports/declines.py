"""Approval rate analysis using decline reasons, merchant feedback and terminal errors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from tillsight.functions.arithmetic import percent, divide_or_zero
from tillsight.functions.dates import truncate_to_month
from tillsight.functions.documents import get_json_date, get_json_integer
from tillsight.functions.payments import auth_date, auth_month, is_approved
from tillsight.functions.text import contains_any
from tillsight.operators.joins import union_all
from tillsight.operators.ranking import global_window
from tillsight.plans.telemetry.events import (
    SEVERITIES_SCHEMA,
    error_count,
    parse_reports,
)
from tillsight.sources.raw import RawTables, open_tables

DECLINE_KEYWORDS = ("issuer", "declin")


def decline_reason_shift(
    spark: SparkSession, data_dir: str, focus_month: date = date(2025, 8, 1)
) -> DataFrame:
    """Compare the distribution of decline reasons in ``focus_month`` with all other months."""
    in_focus_month = auth_month() == lit(focus_month.replace(day=1))
    conditions = {"focus_count": in_focus_month, "baseline_count": ~in_focus_month}
    reason_counts = (
        open_tables(spark, data_dir)
        .attempts(col("decline_reason").isNotNull())
        .groupBy("decline_reason")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    focus, baseline = (
        percent(name, F.sum(name).over(global_window())) for name in conditions
    )
    return reason_counts.withColumns(
        {
            "focus_share_pct": focus,
            "baseline_share_pct": baseline,
            "shift_points": focus - baseline,
        }
    )


def approval_dip_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the lowest approval rate and its driver, and count decline mentions."""
    tables = open_tables(spark, data_dir)
    by_month = Window.partitionBy("auth_month")
    all_rows = global_window()
    reason = col("decline_reason")
    is_dip = col("is_dip")
    approval_rate = percent(
        F.sum("approvals").over(by_month), F.sum("attempts").over(by_month)
    )
    dip_month = min_by("auth_month", struct("approval_rate_pct", "auth_month")).over(
        all_rows
    )
    monthly_reason_counts = (
        tables.attempts()
        .groupBy(auth_month(), reason)
        .agg(
            count("*").alias("attempts"),
            count_if(is_approved()).alias("approvals"),
            count(reason).alias("declines"),
        )
        .withColumn("approval_rate_pct", approval_rate)
        .withColumn("is_dip", col("auth_month") == dip_month)
    )
    shift_sort_key = when(is_dip & reason.isNotNull(), struct(-col("shift"), reason))
    driver_declines = F.sum(
        when(reason == col("driver_reason"), col("declines")).otherwise(0)
    )
    driver_share = divide_or_zero(driver_declines, F.sum("declines"), 100)
    monthly_stats = (
        monthly_reason_counts.withColumn("shift", _share_shift())
        .withColumn("driver_reason", min_by(reason, shift_sort_key).over(all_rows))
        .groupBy("auth_month", "approval_rate_pct", "is_dip", "driver_reason")
        .agg(
            when(col("driver_reason").isNotNull(), driver_share).alias(
                "reason_share_pct"
            )
        )
    )
    return monthly_stats.join(
        _count_decline_mentions(tables), "auth_month", "left"
    ).fillna(0, ["matching_cases", "matching_feedback"])


def terminal_errors_vs_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approval rates on merchant days with terminal errors, no errors or no telemetry."""
    tables = open_tables(spark, data_dir)
    schema = f"struct<merchant_id: variant, reported_at: variant, events: {SEVERITIES_SCHEMA}>"
    daily_errors = (
        parse_reports(tables["terminal_telemetry"], schema)
        .groupBy(
            get_json_integer("document.merchant_id").alias("merchant_id"),
            get_json_date("document.reported_at").alias("auth_date"),
        )
        .agg(count_if(error_count("document.events") > 0).alias("error_reports"))
    )
    daily_attempts = (
        tables.attempts()
        .groupBy("merchant_id", auth_date())
        .agg(count("*").alias("attempts"), count_if(is_approved()).alias("approvals"))
    )
    errors = col("error_reports")
    state = when(errors.isNull(), "silent").when(errors > 0, "error").otherwise("clean")
    return (
        daily_attempts.join(daily_errors, ["merchant_id", "auth_date"], "left")
        .groupBy(
            truncate_to_month("auth_date").alias("auth_month"),
            state.alias("terminal_state"),
        )
        .agg(
            count("merchant_id").alias("merchant_days"),
            F.sum("attempts").alias("auth_attempts"),
            F.sum("approvals").alias("approved_count"),
        )
        .withColumn("approval_rate_pct", percent("approved_count", "auth_attempts"))
    )


def _share_shift() -> Column:
    """Return a reason's dip-month share minus its baseline share, scaled by both denominators.

    Cross-multiplying keeps the values integral, which preserves the order and makes ties exact.
    """
    dip_count = when(col("is_dip"), col("declines")).otherwise(0).cast("decimal(18,0)")
    baseline_count = col("declines") - dip_count
    baseline_total = greatest(F.sum(baseline_count).over(global_window()), lit(1))
    reason_baseline = F.sum(baseline_count).over(Window.partitionBy("decline_reason"))
    return dip_count * baseline_total - reason_baseline * F.sum(dip_count).over(
        global_window()
    )


def _count_decline_mentions(tables: RawTables) -> DataFrame:
    """Count the support cases and feedback comments that contain decline keywords, per month."""

    def find_mentions(
        table: str, text_col: str, date_col: str, count_col: str
    ) -> DataFrame:
        matching = tables[table].filter(contains_any(text_col, *DECLINE_KEYWORDS))
        return matching.select(
            truncate_to_month(date_col).alias("auth_month"), lit(1).alias(count_col)
        )

    cases = find_mentions("support_cases", "case_text", "opened_date", "matching_cases")
    feedback = find_mentions(
        "merchant_feedback", "feedback_text", "feedback_date", "matching_feedback"
    )
    counts = [
        count(name).alias(name) for name in ("matching_cases", "matching_feedback")
    ]
    return union_all([cases, feedback]).groupBy("auth_month").agg(*counts)
