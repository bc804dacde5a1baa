"""Weekly business report and alerts on shifts in the decline reason distribution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_add, explode, when

from tillsight.functions.arithmetic import percent, sum_or_zero
from tillsight.functions.dates import in_period, truncate_to_week
from tillsight.functions.payments import approved_amount, booked_revenue, is_approved
from tillsight.sources.layouts import partition_by_period
from tillsight.sources.raw import open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.warehouse import Warehouse


def weekly_business_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    only_week_of: date | None = None,
) -> DataFrame:
    """Write volume, approval rate and net fee revenue for every week, or refresh a single week."""
    tables = open_tables(spark, data_dir)
    week_filter = None
    if only_week_of is not None:
        monday = only_week_of - timedelta(days=only_week_of.weekday())
        week_filter = in_period("auth_timestamp", monday, monday + timedelta(days=7))
    revenue = (
        tables["fee_lines"]
        .filter(booked_revenue().isNotNull())
        .groupBy("auth_id")
        .agg(F.sum("fee_amount_eur").alias("revenue"))
    )
    week_start = truncate_to_week("auth_timestamp")
    weekly_stats = (
        tables.attempts(week_filter)
        .join(revenue, "auth_id", "left")
        .groupBy(
            week_start.alias("week_start"), date_add(week_start, 7).alias("report_date")
        )
        .agg(
            count("*").alias("auth_attempts"),
            percent(count_if(is_approved()), count("*")).alias("approval_rate_pct"),
            sum_or_zero(approved_amount()).alias("processed_volume_eur"),
            sum_or_zero("revenue").cast("decimal(28,4)").alias("net_fee_revenue_eur"),
        )
    )
    reports = Warehouse(spark, warehouse_dir).table("weekly_business_report")
    return reports.overwrite_labels(
        weekly_stats, partition_by_period("week_start", "week")
    ).read()


def weekly_decline_alert(
    spark: SparkSession,
    data_dir: str,
    baseline_weeks: int = 4,
    alert_points: float = 5.0,
) -> DataFrame:
    """Flag decline reasons whose weekly share deviates from its trailing average."""
    counts = materialise(
        open_tables(spark, data_dir)
        .attempts(col("decline_reason").isNotNull())
        .groupBy(
            truncate_to_week("auth_timestamp").alias("week_start"), "decline_reason"
        )
        .agg(count("*").alias("decline_count"))
    )
    # Fill in missing weeks for every reason so each row in the window frame is one calendar week.
    calendar = counts.selectExpr(
        "sequence(min(week_start), max(week_start), interval 7 days)"
    )
    week_totals = counts.groupBy("week_start").agg(
        F.sum("decline_count").alias("week_total")
    )
    shares = (
        counts.select("decline_reason")
        .distinct()
        .withColumn("calendar", calendar.scalar())
        .select(explode("calendar").alias("week_start"), "decline_reason")
        .join(counts, ["week_start", "decline_reason"], "left")
        .fillna({"decline_count": 0})
        .join(week_totals, "week_start", "left")
        .withColumn("share_pct", percent("decline_count", "week_total"))
        .drop("week_total")
    )
    by_week = Window.partitionBy("decline_reason").orderBy("week_start")
    baseline_window = by_week.rowsBetween(-baseline_weeks, -1)
    has_baseline = count("share_pct").over(baseline_window) == baseline_weeks
    deviation = F.abs(F.round(col("share_pct") - col("baseline_pct"), 6))
    return shares.withColumn(
        "baseline_pct", when(has_baseline, avg("share_pct").over(baseline_window))
    ).withColumn("is_alert", (deviation > alert_points).eqNullSafe(True))
