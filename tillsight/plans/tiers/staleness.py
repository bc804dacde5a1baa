"""Measure the impact of late-arriving rows on a stale table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.functions.payments import approved_amount, auth_date
from tillsight.sources.raw import open_tables


def late_row_restatement(
    spark: SparkSession, data_dir: str, last_refresh: date = date(2025, 9, 15)
) -> DataFrame:
    """List the days that are stale or missing in a daily table last refreshed on a given date."""
    posted_before_refresh = col("posted_at") < timestamp_ntz_literal(last_refresh)
    daily_totals = (
        open_tables(spark, data_dir)
        .attempts()
        .groupBy(auth_date())
        .agg(
            count_if(posted_before_refresh).alias("seen_attempts"),
            count("*").alias("current_attempts"),
            sum_or_zero(when(posted_before_refresh, approved_amount())).alias(
                "seen_volume"
            ),
            sum_or_zero(approved_amount()).alias("current_volume_eur"),
        )
    )
    in_stale_table = col("seen_attempts") > 0
    volume_change = col("current_volume_eur") - col("seen_volume")
    return daily_totals.filter(col("seen_attempts") != col("current_attempts")).select(
        "auth_date",
        when(in_stale_table, "changed").otherwise("missing").alias("status"),
        when(in_stale_table, col("seen_attempts")).alias("stale_attempts"),
        "current_attempts",
        when(in_stale_table, col("seen_volume")).alias("stale_volume_eur"),
        "current_volume_eur",
        volume_change.cast("decimal(28,2)").alias("volume_change_eur"),
    )
