"""Events in terminal reports. Payloads that are not a single JSON object are skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    posexplode,
)

from tillsight.functions import ColumnOrName
from tillsight.functions.arithmetic import percent, rounded_ratio, sum_as_decimal
from tillsight.functions.documents import get_json_integer
from tillsight.operators.ranking import global_row_number
from tillsight.operators.reshape import parse_json_documents
from tillsight.sources.raw import open_tables

EVENTS_SCHEMA = "array<struct<type: string, severity: string, latency_ms: variant>>"
SEVERITIES_SCHEMA = "array<struct<severity: string>>"
EVENT_GROUP_KEY = ("device_model", "event_type", "severity")
SUMMARY_COLUMNS = (*EVENT_GROUP_KEY, "event_count", "avg_latency_ms")

_STRING_FIELDS = (
    "terminal_id",
    "model",
    "firmware_version",
    "connectivity",
    "type",
    "severity",
)


def parse_reports(
    reports: DataFrame, schema: str = "variant", keep_rejected: bool = False
) -> DataFrame:
    """Parse each ``payload`` into a ``document``. Numbers in string fields keep all their digits."""
    return parse_json_documents(
        reports, "payload", schema, keep_rejected, _STRING_FIELDS
    )


def error_count(events: ColumnOrName) -> Column:
    """Count the events whose severity is exactly ``error`` (case-sensitive)."""
    return array_size(F.filter(events, lambda event: event.severity == "error"))


def flatten_events(reports: DataFrame) -> DataFrame:
    """Return one typed row per event, including fields from its parent report."""
    schema = f"struct<terminal_id: string, device: struct<model: string>, events: {EVENTS_SCHEMA}>"
    return (
        parse_reports(reports, schema)
        .select(
            "report_id",
            "document.terminal_id",
            "document.device.model",
            posexplode("document.events").alias("event_position", "event"),
        )
        .select(
            "report_id",
            "event_position",
            "terminal_id",
            col("model").alias("device_model"),
            col("event.type").alias("event_type"),
            "event.severity",
            get_json_integer("event.latency_ms").alias("latency_ms"),
        )
    )


def aggregate_events(reports: DataFrame) -> DataFrame:
    """Compute additive totals per event group from batch or streaming reports."""
    return (
        flatten_events(reports)
        .groupBy(*EVENT_GROUP_KEY)
        .agg(
            count("*").alias("event_count"),
            count("latency_ms").alias("timed_events"),
            sum_as_decimal("latency_ms").alias("total_latency_ms"),
        )
    )


def with_mean_latency(totals: DataFrame) -> DataFrame:
    """Add the mean latency, which, unlike its sum and count, cannot be merged incrementally."""
    mean = rounded_ratio("total_latency_ms", "timed_events", 1, precision=28)
    return totals.withColumn("avg_latency_ms", mean)


def telemetry_flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the events array of each terminal report into one typed row per event."""
    return flatten_events(open_tables(spark, data_dir)["terminal_telemetry"])


def terminal_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and mean latency per device model, type and severity in one pass."""
    totals = aggregate_events(open_tables(spark, data_dir)["terminal_telemetry"])
    return with_mean_latency(totals).select(*SUMMARY_COLUMNS)


def firmware_error_rate(
    spark: SparkSession, data_dir: str, min_events: int = 50
) -> DataFrame:
    """Rank firmware versions with at least ``min_events`` events by error rate."""
    schema = (
        f"struct<device: struct<firmware_version: string>, events: {SEVERITIES_SCHEMA}>"
    )
    events = col("document.events")
    sort_order = [desc("error_rate_pct"), asc_nulls_last("firmware_version")]
    return (
        parse_reports(open_tables(spark, data_dir)["terminal_telemetry"], schema)
        .groupBy("document.device.firmware_version")
        .agg(
            count_if(array_size(events) > 0).alias("report_count"),
            F.sum(array_size(events)).alias("total_events"),
            F.sum(error_count(events)).alias("error_events"),
        )
        .filter(col("total_events") >= min_events)
        .withColumn("error_rate_pct", percent("error_events", "total_events"))
        .withColumn("position", global_row_number(*sort_order))
    )
