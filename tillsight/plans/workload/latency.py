"""Execution and queueing times from the query log, in milliseconds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    desc,
    lit,
    percentile_approx,
)

from tillsight.functions.dates import truncate_to_week
from tillsight.operators.percentiles import MEDIAN_RANKS, median, values_at_ranks
from tillsight.operators.ranking import global_row_number, top_n_per_group
from tillsight.sources.raw import open_tables
from tillsight.sources.scratch import materialise

DISTINCT_COUNT_STATEMENT = "select count(distinct"
QUANTILES = {"exec_p50": 0.5, "exec_p95": 0.95, "exec_p99": 0.99}
# An estimate's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000


def query_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise execution and queueing time per warehouse, with an exact median and p95."""
    histogram = materialise(
        open_tables(spark, data_dir)
        .statements(col("execution_time").isNotNull())
        .groupBy("warehouse_name", "execution_time")
        .agg(
            count("*").alias("statements"),
            F.sum("queued_overload_time").alias("queued_total"),
            F.max("queued_overload_time").alias("queued_max"),
        )
    )
    ranks = {
        **MEDIAN_RANKS,
        "exec_p95": lambda row_count: _integer_divide(row_count * 95, 100),
    }
    aggregations = (
        F.sum("statements").alias("queries_seen"),
        F.max("execution_time").alias("exec_max"),
        F.sum("queued_total").alias("queued_total"),
        F.max("queued_max").alias("queued_max"),
    )
    summary = values_at_ranks(
        histogram,
        ["warehouse_name"],
        "execution_time",
        "statements",
        ranks,
        aggregations,
    )
    return summary.select(
        "warehouse_name",
        "queries_seen",
        median().alias("exec_p50"),
        "exec_p95",
        "exec_max",
        "queued_total",
        "queued_max",
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate execution time percentiles per warehouse and week using mergeable sketches."""
    estimates = percentile_approx(
        "execution_time", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        open_tables(spark, data_dir)
        .statements(col("execution_time").isNotNull())
        .groupBy("warehouse_name", truncate_to_week("start_time").alias("week_start"))
        .agg(
            count("*").alias("query_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("execution_time").alias("exec_max"),
        )
    )


def recent_queries_per_session(
    spark: SparkSession,
    data_dir: str,
    starting_with: str = DISTINCT_COUNT_STATEMENT,
    limit: int = 3,
) -> DataFrame:
    """Return timings for each session's latest queries that start with the given prefix."""
    runs = _get_statement_runs(spark, data_dir, starting_with)
    latest = top_n_per_group(
        runs, ["session_id"], _latest_first(), limit, name="recency"
    )
    return latest.select("session_id", "recency", *runs.drop("session_id").columns)


def latest_statements(
    spark: SparkSession,
    data_dir: str,
    starting_with: str = DISTINCT_COUNT_STATEMENT,
    limit: int = 3,
) -> DataFrame:
    """Return timings for the latest queries that start with the given prefix, across sessions."""
    latest = (
        _get_statement_runs(spark, data_dir, starting_with)
        .orderBy(*_latest_first())
        .limit(limit)
    )
    return latest.select(global_row_number(*_latest_first()).alias("recency"), "*")


def _get_statement_runs(
    spark: SparkSession, data_dir: str, starting_with: str
) -> DataFrame:
    matches_prefix = col("query_text").rlike(rf"(?i)\A\Q{starting_with}\E")
    return (
        open_tables(spark, data_dir)
        .statements(matches_prefix)
        .select(
            "session_id",
            "query_id",
            "start_time",
            "warehouse_name",
            "warehouse_size",
            col("execution_time").alias("execution_ms"),
            col("compilation_time").alias("compile_ms"),
            "bytes_scanned",
        )
    )


def _latest_first() -> list[Column]:
    return [desc("start_time"), asc("query_id")]


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
