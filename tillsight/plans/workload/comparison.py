"""Query performance across warehouses and concurrency levels. Times are in milliseconds."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    translate,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from tillsight.functions.dates import truncate_to_week
from tillsight.functions.text import apply_regex_replacements
from tillsight.operators.joins import null_safe_join
from tillsight.operators.percentiles import medians
from tillsight.operators.ranking import running_totals
from tillsight.operators.reshape import explode_records
from tillsight.sources.raw import open_tables
from tillsight.sources.scratch import materialise

_QUERY_NORMALISATION_RULES = (("'[^']*'|[0-9]+", "?"), (r"[ \t\r\n]+", " "))


def statement_shape(text_column: str) -> Column:
    """Normalise a query's literals, case and whitespace so that repeated runs group together."""
    return trim(
        translate(
            apply_regex_replacements(text_column, _QUERY_NORMALISATION_RULES),
            ascii_uppercase,
            ascii_lowercase,
        )
    )


def warehouse_workload_comparison(
    spark: SparkSession,
    data_dir: str,
    current: str = "etl_main",
    candidate: str = "etl_next",
) -> DataFrame:
    """Compare the weekly median execution time of each normalised query on two warehouses.

    A session's first run of a query on a warehouse is excluded as a cache warm-up.
    """
    is_timed = col("query_text").isNotNull() & col("execution_time").isNotNull()
    run_struct = struct("start_time", "query_id", "execution_time").alias("run")
    runs = materialise(
        open_tables(spark, data_dir)
        .statements(is_timed & col("warehouse_name").isin(current, candidate))
        .select(
            "session_id",
            "warehouse_name",
            statement_shape("query_text").alias("shape"),
            run_struct,
        )
    )
    # Subtract warm-ups from the histogram to avoid a skewed join or sort on very busy sessions.
    warmup_runs = runs.groupBy("session_id", "warehouse_name", "shape").agg(
        F.min("run").alias("run")
    )
    group_keys = ["week_start", "shape", "warehouse_name"]
    histogram = materialise(
        runs.withColumn("runs", lit(1))
        .unionByName(warmup_runs.withColumn("runs", lit(-1)))
        .withColumn("week_start", truncate_to_week("run.start_time"))
        .groupBy(*group_keys, "run.execution_time")
        .agg(F.sum("runs").alias("runs"))
        .filter("runs > 0")
    )

    def pivot_metric(warehouse: str, metric: str) -> Column:
        return F.max(when(col("warehouse_name") == warehouse, col(metric)))

    return (
        medians(histogram, group_keys, "execution_time", "runs")
        .groupBy("week_start", col("shape").alias("statement_shape"))
        .agg(
            zeroifnull(pivot_metric(current, "runs")).alias("current_runs"),
            zeroifnull(pivot_metric(candidate, "runs")).alias("candidate_runs"),
            pivot_metric(current, "median").alias("current_median_ms"),
            pivot_metric(candidate, "median").alias("candidate_median_ms"),
        )
        .withColumn("speedup", try_divide("current_median_ms", "candidate_median_ms"))
    )


def latency_by_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise execution and queueing time by the concurrency level when each query started.

    Concurrency is a running total of start (+1) and end (-1) events per warehouse, which avoids
    a range self-join regardless of how long queries run.
    """
    is_timed = col("execution_time").isNotNull() & (col("total_elapsed_time") > 0)
    epoch_seconds = expr("start_time - timestamp_ntz'1970-01-01'").cast("decimal(20,6)")
    queries = materialise(
        open_tables(spark, data_dir)
        .statements(is_timed)
        .withColumn("instant", (1000 * epoch_seconds).cast("decimal(24,3)"))
        .drop("query_id", "session_id", "query_text", "start_time")
    )
    end_ms = col("instant") + col("total_elapsed_time")
    events = explode_records(
        [{"instant": col("instant"), "step": 1}, {"instant": end_ms, "step": -1}]
    )
    deltas = materialise(
        queries.select("warehouse_name", events)
        .groupBy("warehouse_name", "instant")
        .agg(F.sum("step").alias("step"))
    )
    concurrency = running_totals(
        deltas, ["warehouse_name"], ["instant"], {"concurrency": col("step")}
    )

    queue_aggs = F.sum("queued_total").alias("queued_total"), F.max("queued_max").alias(
        "queued_max"
    )
    group_keys = ["warehouse_name", "concurrency"]
    queued_ms = col("queued_overload_time")
    histogram = materialise(
        null_safe_join(queries, materialise(concurrency), ["warehouse_name", "instant"])
        .withColumns({"queued_total": queued_ms, "queued_max": queued_ms})
        .groupBy(*group_keys, "execution_time")
        .agg(count("*").alias("statement_count"), *queue_aggs)
    )
    summary = medians(
        histogram, group_keys, "execution_time", "statement_count", queue_aggs
    )
    return summary.withColumnRenamed("median", "exec_p50")
