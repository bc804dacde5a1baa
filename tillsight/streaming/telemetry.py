"""Streaming aggregation of terminal reports into an event summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.changes import upsert
from tillsight.plans.telemetry.events import (
    EVENT_GROUP_KEY,
    SUMMARY_COLUMNS,
    aggregate_events,
    with_mean_latency,
)
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse
from tillsight.streaming.runtime import REPLAY_BATCHES, replay, start_query

SUMMARY_TABLE = "live_terminal_event_summary"
STATE_PARTITIONS = 4


def follow_event_summary(
    reports: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate events as reports arrive, and upsert the event groups that changed.

    The state is one row per event group, so it fits in Spark's state store. Batches emit running
    totals, so writes are idempotent. Each shuffle partition of the stream's session has its own
    state files, so a session with few partitions is much cheaper.
    """
    output_table = warehouse.table(SUMMARY_TABLE)
    return start_query(
        output_table,
        with_mean_latency(aggregate_events(reports)).select(*SUMMARY_COLUMNS),
        warehouse,
        lambda updates_df, _: upsert(output_table, updates_df, EVENT_GROUP_KEY),
        interval,
        output_mode="update",
    )


def stream_terminal_event_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain event counts and mean latency per model, type and severity from a stream."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    stream_warehouse = Warehouse(stream_session, warehouse.folder.path)
    start_stream = partial(follow_event_summary, warehouse=stream_warehouse)
    replay(
        SUMMARY_TABLE,
        tables,
        stream_warehouse,
        ["terminal_telemetry"],
        start_stream,
        batches,
    )
    return warehouse.table(SUMMARY_TABLE).read()
