"""Search index updates, driven by a stream of new cases or by a schedule."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.plans.search.indexes import StoredIndex
from tillsight.sources.corpora import CASES
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.scratch import new_scratch_folder
from tillsight.sources.stored import Load
from tillsight.sources.warehouse import Warehouse
from tillsight.streaming.runtime import ONE_HOUR, REPLAY_BATCHES, replay, start_query


def live_case_index(warehouse: Warehouse) -> StoredIndex:
    """Return the index maintained by :func:`follow_case_index`."""
    return StoredIndex(warehouse, CASES, prefix="live_")


def follow_case_index(
    cases: DataFrame,
    tables: RawTables,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Index each new case and update the term statistics."""
    index = live_case_index(warehouse)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        index.add(tables.replacing(support_cases=batch_df), load)

    return start_query(index.terms, cases, warehouse, process_batch, interval)


def refresh_on_schedule(
    index: StoredIndex, tables: RawTables, interval: str = ONE_HOUR
) -> StreamingQuery:
    """Refresh an index from live tables immediately, then every ``interval`` until stopped.

    The rate source is only a timer. The index tracks its own progress, so the checkpoint does not
    need to be durable.
    """
    timer_df = (
        tables.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        timer_df.writeStream.foreachBatch(lambda *_: index.refresh(tables))
        .option("checkpointLocation", new_scratch_folder(tables.spark, "clock").path)
        .trigger(processingTime=interval)
        .start()
    )


def stream_search_index(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Index a stream of support cases, and return the term statistics when it ends."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_stream = partial(follow_case_index, tables=tables, warehouse=warehouse)
    replay(
        "live_case_index", tables, warehouse, ["support_cases"], start_stream, batches
    )
    statistics_df = live_case_index(warehouse).statistics()
    return statistics_df.withColumnRenamed("latest_date", "latest_opened_date")
