"""Helpers for starting streaming queries and replaying stored data through them."""

import re
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.dates import truncate_to_day
from tillsight.functions.text import zero_pad
from tillsight.operators.arrivals import NewFiles
from tillsight.session import run_concurrently
from tillsight.sources.raw import RawTables
from tillsight.sources.schemas import FEEDS, SCHEMAS
from tillsight.sources.scratch import materialise
from tillsight.sources.stored import Load, StoredTable
from tillsight.sources.warehouse import Warehouse

ONE_MINUTE, ONE_HOUR = "1 minute", "1 hour"
REPLAY_BATCHES = 3


def start_query(
    output_table: StoredTable,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Load], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query in which ``process_batch`` loads each micro-batch into ``output_table``.

    On restart, Spark retries the unfinished batch with the same batch ID, and tables skip loads
    they have already applied. Together these give exactly-once processing.
    """
    checkpoints = warehouse.folder / "checkpoints"
    if output_table.exists and not checkpoints.holds(output_table.name):
        raise RuntimeError(
            f"{output_table.name} has no checkpoint, so new batches would pass for old"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, Load(batch_id))
        )
        .option("checkpointLocation", (checkpoints / output_table.name).path)
        .trigger(**trigger)
        .start()
    )


class LandingZone:
    """A per-consumer landing folder for the Parquet files of one raw table."""

    def __init__(self, warehouse: Warehouse, consumer: str, table: str):
        self._table = table
        self._folder = warehouse.folder / "inboxes" / consumer / table
        self._delivered = (self._folder / "delivered").create()
        self._packed = (self._folder / "packed").create()
        self._ledger = warehouse.registry(f"{consumer}_{table}_files")

    def stream(self, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the delivered files as a stream, using the table's declared schema."""
        return (
            self._folder.spark.readStream.schema(SCHEMAS[self._table])
            .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch)
            .parquet(self._delivered.path)
        )

    def deliver(self, df: DataFrame) -> None:
        """Deliver rows atomically, so the stream never sees a partial write."""
        folder_name = uuid4().hex
        df.write.parquet((self._folder / "packing" / folder_name).path)
        self._folder.rename(f"packing/{folder_name}", f"delivered/{folder_name}")

    def pack(self, df: DataFrame, batches: int) -> None:
        """Stage rows as batches in one pass, skipping any already staged or delivered."""
        new_files = NewFiles(self._ledger, df)
        if (df := new_files.rows()) is None:
            return
        key, arrival_column, _ = FEEDS[self._table]
        if self._delivered.entries() or self._packed.entries():
            reader = df.sparkSession.read.schema(SCHEMAS[self._table])
            existing_df = reader.parquet(
                self._delivered.path, self._packed.path, recursiveFileLookup=True
            )
            df = materialise(df.join(existing_df, key, "left_anti"))
        temp_path = f"packing/{uuid4().hex}"
        temp_folder = self._folder / temp_path
        batch_label = zero_pad(_batch_number(df, arrival_column, batches), 6)
        df.withColumn("batch", batch_label).write.partitionBy("batch").parquet(
            temp_folder.path
        )
        if not temp_folder.entries() and not self._delivered.entries():
            # Even an empty table needs one delivery, or its consumer would create no output.
            self.deliver(df)
        self._folder.rename(temp_path, f"packed/{len(self._packed.entries()):06d}")
        new_files.mark_read()

    def packed_batches(self) -> list[str]:
        """List the staged batches awaiting delivery, in order."""
        staged_folders = self._packed.entries()
        return [
            f"{folder}/{batch}"
            for folder in staged_folders
            for batch in (self._packed / folder).entries()
        ]

    def deliver_next_batch(self) -> None:
        """Deliver the earliest staged batch, if any."""
        for batch_path in self.packed_batches()[:1]:
            self._folder.rename(
                f"packed/{batch_path}", f"delivered/{re.sub('[/=]', '-', batch_path)}"
            )


def replay(
    consumer: str,
    tables: RawTables,
    warehouse: Warehouse,
    table_names: Sequence[str],
    start_stream: Callable[..., StreamingQuery],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay tables through ``start_stream``, one stream per table, in batches of equal time span.

    The query stops after each batch and resumes from its checkpoint for the next. Rerunning
    completes an interrupted replay and processes any rows added since the last run.
    """
    landing_zones = [LandingZone(warehouse, consumer, name) for name in table_names]
    staging_tasks = [
        partial(zone.pack, tables[name], batches)
        for name, zone in zip(table_names, landing_zones)
    ]
    run_concurrently(tables.spark, *staging_tasks)
    for _ in range(max(1, *(len(zone.packed_batches()) for zone in landing_zones))):
        for zone in landing_zones:
            zone.deliver_next_batch()
        start_stream(*[zone.stream() for zone in landing_zones]).awaitTermination()


def _batch_number(df: DataFrame, arrival_column: str, batches: int) -> Column:
    """Return a zero-based batch number by arrival date. Null dates go in the last batch."""
    day = unix_date(truncate_to_day(arrival_column))
    min_day, max_day = df.agg(zeroifnull(F.min(day)), zeroifnull(F.max(day))).first()
    return coalesce(
        floor((day - min_day) * batches / (max_day - min_day + 1)), lit(batches - 1)
    )
