"""An event summary refreshed on demand, with a log of each refresh."""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillsight.operators.arrivals import IngestionLog
from tillsight.operators.changes import join_versions
from tillsight.operators.incremental import merge_totals
from tillsight.plans.telemetry.events import (
    EVENT_GROUP_KEY,
    aggregate_events,
    with_mean_latency,
)
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import open_tables
from tillsight.sources.stored import FIRST_LOAD, Load
from tillsight.sources.warehouse import Warehouse

_LOG_SCHEMA = """
    refresh_no int, refresh_trigger string, refresh_action string, new_reports bigint,
    groups_inserted bigint, groups_updated bigint, table_rows bigint, duration_ms bigint"""


class MaintainedEventSummary:
    """An incrementally maintained summary of the ``reports`` table.

    Its checkpoint is the last processed version of ``reports``. That version is stored together
    with the summary rows, so a new process resumes exactly where the previous one stopped.
    """

    def __init__(self, warehouse: Warehouse):
        self.intake = IngestionLog(warehouse, "terminal_telemetry")
        self.reports = self.intake.logs["terminal_telemetry"]
        self.summary = warehouse.table("terminal_event_summary")
        self.log = warehouse.table("terminal_event_refreshes")

    def refresh(self, trigger: str) -> str:
        """Process pending reports, log the refresh and return FULL, INCREMENTAL or NO_DATA."""
        start_time = time.perf_counter()
        pending_reports, load = self._unread_reports()
        pending_count = pending_reports.count()
        action = (
            "FULL"
            if load.full_reason
            else "INCREMENTAL" if pending_count else "NO_DATA"
        )
        if action == "NO_DATA":
            group_counts = (0, 0, self.summary.read().count())
        else:
            before = self.summary.read() if self.summary.exists else None
            totals = aggregate_events(pending_reports)
            merge_totals(
                self.summary, totals, EVENT_GROUP_KEY, load, finish=with_mean_latency
            )
            group_counts = _count_group_changes(before, self.summary.read())
        duration_ms = round(1000 * (time.perf_counter() - start_time))
        log_load = self.log.next_load()
        entry = (
            log_load.number,
            trigger,
            action,
            pending_count,
            *group_counts,
            duration_ms,
        )
        self.log.append(
            create_local_dataframe(self.log.spark, [entry], _LOG_SCHEMA), log_load
        )
        return action

    def _unread_reports(self) -> tuple[DataFrame, Load]:
        processed_version = self.summary.last_load
        latest_version = self.reports.version
        if processed_version is None:
            return self.reports.read(latest_version), Load(latest_version, FIRST_LOAD)
        appended = self.reports.read_appended(processed_version, latest_version)
        if appended is None:
            return self.reports.read(latest_version), Load(
                latest_version, "earlier reports were changed"
            )
        return appended, Load(latest_version)


def refresh_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2025, 7, 1),
) -> DataFrame:
    """Ingest two report batches, refresh on demand and on schedule after each; return the log."""
    warehouse = Warehouse(spark, warehouse_dir)
    event_summary = MaintainedEventSummary(warehouse)
    for _ in event_summary.intake.take(open_tables(spark, data_dir), [cut_off]):
        event_summary.refresh("MANUAL" if event_summary.summary.exists else "CREATION")
        # Use a new instance, since a scheduled run starts from persisted state only.
        MaintainedEventSummary(warehouse).refresh("SCHEDULED")
    return event_summary.log.read()


def _count_group_changes(
    before: DataFrame | None, after: DataFrame
) -> tuple[int, int, int]:
    """Return the inserted, updated and total group counts after a refresh."""
    if before is None:
        group_count = after.count()
        return group_count, 0, group_count
    old, new = col("old"), col("new")
    joined = join_versions(before, after, EVENT_GROUP_KEY)
    is_updated = new.event_count > old.event_count
    return tuple(
        joined.agg(count_if(old.isNull()), count_if(is_updated), count(new)).first()
    )
