"""Incremental ingestion from growing source tables, in numbered loads.

Progress is tracked by file rather than by a timestamp watermark. Only unprocessed files are read,
and only rows with a new key are kept. Each row is therefore ingested exactly once, regardless of
its timestamp or how often files are redelivered, compacted or rewritten.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillsight.functions.dates import in_period
from tillsight.operators.incremental import append_new_keys
from tillsight.operators.reconcile import fingerprint_of_all
from tillsight.session import run_concurrently
from tillsight.sources.journal import Registry
from tillsight.sources.raw import RawTables
from tillsight.sources.schemas import FEEDS
from tillsight.sources.stored import Load, StoredTable
from tillsight.sources.warehouse import Warehouse

INPUTS_CHANGED = "a table that it joins has changed"


class NewFiles:
    """The input files of ``rows`` that are not yet marked as read in ``registry``."""

    def __init__(self, registry: Registry, rows: DataFrame):
        self._ledger, self._rows = registry, rows
        self._paths = _paths_by_digest(rows)

    def rows(self) -> DataFrame | None:
        """Return rows from unread files, or None if all are read. Derived DataFrames are all new."""
        unread = self._paths.keys() - self._ledger.entries().get("read", {}).get(
            "digests", []
        )
        if len(unread) == len(self._paths):
            return self._rows
        paths = [self._paths[digest] for digest in unread]
        return (
            self._rows.filter(col("_metadata.file_path").isin(paths)) if paths else None
        )

    def mark_read(self) -> None:
        """Mark the files as read. Call this only after all their rows are stored."""
        self._ledger.set_all({"read": {"digests": sorted(self._paths)}})


class IngestionLog:
    """The ``arrived_<name>`` log tables, which store each source row once, by load.

    All incrementally maintained tables in a warehouse consume these logs independently.
    """

    def __init__(self, warehouse: Warehouse, *names: str):
        self._warehouse = warehouse
        self.logs = {name: warehouse.table(f"arrived_{name}") for name in names}

    def take(self, tables: RawTables, cut_offs: Sequence[date] = ()) -> Iterator[Load]:
        """Ingest all new rows, yielding each load once it is committed to every log.

        A warehouse's initial loads are split by arrival time at ``cut_offs``, and a final load
        ingests the remainder. A load committed to only some logs is completed first.
        """
        trackers = self._new_files(tables)
        unread = {name: tracker.rows() for name, tracker in trackers.items()}
        while load := self._next_load(any(df is not None for df in unread.values())):
            cut_off = (
                None
                if load.full_reason
                else dict(enumerate(cut_offs, 1)).get(load.number)
            )
            batches = {}
            for name in (
                name for name, log in self.logs.items() if not log.has_load(load)
            ):
                df, arrival = tables[name], FEEDS[name].arrival
                if not load.full_reason:
                    df = df.limit(0) if unread[name] is None else unread[name]
                batches[name] = df.filter(in_period(arrival, None, cut_off))
                unread[name] = (
                    df.filter(in_period(arrival, cut_off, None)) if cut_off else None
                )
            self.land(load, batches)
            yield load
        for tracker in trackers.values():
            tracker.mark_read()

    def take_all(self, tables: RawTables, reason: str) -> None:
        """Rebuild the logs from all source rows with a full load."""
        trackers = self._new_files(tables)
        self.land(
            Load(max(self._progress()) + 1, reason),
            {name: tables[name] for name in trackers},
        )
        for tracker in trackers.values():
            tracker.mark_read()

    def land(self, load: Load, batches: Mapping[str, DataFrame]) -> None:
        """Append each batch to its log, skipping keys that are already present."""

        def append_batch(name: str, rows: DataFrame) -> None:
            key, arrival, has_duplicates = FEEDS[name]
            append_new_keys(
                self.logs[name], rows, [key], load, arrival, has_copies=has_duplicates
            )

        run_concurrently(
            self._warehouse.spark,
            *[partial(append_batch, *entry) for entry in batches.items()],
        )

    def loads_after(self, load_number: int | None) -> list[Load]:
        """Return the fully committed loads that a consumer needs after ``load_number``."""
        first, *others = self.logs.values()
        return [
            x
            for x in first.loads_after(load_number)
            if all(log.has_load(x) for log in others)
        ]

    def _progress(self) -> list[int]:
        return [log.last_load or 0 for log in self.logs.values()]

    def _next_load(self, has_unread_rows: bool) -> Load | None:
        last_complete = min(self._progress())
        incomplete = [
            load
            for log in self.logs.values()
            for load in log.loads_after(last_complete)[:1]
        ]
        if incomplete:
            return max(incomplete, key=lambda load: load.number)
        return Load(last_complete + 1) if has_unread_rows else None

    def _new_files(self, tables: RawTables) -> dict[str, NewFiles]:
        return {
            name: NewFiles(self._warehouse.registry(f"{log.name}_files"), tables[name])
            for name, log in self.logs.items()
        }


def refresh_incrementally(
    warehouse: Warehouse,
    target: StoredTable,
    tables: RawTables,
    join_inputs: Sequence[DataFrame],
    merge: Callable[[DataFrame, Load], object],
    cut_offs: Sequence[date] = (),
) -> None:
    """Ingest new authorisations and ``merge`` each load into ``target`` while ingesting the next.

    The aggregates cannot be updated incrementally if any of ``join_inputs`` has changed since they
    were computed. In that case a single full load runs instead and records this as its reason.
    """
    ingestion = IngestionLog(warehouse, "authorisations")
    log = ingestion.logs["authorisations"]
    ingest_next = partial(next, ingestion.take(tables, cut_offs), None)
    _, fingerprint = run_concurrently(
        tables.spark, ingest_next, partial(fingerprint_of_all, join_inputs)
    )
    is_stale = target.last_inputs not in (None, fingerprint)

    def merge_pending_loads() -> None:
        for load in [] if is_stale else log.loads_after(target.last_load):
            merge(log.read_load(load), replace(load, inputs=fingerprint))

    while run_concurrently(tables.spark, ingest_next, merge_pending_loads)[0]:
        continue
    if is_stale:
        if log.last_load == target.last_load:
            log.append(log.read().limit(0), log.next_load(), labels=[])
        merge(log.read(), Load(log.last_load, INPUTS_CHANGED, inputs=fingerprint))


def _paths_by_digest(rows: DataFrame) -> dict[int, str]:
    """Return a plain scan's files, keyed by a hash of path, size and mtime, without opening them."""
    is_scan = rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    files = rows.inputFiles() if is_scan else []
    if not files:
        return {}
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]
    metadata_df = (
        rows.sparkSession.read.format("binaryFile")
        .load(escaped_paths)
        .select("_metadata.*")
    )
    digest = xxhash64("file_path", "file_size", "file_modification_time")
    return dict(metadata_df.select(digest, "file_path").collect())
