"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder, then a journal entry commits the list of folders that
make up the table. Data is never overwritten or deleted, so an interrupted job leaves the previous
version readable, a table can be rewritten from its own data, and old versions support time travel.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tillsight.session import run_concurrently
from tillsight.sources.folders import Folder
from tillsight.sources.journal import Journal
from tillsight.sources.layouts import LABEL_COLUMN, Layout
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.sizing import TARGET_FILE_BYTES

FIRST_LOAD = "first load"
COMPACT_EVERY = 100
# String IDs account for most of a table's size, and Snappy compresses them poorly.
COMPRESSION = "zstd"

_RESET_OPERATIONS = ("replace", "drop")

PartitionLabels = Sequence[str] | Callable[[], Sequence[str]]


class MissingTable(LookupError):
    """Raised when a table or table version does not exist."""


@dataclass(frozen=True)
class Load:
    """Metadata for one batch of rows.

    Load numbers must increase: a table skips any load at or below its last applied number.
    A load with a ``full_reason`` is a full refresh and replaces the stored data. ``inputs`` is a
    fingerprint of the other tables that its rows were joined to.
    """

    number: int
    full_reason: str | None = None
    rows_read: int | None = None
    inputs: str | None = None


@dataclass(frozen=True)
class _Version:
    """A journal entry. ``folders`` maps each folder to its partition labels, or None if unknown."""

    number: int
    operation: str
    schema: dict
    layout: Layout | None
    folders: dict[str, list[str] | None]
    added: list[str]
    load: Load | None
    last_load: int | None


class StoredTable:
    """A named warehouse table that supports a single writer and concurrent readers."""

    def __init__(self, root: Folder, name: str):
        self.name = name
        self.spark = root.spark
        self._root = root
        self._journal = Journal(root / name / "versions")
        self._last_read: _Version | None = None

    @property
    def version(self) -> int:
        """The current version number, starting at 1, or 0 before the first write."""
        return len(self._journal)

    @property
    def exists(self) -> bool:
        base = self._base()
        return base is not None and base.operation != "drop"

    @property
    def layout(self) -> Layout | None:
        return self._state().layout

    @property
    def last_load(self) -> int | None:
        """The last applied load number, or None if the table is not maintained by loads."""
        base = self._base()
        return base.last_load if base else None

    @property
    def last_inputs(self) -> str | None:
        """The ``inputs`` fingerprint of the last applied load."""
        last_load = self.last_load
        return (
            None
            if last_load is None
            else self._state_after(Load(last_load)).load.inputs
        )

    def next_load(self, full_reason: str | None = None) -> Load:
        """Return a load with the next sequence number."""
        return Load((self.last_load or 0) + 1, full_reason)

    def has_load(self, load: Load) -> bool:
        """Return whether the load was already applied, in which case a retry must skip it."""
        last_load = self.last_load
        return last_load is not None and last_load >= load.number

    def is_extended_by(self, load: Load | None) -> bool:
        """Return whether the load is incremental rather than an initial load or full refresh."""
        base = self._base()
        if base is None or base.operation == "drop" or (load and load.full_reason):
            return False
        if load and base.last_load is None:
            raise ValueError(
                f"{self.name} was written whole, so only a full load can follow"
            )
        return True

    def loads_after(self, load_number: int | None) -> list[Load]:
        """Return, in order, the loads a consumer needs to catch up from ``load_number``."""
        loads = []
        for snapshot in self._newest_first():
            if (
                snapshot.load
                and load_number is not None
                and snapshot.load.number <= load_number
            ):
                break
            if snapshot.load:
                loads.insert(0, snapshot.load)
            if snapshot.operation in _RESET_OPERATIONS:
                break
        return loads

    def read(
        self, version: int | None = None, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), pruning folders by partition ``labels``."""
        snapshot = self._state(version)
        return self._scan(_prune_folders(snapshot.folders, labels), snapshot)

    def read_load(self, load: Load) -> DataFrame:
        """Read the folders written by a load."""
        snapshot = self._state_after(load)
        return self._scan(snapshot.added, snapshot)

    def read_after(
        self, load: Load, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of a load's commit, pruning folders by partition ``labels``."""
        return self.read(self._state_after(load).number, labels)

    def labels_of_load(self, load: Load) -> list[str] | None:
        """Return the partition labels written by a load, or None if unknown."""
        snapshot = self._state_after(load)
        return _union_labels(snapshot.folders[path] for path in snapshot.added)

    def read_appended(self, after_version: int, end_version: int) -> DataFrame | None:
        """Return rows appended between two versions, or None if changes were not append-only."""
        snapshots = [
            self._state(version)
            for version in range(after_version + 1, end_version + 1)
        ]
        changes = [
            snapshot for snapshot in snapshots if snapshot.operation != "compact"
        ]
        if any(change.operation != "append" for change in changes):
            return None
        return self._scan(
            [path for change in changes for path in change.added],
            self._state(end_version),
        )

    def labels_of(self, rows: DataFrame) -> list[str] | None:
        """Return the partition labels of ``rows``, or None (all partitions) without a layout."""
        layout = self.layout
        return distinct_labels(rows, layout.label()) if layout else None

    def replace(
        self, rows: DataFrame, layout: Layout | None = None, load: Load | None = None
    ) -> "StoredTable":
        """Create the table, or replace all of its rows."""
        base = self._base()
        return self._commit(
            base, "replace", rows, layout, {}, self._write(rows, layout), load
        )

    def append(
        self,
        rows: DataFrame,
        load: Load | None = None,
        labels: PartitionLabels | None = None,
    ) -> "StoredTable":
        """Append rows, unless the load was already applied.

        For tables without a layout, ``labels`` tag the new folder for pruning on later reads. If
        ``labels`` is a callable, it runs concurrently with the write.
        """
        return self._add(rows, load, lambda df, layout: self._write(df, layout, labels))

    def adopt(
        self,
        sources: Sequence["StoredTable"],
        label: str,
        columns: Sequence[str],
        load: Load,
        labels: Sequence[str] | None = None,
    ) -> "StoredTable":
        """Zero-copy append ``columns`` from partition ``label`` of ``sources``, as of ``load``."""
        snapshots = [source._state_after(load) for source in sources]
        paths = [
            path
            for snapshot in snapshots
            for path in _prune_folders(snapshot.folders, [label])
        ]
        schema_df = sources[0].read(labels=[]).select(*columns)
        return self._add(schema_df, load, lambda *_: dict.fromkeys(paths, labels))

    def rewrite(
        self, labels: Collection[str] | None, rows: DataFrame, load: Load | None = None
    ) -> "StoredTable":
        """Replace the folders matching ``labels`` with ``rows``, leaving the others unchanged."""
        base = self._state()
        rows = self._conform(rows, base)
        affected_labels = _union_labels(
            [labels, *map(base.folders.get, _prune_folders(base.folders, labels))]
        )
        retained = _exclude_folders(base.folders, labels)
        added = self._write(rows, base.layout, affected_labels)
        return self._commit(base, "rewrite", rows, base.layout, retained, added, load)

    def overwrite_labels(
        self, rows: DataFrame, layout: Layout, load: Load | None = None
    ) -> "StoredTable":
        """Dynamically overwrite the partitions in ``rows``, creating the table if needed."""
        if not self.is_extended_by(load):
            return self.replace(rows, layout, load)
        base = self._state()
        if base.layout != layout:
            raise ValueError(
                f"{self.name} is laid out as {base.layout}, not as {layout}"
            )
        rows = self._conform(rows, base)
        added = self._write(rows, layout)
        retained = _exclude_folders(
            base.folders, [labels[0] for labels in added.values()]
        )
        return self._commit(base, "rewrite", rows, layout, retained, added, load)

    def compact(self) -> "StoredTable":
        """Compact small folders with identical labels. Appends trigger this periodically."""
        base = self._state()
        paths_by_labels: dict[tuple[str, ...] | None, list[str]] = {}
        for path, labels in base.folders.items():
            if (self._root / path).size_bytes() < TARGET_FILE_BYTES:
                paths_by_labels.setdefault(
                    None if labels is None else tuple(labels), []
                ).append(path)
        retained, added = dict(base.folders), {}
        for labels, paths in paths_by_labels.items():
            if len(paths) > 1:
                added |= self._write(
                    self._scan(paths, base).hint("rebalance"), base.layout, labels
                )
                retained = {
                    path: folder_labels
                    for path, folder_labels in retained.items()
                    if path not in paths
                }
        return self._commit(
            base, "compact", self._scan([], base), base.layout, retained, added, None
        )

    def clone(self, name: str) -> "StoredTable":
        """Create a shallow (zero-copy) clone that can be modified independently."""
        snapshot = self._state()
        target = StoredTable(self._root, name)
        schema_df = self._scan([], snapshot)
        return target._commit(
            target._base(),
            "replace",
            schema_df,
            snapshot.layout,
            snapshot.folders,
            {},
            None,
        )

    def drop(self) -> None:
        """Drop the table. Earlier versions remain readable."""
        base = self._state()
        self._commit(base, "drop", self._scan([], base), None, {}, {}, None)

    def folders_in_use(self, num_versions: int) -> set[str]:
        """The folders, within the warehouse's tables, that the newest ``versions`` read."""
        return {
            path
            for snapshot in islice(self._newest_first(), num_versions)
            for path in snapshot.folders
        }

    def last_full_reason(self) -> str | None:
        """Return why the latest commit was a full refresh, or None if it was incremental."""
        return _get_full_refresh_reason(self._state())

    def history(self) -> DataFrame:
        """Return one row per version. History is committed with the data, so the two stay in sync."""
        entries = [
            (
                self.name,
                snapshot.number,
                snapshot.operation,
                "FULL" if _get_full_refresh_reason(snapshot) else "INCREMENTAL",
                _get_full_refresh_reason(snapshot),
                snapshot.load and snapshot.load.number,
                snapshot.load and snapshot.load.rows_read,
            )
            for snapshot in map(self._entry, range(1, self.version + 1))
        ]
        return create_local_dataframe(
            self.spark,
            entries,
            "table_name string, version int, operation string, refresh_mode string,"
            " full_reason string, load_number bigint, rows_read bigint",
        )

    def _add(
        self, rows: DataFrame, load: Load | None, write: Callable[..., dict]
    ) -> "StoredTable":
        base = self._base()
        if load and self.has_load(load):
            return self
        if not self.is_extended_by(load):
            operation = "replace" if base else "append"
            return self._commit(
                base, operation, rows, None, {}, write(rows, None), load
            )
        rows = self._conform(rows, base)
        added = write(rows, base.layout)
        self._commit(base, "append", rows, base.layout, base.folders, added, load)
        return self.compact() if self.version % COMPACT_EVERY == 0 else self

    def _base(self) -> _Version | None:
        latest_version = self.version
        return self._entry(latest_version) if latest_version else None

    def _newest_first(self) -> Iterable[_Version]:
        return map(self._entry, range(self.version, 0, -1))

    def _state_after(self, load: Load) -> _Version:
        for snapshot in self._newest_first():
            if snapshot.load and snapshot.load.number == load.number:
                return snapshot
        raise MissingTable(f"load {load.number} was never applied to {self.name}")

    def _state(self, version: int | None = None) -> _Version:
        latest_version = self.version
        target_version = latest_version if version is None else version
        if (
            not 1 <= target_version <= latest_version
            or self._entry(target_version).operation == "drop"
        ):
            reason = (
                "does not exist"
                if version is None
                else f"has no version {target_version}"
            )
            raise MissingTable(f"table {self.name} in {self._root.path} {reason}")
        return self._entry(target_version)

    def _entry(self, version: int) -> _Version:
        snapshot = self._last_read
        if snapshot is None or snapshot.number != version:
            entry = self._journal.read(version)
            entry["layout"] = entry["layout"] and Layout(**entry["layout"])
            entry["load"] = entry["load"] and Load(**entry["load"])
            snapshot = self._last_read = _Version(**entry)
        return snapshot

    def _scan(self, folders: Iterable[str], snapshot: _Version) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        paths = [(self._root / folder).path for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _conform(self, rows: DataFrame, snapshot: _Version) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        expected_types = {field.name: field.dataType.simpleString() for field in schema}
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"{self.name} has the columns {expected_types}, not {dict(rows.dtypes)}"
            )
        return rows if rows.columns == schema.names else rows.select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        layout: Layout | None,
        labels: PartitionLabels | None = None,
    ) -> dict:
        folder = f"{self.name}/data/{uuid4().hex}"
        target = self._root / folder
        if layout is None and callable(labels):
            write = partial(rows.write.parquet, target.path, compression=COMPRESSION)
            return {folder: run_concurrently(self.spark, labels, write)[0]}
        if layout is None:
            rows.write.parquet(target.path, compression=COMPRESSION)
            return {folder: labels}
        writer = layout.arrange(rows).write.partitionBy(LABEL_COLUMN)
        writer.parquet(target.path, compression=COMPRESSION)
        partitions = {name: name.partition("=")[2] for name in target.entries()}
        return {
            f"{folder}/{name}": layout.found_under(label)
            for name, label in partitions.items()
        }

    def _commit(
        self,
        base: _Version | None,
        operation: str,
        schema_df: DataFrame,
        layout: Layout | None,
        retained: dict,
        added: dict,
        load: Load | None,
    ) -> "StoredTable":
        previous_load = (
            base.last_load if base and operation not in _RESET_OPERATIONS else None
        )
        snapshot = _Version(
            number=base.number + 1 if base else 1,
            operation=operation,
            schema=schema_df.schema.toNullable().jsonValue(),
            layout=layout,
            folders=retained | added,
            added=list(added),
            load=load,
            last_load=load.number if load else previous_load,
        )
        self._journal.publish(snapshot.number, asdict(snapshot))
        self._last_read = snapshot
        return self


def distinct_labels(rows: DataFrame, label: Column) -> list[str]:
    """Collect distinct partition labels. Cardinality is low: they are buckets or date periods."""
    return sorted(str(row[0]) for row in rows.select(label).distinct().collect())


def _prune_folders(folders: dict, labels: Collection[str] | None) -> list[str]:
    if labels is None:
        return list(folders)
    requested = set(labels)
    return [
        path
        for path, folder_labels in folders.items()
        if folder_labels is None or requested.intersection(folder_labels)
    ]


def _union_labels(label_lists: Iterable[Collection[str] | None]) -> list[str] | None:
    label_lists = list(label_lists)
    return None if None in label_lists else sorted(set().union(*label_lists))


def _exclude_folders(folders: dict, labels: Collection[str] | None) -> dict:
    excluded = set(_prune_folders(folders, labels))
    return {
        path: folder_labels
        for path, folder_labels in folders.items()
        if path not in excluded
    }


def _get_full_refresh_reason(snapshot: _Version) -> str | None:
    if snapshot.operation != "replace" and snapshot.number > 1:
        return None
    if snapshot.load is None:
        return "written whole"
    return snapshot.load.full_reason or FIRST_LOAD
