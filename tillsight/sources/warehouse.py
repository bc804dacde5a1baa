"""Warehouse storage for tables, exported files and settings."""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.folders import Folder
from tillsight.sources.journal import Journal, Registry
from tillsight.sources.layouts import Layout
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.policies import PUBLIC, GovernedTables, PolicyRegistry
from tillsight.sources.raw import RawTables
from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.scratch import new_scratch_folder
from tillsight.sources.stored import StoredTable

log = logging.getLogger(__name__)

ROLE_SETTING = "spark.tillsight.role"


class FileSet:
    """Versioned file exports for other systems. A version is published only once complete."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._journal = Journal(folder / "versions")

    def replace(self, write: Callable[[Folder], None]) -> Folder:
        """Call ``write`` with a new folder, then publish that folder as the current version."""
        version = len(self._journal) + 1
        folder_name = f"v{version:06d}-{uuid4().hex[:8]}"
        write(self._folder / folder_name)
        self._journal.publish(version, {"folder": folder_name})
        return self._folder / folder_name

    def current(self) -> Folder:
        """Return the folder of the latest published version."""
        if not len(self._journal):
            raise LookupError(f"nothing was written to {self._folder.path} yet")
        return self._folder / self._journal.read(len(self._journal))["folder"]


class Warehouse:
    """A warehouse at ``path``, or by default a new one in the session's shared scratch folder.

    Readers should use :meth:`read` and :meth:`visible`, which enforce access policies for ``role``
    (the session's role by default). :meth:`table` and :meth:`raw_tables` expose the underlying
    storage and are intended for the jobs that maintain it.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, role: str | None = None
    ):
        self.spark = spark
        self.role = role or spark.conf.get(ROLE_SETTING, None)
        self.folder = (
            Folder(spark, str(path)) if path else new_scratch_folder(spark, "warehouse")
        )

    @property
    def policies(self) -> PolicyRegistry:
        return PolicyRegistry(self.spark, self.registry("policies"))

    def visible(self, tables: RawTables | None = None) -> GovernedTables:
        """Apply the caller's access policies to ``tables`` (the warehouse's own by default)."""
        governed_tables = self.policies.as_role(
            tables or self.raw_tables(), self.role or PUBLIC
        )
        if governed_tables.is_restricted and not self.role:
            log.warning(
                "%s is not set, so protected rows and values are hidden", ROLE_SETTING
            )
        return governed_tables

    def read(self, name: str) -> DataFrame:
        """Read a stored table with the caller's access policies applied."""
        return self.visible()[name]

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / "tables", name)

    def files(self, name: str) -> FileSet:
        return FileSet(self.folder / "files" / name)

    def registry(self, name: str) -> Registry:
        return Registry(self.folder / "registries" / name)

    def store(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Create or replace a table, then read it back."""
        return self.table(name).replace(df, layout).read()

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List data paths not referenced by the latest ``keep_versions`` of any table or clone.

        Call only when no job is running or waiting to resume. Deletion is left to the caller.
        """
        root = self.folder / "tables"
        table_names = root.entries()
        referenced = {
            path
            for name in table_names
            for path in self.table(name).folders_in_use(keep_versions)
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        data_paths = [
            f"{name}/data/{entry}"
            for name in table_names
            for entry in (root / name / "data").entries()
        ]
        return [(root / path).path for path in data_paths if path not in referenced]

    def raw_tables(self, missing_ok: bool = False) -> RawTables:
        """Return the tables unfiltered. With ``missing_ok``, missing raw tables read as empty."""

        def read_table(name: str) -> DataFrame:
            if missing_ok and not self.table(name).exists:
                return create_local_dataframe(self.spark, [], SCHEMAS[name])
            return self.table(name).read()

        return RawTables(self.spark, read_table)
