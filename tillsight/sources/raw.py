"""Access to the acquirer's raw tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from tillsight.sources.schemas import SCHEMAS


class RawTables:
    """Raw tables loaded by name through a ``read`` function, such as ``spark.table``."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read

    def __getitem__(self, name: str) -> DataFrame:
        """Return all rows of a table, including duplicates."""
        return self._read(name)

    def replacing(self, **overrides: DataFrame) -> "RawTables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return RawTables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def hides_rows_of(self, name: str) -> bool:
        """Return whether a row-level policy restricts access to the table."""
        return False

    def attempts(self, predicate: Column | None = None) -> DataFrame:
        """Return deduplicated authorisations. At-least-once delivery produces duplicates."""
        return self._once("authorisations", "auth_id", predicate)

    def statements(self, predicate: Column | None = None) -> DataFrame:
        """Return the deduplicated query history. Overlapping log exports produce duplicates."""
        return self._once("query_history", "query_id", predicate)

    def _once(self, name: str, key: str, predicate: Column | None) -> DataFrame:
        # Spark prunes columns through dropDuplicates but cannot push a filter below it. Partial
        # deduplication runs before the shuffle, and a later join on the key reuses the partitioning.
        df = self[name] if predicate is None else self[name].filter(predicate)
        return df.dropDuplicates([key])


def open_tables(spark: SparkSession, data_dir: str, live: bool = False) -> RawTables:
    """Open the tables at ``<data_dir>/<name>.parquet`` with their declared schemas.

    Each table's file listing is cached so that all steps of a job see the same rows. Set
    ``live`` to refresh the listing on every read, as long-running processes require.
    """

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

    return RawTables(spark, read_table if live else cache(read_table))
