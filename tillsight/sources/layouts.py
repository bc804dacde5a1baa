"""Partitioning and bucketing layouts for stored tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr

from tillsight.sources.sizing import estimate_file_count

LABEL_COLUMN = "part_label"
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536


@dataclass(frozen=True)
class Layout:
    """A partition spec with one directory per label, so reads and rewrites can prune partitions.

    ``label_sql`` must produce non-null values that are safe in a file name. With ``period_sql``,
    each period has its own partitions, so an update does not affect other periods.
    """

    label_sql: str
    sort_key: str | None = None
    file_count: int | None = None
    period_sql: str | None = None

    def label(self) -> Column:
        """Return the expression for a row's partition label."""
        if self.period_sql:
            return concat_ws("_", expr(self.period_sql), expr(self.label_sql))
        return expr(self.label_sql)

    def found_under(self, label: str) -> list[str]:
        """Return a partition's lookup keys: its label with and without any period prefix."""
        return [label, label.partition("_")[2]] if self.period_sql else [label]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition label and, if there is a sort key, repartition by label and sort."""
        labelled = df.withColumn(LABEL_COLUMN, self.label())
        if self.sort_key is None:
            return labelled
        if self.file_count:
            partitioned = labelled.repartitionById(self.file_count, col(LABEL_COLUMN))
        else:
            partitioned = labelled.hint("rebalance", LABEL_COLUMN)
        return partitioned.sortWithinPartitions(LABEL_COLUMN, self.sort_key)


def cluster_by_key(key: str, sizing_df: DataFrame, unique: bool = True) -> Layout:
    """Return a layout hash-bucketed and sorted by ``key``, for bucket pruning and page skipping.

    A unique key fills the buckets evenly, with one file each. A non-unique key may be skewed,
    so adaptive query execution is used to split large buckets across several writers.
    """
    num_buckets = min(estimate_file_count(sizing_df, MIN_BUCKETS), MAX_BUCKETS)
    return Layout(
        f"int(pmod(xxhash64({key}), {num_buckets}))",
        key,
        num_buckets if unique else None,
    )


def monthly(layout: Layout, time_column: str) -> Layout:
    """Add monthly partitioning to a bucketed layout. A row's ``time_column`` must be immutable."""
    return Layout(
        layout.label_sql, layout.sort_key, None, f"trunc({time_column}, 'month')"
    )


def partition_by_period(date_column: str, period: str) -> Layout:
    """Return a layout with one partition per ``week`` or ``month`` of a date column."""
    return Layout(
        f"coalesce(string(trunc({date_column}, '{period}')), 'undated')", date_column
    )
