"""Deletes, upserts and lookups on stored tables, touching only the relevant partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from tillsight.operators.joins import filter_by_keys, null_safe_join
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise
from tillsight.sources.stored import StoredTable


def point_lookup(table: StoredTable, key: str, values: Sequence) -> DataFrame:
    """Return the rows with the given keys, pruning buckets if the table is clustered by ``key``."""
    labels = None
    if table.layout and table.layout.sort_key == key:
        key_schema = StructType([table.read(labels=[]).schema[key]])
        keys = create_local_dataframe(table.spark, zip(values), key_schema)
        labels = {
            str(row[0]) for row in keys.selectExpr(table.layout.label_sql).collect()
        }
    return table.read(labels=labels).filter(col(key).isin(list(values)))


def delete_where(table: StoredTable, condition: Column) -> StoredTable:
    """Delete the rows where ``condition`` is true. As in SQL, rows where it is null are kept."""
    labels = table.labels_of(table.read().filter(condition))
    return table.rewrite(
        labels, table.read(labels=labels).filter(~condition.eqNullSafe(True))
    )


def replace_keys(
    table: StoredTable,
    keys: DataFrame,
    rows: DataFrame,
    spread_by: str,
    labels: Sequence[str] | None = None,
) -> StoredTable:
    """Atomically delete all rows whose key is in the single-column ``keys`` and insert ``rows``.

    Pass the affected partitions as ``labels`` if the table layout cannot derive them from the keys.
    """
    labels = table.labels_of(keys) if labels is None else labels
    unmatched_df = without_keys(table.read(labels=labels), keys, spread_by)
    return table.rewrite(labels, unmatched_df.unionByName(rows))


def with_keys(rows: DataFrame, keys: DataFrame, spread_by: str) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys``."""
    return filter_by_keys(rows, keys, spread_by, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, spread_by: str) -> DataFrame:
    """Return the rows whose key is not in the single-column ``keys``."""
    return filter_by_keys(rows, keys, spread_by, "left_anti")


def compute_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the change set from ``old_df`` to ``new_df`` as full rows with a ``change_type``."""
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        join_versions(old_df, new_df, [key])
        .filter(~before.eqNullSafe(after))
        .select(coalesce(after, before).alias("row"), change_type.alias("change_type"))
        .select("row.*", "change_type")
    )


def get_upserted_rows(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of a change set, with their new values."""
    return changes.filter(col("change_type") != "delete").drop("change_type")


def merge_changes(table: StoredTable, changes: DataFrame, key: str) -> StoredTable:
    """Apply a change set atomically. The operation is idempotent."""
    return replace_keys(
        table, changes.select(key), get_upserted_rows(changes), spread_by=key
    )


def join_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` structs, null where a side lacks the key."""

    def wrap_in_struct(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(struct(*rows.columns).alias(alias))

    join_condition = [col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys]
    return wrap_in_struct(old_df, "old").join(
        wrap_in_struct(new_df, "new"), join_condition, "full"
    )


def upsert(
    table: StoredTable,
    changes: DataFrame,
    keys: Sequence[str],
    action_column: str | None = None,
) -> StoredTable:
    """Upsert one row per key, replacing rows with existing keys and inserting the rest.

    ``action_column`` names a stored column that is set to ``inserted`` or ``updated``. A change
    identical to the stored row leaves that row unchanged, so the operation is idempotent.
    """
    if not table.exists:
        initial_df = (
            changes.withColumn(action_column, lit("inserted"))
            if action_column
            else changes
        )
        return table.replace(initial_df)
    changes = materialise(changes)
    labels = table.labels_of(changes)
    existing_df = table.read(labels=labels)
    unmatched_df = null_safe_join(existing_df, changes.select(*keys), keys, "left_anti")
    if action_column:
        row_struct = struct(*changes.columns)
        matched_df = null_safe_join(
            existing_df, changes.select(*keys), keys, "left_semi"
        )
        matched_df = matched_df.select(*keys, row_struct.alias("_old"), action_column)
        old = col("_old")
        action = when(old.isNull(), "inserted").when(
            old == row_struct, col(action_column)
        )
        joined_df = null_safe_join(changes, matched_df, keys, "left")
        changes = joined_df.select(
            *changes.columns, action.otherwise("updated").alias(action_column)
        )
    return table.rewrite(labels, unmatched_df.unionByName(changes))
