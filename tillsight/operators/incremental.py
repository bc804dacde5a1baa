"""Incremental operators that apply a load of new rows to stored tables without a full rebuild.

Each table records its last load, and every operator skips tables that already have that load, so
an interrupted refresh can be resumed by rerunning it. The same operators handle scheduled batches
and streaming micro-batches. State is kept in tables rather than executor memory, so late-arriving
rows are never dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tillsight.functions.dates import truncate_to_day, in_dates
from tillsight.operators.copies import deduplicate_rows
from tillsight.operators.joins import (
    lookup_join,
    null_safe_join,
    prefilter_by_key_hashes,
    union_all,
)
from tillsight.sources.layouts import Layout
from tillsight.sources.scratch import materialise
from tillsight.sources.stored import Load, MissingTable, StoredTable, distinct_labels
from tillsight.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

# Nearly all child rows arrive within this many days after their parent.
EXPECTED_DELAY_DAYS = 3


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return rows


def append_idempotent(table: StoredTable, rows: DataFrame, load: Load) -> DataFrame:
    """Append a load's rows unless the load was already applied, and return its stored rows."""
    return table.append(rows, load).read_load(load)


def append_new_keys(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    load: Load,
    dated_by: str | None = None,
    finish: Transform = unchanged,
    has_copies: bool = True,
) -> DataFrame:
    """Append one row for each key not yet in the table, and return the load's stored rows.

    Rows with the same key must be exact duplicates. If ``dated_by`` names a non-null date or
    timestamp column, only the dates in this load are checked for duplicates, so the cost does not
    grow with the table's history. If a load cannot contain duplicates, set ``has_copies=False`` to
    save a shuffle.
    """
    if not table.has_load(load):
        dates = (
            partial(distinct_labels, rows, truncate_to_day(dated_by))
            if dated_by
            else None
        )
        new_df = deduplicate_rows(rows, *keys) if has_copies else rows
        if table.is_extended_by(load):
            dates = dates and dates()
            existing_df = table.read(labels=dates)
            if dated_by:
                existing_df = existing_df.filter(in_dates(dated_by, dates))
            new_df = null_safe_join(
                new_df, existing_df.select(*keys), keys, "left_anti"
            )
        table.append(finish(new_df), load, dates)
    return table.read_load(load)


def combine_partials(
    partials_df: DataFrame,
    keys: Sequence[str],
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge partial aggregates per key, summing each column unless ``combine`` overrides it."""
    agg_exprs = [
        (combine or {}).get(name, F.sum)(name).cast(dtype).alias(name)
        for name, dtype in partials_df.dtypes
        if name not in keys
    ]
    return partials_df.groupBy(*keys).agg(*agg_exprs)


def merge_totals(
    table: StoredTable,
    totals_df: DataFrame,
    keys: Sequence[str],
    load: Load,
    *,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    finish: Transform = unchanged,
    layout: Layout | None = None,
) -> StoredTable:
    """Merge a load's totals (one row per key) into the stored totals.

    Only partitions containing the load's keys are rewritten; their other rows are copied unchanged.
    ``finish`` derives non-additive columns, such as rates, and must preserve the totals.
    """
    if table.has_load(load):
        return table
    if not table.is_extended_by(load):
        return table.replace(finish(totals_df), layout, load)

    def merge_with(stored_df: DataFrame) -> DataFrame:
        return finish(
            combine_partials(
                stored_df.select(*totals_df.columns).unionByName(totals_df),
                keys,
                combine,
            )
        )

    if not table.layout:
        return table.rewrite(None, merge_with(table.read()), load)
    totals_df = materialise(totals_df)
    labels = table.labels_of(totals_df)
    matched_df, unmatched_df = (
        null_safe_join(table.read(labels=labels), totals_df.select(*keys), keys, how)
        for how in ("left_semi", "left_anti")
    )
    return table.rewrite(labels, unmatched_df.unionByName(merge_with(matched_df)), load)


class LateArrivalJoin:
    """Incrementally joins child rows to a parent log, regardless of which side arrives first.

    Both sides use ``posted_at`` as their arrival time, and the log is labelled by that date. New
    children are looked up in the last few days of the log; older data is scanned only for those
    still unmatched. Orphaned children are buffered and never rewritten. Each is retried exactly
    once, in the load that contains its parent.
    """

    _OUTCOMES = Layout("if(has_parent, 'matched', 'waiting')")

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        parents: StoredTable,
        key: str,
        child_id: str,
    ):
        self.matched = warehouse.table(name)
        self.parents = parents
        self._held = warehouse.table(f"{name}_held")
        self.paired = warehouse.table(f"{name}_last_paired")
        self._tried = warehouse.table(f"{name}_last_tried")
        self._key, self._child_id = key, child_id

    def waiting(self) -> DataFrame:
        """Return the child rows whose parent has not arrived yet."""
        return self._held.read().join(self.parents.read(), self._key, "left_anti")

    def unpaired_matches(self, load: Load) -> DataFrame | None:
        """Return the load's matches that are not in ``paired``, or None if ``pair`` was unused."""
        try:
            self.paired.labels_of_load(load)
        except MissingTable:
            return None
        return self._tried.read_after(load, ["matched"])

    def apply(
        self,
        children_df: DataFrame,
        load: Load,
        project_parents: Transform,
        columns: Sequence[str],
        finish: Transform = unchanged,
        dated_by: str | None = None,
        pair: Transform | None = None,
    ) -> None:
        """Append ``columns`` of the load's matches. The parent log must already have the load.

        ``project_parents`` selects the parent columns to join onto each child. ``finish`` may add
        columns, and may drop rows where ``has_parent`` is true. Matches are labelled with their
        ``dated_by`` dates.

        ``pair`` optionally matches new children first, reusing a join the caller already needs. It
        must return every child, with ``has_parent`` true and all ``columns`` populated on a match.
        Those rows stay in ``paired``, with any extra columns, under the label ``matched``.
        """
        if self.matched.has_load(load):
            return
        if not self._tried.has_load(load):
            if pair:
                if not self.paired.has_load(load):
                    self.paired.replace(pair(children_df), self._OUTCOMES, load)
                children_df = self.paired.read(labels=["waiting"]).select(
                    *children_df.columns
                )
            pending_df = children_df.filter(col(self._key).isNotNull())
            parents_df = self.parents.read_load(load)
            if self._held.is_extended_by(load):
                buffered_df = self._held.read()
                candidates_df = prefilter_by_key_hashes(
                    parents_df, buffered_df.select(self._key)
                )
                retry_df = materialise(
                    buffered_df.join(candidates_df, self._key, "left_semi")
                )
                pending_df = pending_df.unionByName(retry_df)
                parents_df = self._parents_of(pending_df, load)
            else:
                parents_df = prefilter_by_key_hashes(
                    parents_df, pending_df.select(self._key)
                )
            lookup_df = project_parents(parents_df).withColumn("has_parent", lit(True))
            skew_options = {"spread_by": self._child_id, "skew_like": children_df}
            joined_df = lookup_join(
                pending_df, lookup_df, self._key, how="left", **skew_options
            )
            self._tried.replace(finish(joined_df), self._OUTCOMES, load)
        self._held.adopt([self._tried], "waiting", children_df.columns, load)
        sources = [
            table for table in (self._tried, self.paired) if table.has_load(load)
        ]
        matches_df = union_all(
            table.read(labels=["matched"]).select(*columns) for table in sources
        )
        dates = dated_by and distinct_labels(matches_df, truncate_to_day(dated_by))
        self.matched.adopt(sources, "matched", columns, load, dates)

    def _parents_of(self, children_df: DataFrame, load: Load) -> DataFrame:
        day = truncate_to_day("posted_at")
        arrivals_df = children_df.select(day.alias("posted_at")).distinct()
        dates = distinct_labels(
            arrivals_df, explode(sequence(day - EXPECTED_DELAY_DAYS, day))
        )
        dates = sorted({*dates, *self.parents.labels_of_load(load)})
        recent_df = self.parents.read_after(load, dates).filter(
            in_dates("posted_at", dates)
        )
        keys_df = children_df.select(self._key)
        recent_df = prefilter_by_key_hashes(recent_df, keys_df)
        unmatched_keys_df = materialise(
            keys_df.distinct().join(recent_df, self._key, "left_anti")
        )
        if unmatched_keys_df.isEmpty():
            return recent_df
        older_df = self.parents.read_after(load).filter(~in_dates("posted_at", dates))
        return recent_df.unionByName(
            prefilter_by_key_hashes(older_df, unmatched_keys_df)
        )
