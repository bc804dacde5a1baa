"""Propagate merchant changes to the tables that denormalise merchant attributes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillsight.functions.dates import in_dates
from tillsight.functions.payments import auth_date
from tillsight.operators.arrivals import IngestionLog
from tillsight.operators.changes import (
    compute_changes,
    merge_changes,
    join_versions,
    replace_keys,
    get_upserted_rows,
    with_keys,
    without_keys,
)
from tillsight.operators.incremental import combine_partials
from tillsight.operators.joins import (
    prefilter_by_broadcast_keys,
    null_safe_join,
    prefilter_by_key_hashes,
    union_all,
)
from tillsight.operators.reconcile import find_mismatched_tables
from tillsight.plans.tiers import definitions
from tillsight.plans.tiers.definitions import (
    MERCHANT_ATTRIBUTES,
    PRODUCT_KEY,
    enrich_raw_authorisations,
)
from tillsight.session import run_concurrently
from tillsight.sources.layouts import cluster_by_key
from tillsight.sources.raw import RawTables
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import broadcast_if_tiny
from tillsight.sources.stored import Load, distinct_labels
from tillsight.sources.warehouse import Warehouse


class TierMerchants:
    """Maintains the merchant snapshot used by the tier tables and syncs it with the source.

    The change set is persisted first. Every later step overwrites the changed merchants' rows with
    their target state, so the steps are idempotent and can be rerun after an interruption.
    """

    def __init__(self, warehouse: Warehouse, tables: RawTables):
        self._table = warehouse.table
        self._tables = tables
        self._arrived = IngestionLog(warehouse, "authorisations", "fee_lines").logs
        self._known = warehouse.table("tier_merchants")
        self._changes = warehouse.table("tier_merchant_changes")
        self._progress = warehouse.registry("tier_merchant_changes")

    def for_load(self, load: Load) -> DataFrame:
        """Return the snapshot to join a load to. Initial and full loads reset it from the source."""
        if not self._known.is_extended_by(load) and not self._known.has_load(load):
            self._known.replace(self._real(), load=load)
        return self._known.read()

    def differ(self) -> bool:
        """Return whether any merchant was inserted, updated or deleted since the snapshot."""
        return bool(
            find_mismatched_tables({"merchants": (self._known.read(), self._real())})
        )

    def change(self) -> None:
        """Propagate merchant changes to all five tables, which must have the same loads applied."""
        self._changes.replace(
            compute_changes(self._known.read(), self._real(), "merchant_id")
        )
        self.finish_change()

    def finish_change(self) -> None:
        """Apply the stored change set unless it has already been fully applied."""
        if (
            self._progress.entries().get("finished", {}).get("version", 0)
            < self._changes.version
        ):
            self._carry(self._changes.read())
            merge_changes(self._known, self._changes.read(), "merchant_id")
            self.mark_finished()

    def mark_finished(self) -> None:
        """Mark the stored change set as fully applied."""
        self._progress.set_all({"finished": {"version": self._changes.version}})

    def _real(self) -> DataFrame:
        return self._tables["merchants"].select("merchant_id", *MERCHANT_ATTRIBUTES)

    def _carry(self, changes: DataFrame) -> None:
        attempts_table = self._table("enriched_authorisations")
        lines_table = self._table("enriched_fee_lines")
        merchant_ids = changes.select("merchant_id")
        last_load = Load(attempts_table.last_load)
        all_attempts, all_lines = (
            log.read_after(last_load) for log in self._arrived.values()
        )
        merchant_attempts, merchant_lines = run_concurrently(
            self._tables.spark,
            lambda: materialise(with_keys(all_attempts, merchant_ids, "auth_id")),
            lambda: materialise(with_keys(all_lines, merchant_ids, "fee_line_id")),
        )
        # A fee line may be billed to one merchant for another merchant's authorisation.
        merchant_auth_ids = merchant_attempts.select("auth_id")
        billed_auth_ids = merchant_lines.select("auth_id").distinct()
        other_auth_ids = materialise(
            billed_auth_ids.join(merchant_auth_ids, "auth_id", "left_anti")
        )
        affected_attempts = merchant_attempts.unionByName(
            materialise(with_keys(all_attempts, other_auth_ids, "auth_id"))
        )
        days = distinct_labels(affected_attempts, auth_date())
        if not days:
            return

        changed_tables = self._tables.replacing(
            merchants=get_upserted_rows(changes),
            authorisations=affected_attempts,
            fee_lines=merchant_lines,
        )
        new_attempts = materialise(
            enrich_raw_authorisations(affected_attempts, changed_tables)
        )
        new_lines = materialise(definitions.build_enriched_fee_lines(changed_tables))
        run_concurrently(
            self._tables.spark,
            partial(
                replace_keys,
                attempts_table,
                merchant_ids,
                new_attempts,
                "auth_id",
                days,
            ),
            partial(
                replace_keys, lines_table, merchant_ids, new_lines, "fee_line_id", days
            ),
        )
        downstream_tasks = [
            partial(
                self._renew_fact,
                merchant_ids,
                merchant_auth_ids,
                other_auth_ids,
                new_attempts,
                new_lines,
                days,
            )
        ]
        # Tier 3 has no merchant attributes, so only inserts and deletes affect it.
        if not changes.filter("change_type != 'update'").isEmpty():
            downstream_tasks.append(
                partial(self._renew_days, merchant_ids, new_attempts, days)
            )
            downstream_tasks.append(
                partial(
                    self._renew_products, merchant_ids, new_attempts, affected_attempts
                )
            )
        run_concurrently(self._tables.spark, *downstream_tasks)

    def _tier_1_on(self, days: list[str]) -> list[DataFrame]:
        tables = map(self._table, ("enriched_authorisations", "enriched_fee_lines"))
        return [
            table.read(labels=days).filter(in_dates("auth_date", days))
            for table in tables
        ]

    def _renew_fact(
        self,
        merchant_ids: DataFrame,
        merchant_auth_ids: DataFrame,
        other_auth_ids: DataFrame,
        new_attempts: DataFrame,
        new_lines: DataFrame,
        days: list[str],
    ) -> None:
        """Recompute fact rows whose fee line or authorisation belongs to ``merchant_ids``.

        ``merchant_auth_ids`` identifies those merchants' authorisations, and ``other_auth_ids``
        the authorisations of other merchants that they are billed for.
        """
        fact, (attempts, lines) = self._table("fact_transactions"), self._tier_1_on(
            days
        )
        other_lines = without_keys(lines, merchant_ids, "fee_line_id")
        cross_billed_auth_ids = prefilter_by_key_hashes(
            other_lines.select("auth_id"), merchant_auth_ids
        ).distinct()
        cross_billed_auth_ids = materialise(
            cross_billed_auth_ids.join(merchant_auth_ids, "auth_id", "left_semi")
        )
        fact_rows = definitions.build_transaction_fact(
            new_lines.unionByName(
                with_keys(other_lines, cross_billed_auth_ids, "fee_line_id")
            ),
            new_attempts.unionByName(with_keys(attempts, other_auth_ids, "auth_id")),
            lines,
        )
        retained_rows = without_keys(
            fact.read(labels=days), merchant_ids, "fee_line_id"
        )
        fact.rewrite(
            days,
            without_keys(
                retained_rows, cross_billed_auth_ids, "fee_line_id"
            ).unionByName(fact_rows),
        )

    def _renew_days(
        self, merchant_ids: DataFrame, new_attempts: DataFrame, days: list[str]
    ) -> None:
        daily_merchants = self._table("daily_merchants")
        totals = self._table("daily_totals")
        pairs = new_attempts.select("auth_date", "merchant_id").distinct()
        active_merchants = replace_keys(
            daily_merchants, merchant_ids, pairs, "auth_date", days
        ).read(labels=days)
        (attempts, lines), is_affected_day = self._tier_1_on(days), in_dates(
            "auth_date", days
        )
        partials = [
            attempts.groupBy("auth_date").agg(*definitions.daily_attempt_aggregates()),
            active_merchants.filter(is_affected_day).selectExpr(
                "auth_date", "1L AS active_merchants"
            ),
            definitions.aggregate_daily_fees(lines),
        ]
        recomputed_totals = combine_partials(union_all(partials), ["auth_date"])
        totals.rewrite(
            None, union_all([totals.read().filter(~is_affected_day), recomputed_totals])
        )

        months = sorted({f"{day[:7]}-01" for day in days})
        totals_to_publish = totals.read().filter(
            in_dates("trunc(auth_date, 'month')", months)
        )
        metrics = definitions.derive_daily_metrics(
            totals_to_publish.filter("auth_attempts > 0")
        )
        self._table("daily_merchant_metrics").rewrite(months, metrics)

    def _renew_products(
        self,
        merchant_ids: DataFrame,
        new_attempts: DataFrame,
        affected_attempts: DataFrame,
    ) -> None:
        pairs = new_attempts.select(*PRODUCT_KEY, "merchant_id").distinct()
        product_merchants = replace_keys(
            self._table("product_merchants"), merchant_ids, pairs, "merchant_id"
        )
        products = definitions.with_products(affected_attempts, self._tables).select(
            *PRODUCT_KEY
        )
        products = broadcast_if_tiny(materialise(products.distinct()))
        attempts = self._table("enriched_authorisations").read()
        attempts = null_safe_join(attempts, products, PRODUCT_KEY, "left_semi")
        recomputed_metrics = definitions.build_product_metrics(
            attempts, product_merchants.read().select("merchant_id")
        )
        table = self._table("payment_product_performance")
        unaffected_metrics = null_safe_join(
            table.read(), products, PRODUCT_KEY, "left_anti"
        )
        table.rewrite(None, unaffected_metrics.unionByName(recomputed_metrics))


class MerchantEnrichment:
    """Maintains merchants and their enriched authorisations, both clustered by merchant.

    With this layout, changing a few merchants rewrites only a few buckets of each table.
    """

    def __init__(self, warehouse: Warehouse, tables: RawTables):
        self.merchants = warehouse.table("current_merchants")
        self.enriched = warehouse.table("authorisations_by_merchant")
        self._tables = tables

    def build(self, merchants: DataFrame) -> None:
        """Write the initial version of both tables."""
        enriched = self._enrich(self._tables["authorisations"], merchants)
        merchant_layout = cluster_by_key("merchant_id", enriched, unique=False)
        run_concurrently(
            self._tables.spark,
            lambda: self.merchants.replace(
                merchants, cluster_by_key("merchant_id", merchants)
            ),
            lambda: self.enriched.replace(enriched, merchant_layout),
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Merge a change set, re-enrich only the affected authorisations, and return the diff.

        ``changes`` has one row per merchant: its columns and a ``change_type`` of ``insert``,
        ``update`` or ``delete``. The result has one row per changed enriched row, with its
        ``change_type`` and the structs ``old`` and ``new``. The writes are idempotent, so the same
        changes can be reapplied after an interruption.
        """
        changes = materialise(changes)
        changed_ids = changes.select("merchant_id")
        upserted_merchants = get_upserted_rows(changes)
        filter_changed_merchants = partial(
            with_keys, keys=changed_ids, spread_by="auth_id"
        )

        buckets = self.enriched.labels_of(changed_ids)
        before = self.enriched.read(labels=buckets)
        reenriched = self._enrich(
            prefilter_by_broadcast_keys(self._tables["authorisations"], changed_ids),
            upserted_merchants,
        )
        run_concurrently(
            self._tables.spark,
            lambda: merge_changes(self.merchants, changes, "merchant_id"),
            lambda: replace_keys(
                self.enriched, changed_ids, reenriched, spread_by="auth_id"
            ),
        )
        after = self.enriched.read(labels=buckets)

        old, new = col("old"), col("new")
        change_type = (
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
        )
        return (
            join_versions(
                filter_changed_merchants(before),
                filter_changed_merchants(after),
                ["auth_id"],
            )
            .filter(~old.eqNullSafe(new))
            .select(
                coalesce(new.auth_id, old.auth_id).alias("auth_id"),
                coalesce(new.merchant_id, old.merchant_id).alias("merchant_id"),
                change_type.alias("change_type"),
                "old",
                "new",
            )
        )

    def _enrich(self, raw_auths: DataFrame, merchants: DataFrame) -> DataFrame:
        return enrich_raw_authorisations(
            raw_auths, self._tables.replacing(merchants=merchants)
        )
