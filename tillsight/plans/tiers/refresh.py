"""Incremental refresh of the tier tables, one load at a time."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.dates import truncate_to_month, in_dates
from tillsight.functions.payments import attempt_aggregates, auth_date
from tillsight.operators.arrivals import INPUTS_CHANGED, IngestionLog
from tillsight.operators.incremental import (
    LateArrivalJoin,
    combine_partials,
    append_new_keys,
    merge_totals,
)
from tillsight.operators.joins import prefilter_by_key_hashes, union_all
from tillsight.operators.reconcile import fingerprint_of_all, require_equal
from tillsight.plans.tiers import definitions
from tillsight.plans.tiers.definitions import PRODUCT_KEY
from tillsight.plans.tiers.merchant_changes import TierMerchants
from tillsight.plans.tiers.verification import build_comparison_pairs
from tillsight.session import run_concurrently
from tillsight.sources.layouts import partition_by_period
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.stored import Load, StoredTable, distinct_labels
from tillsight.sources.warehouse import Warehouse

DEFINITIONS_REGISTRY = "maintained_tables"

# The five tables in dependency order, each mapped to the column summed for its control total.
TIER_TABLES = {
    "enriched_authorisations": "auth_amount",
    "enriched_fee_lines": "fee_amount_eur",
    "fact_transactions": "fee_amount_eur",
    "daily_merchant_metrics": "total_fees_eur",
    "payment_product_performance": "processed_volume_eur",
}


class TierPipeline:
    """Maintains a warehouse's five tier tables and the state tables used for incremental refresh.

    The state tables hold the ingested rows, the merchant snapshot, fee lines that arrived before
    their authorisation, the merchants already counted per day and per product, and the daily
    totals.
    """

    def __init__(self, warehouse: Warehouse, tables: RawTables):
        self._warehouse = warehouse
        self._table = warehouse.table
        self._tables = tables
        self._intake = IngestionLog(warehouse, "authorisations", "fee_lines")
        self._merchants = TierMerchants(warehouse, tables)
        attempts = self._intake.logs["authorisations"]
        self._lines = LateArrivalJoin(
            warehouse, "enriched_fee_lines", attempts, "auth_id", "fee_line_id"
        )

    def refresh(self, cut_offs: Sequence[date] = (), through_tier: int = 3) -> None:
        """Apply all new rows and merchant changes, resuming any interrupted refresh.

        Loads are pipelined: while load N is ingested, tier 1 processes N-1 and the downstream
        tiers N-2. Only a change to payment products triggers a full rebuild, as they are
        denormalised into nearly every row.
        """
        self._merchants.finish_change()
        if self._table("enriched_authorisations").last_inputs not in (
            None,
            self._products(),
        ):
            self.rebuild(INPUTS_CHANGED, through_tier)
            return
        ingest_next = partial(next, self._intake.take(self._tables, cut_offs), None)
        steps = self._refresh_tier_1, partial(self.catch_up, through_tier)
        while run_concurrently(self._warehouse.spark, ingest_next, *steps)[0]:
            continue
        self.catch_up(through_tier)
        if self._merchants.differ():
            self.catch_up()
            self._merchants.change()

    def apply(
        self,
        load: Load,
        authorisations: DataFrame,
        fee_lines: DataFrame,
        through_tier: int = 3,
    ) -> None:
        """Propagate new rows through the tiers. If interrupted, reapply the same load to resume.

        Tiers above ``through_tier`` stay stale until a later call includes them, and then catch up
        from tier 1 automatically.
        """
        self._merchants.finish_change()
        self._intake.land(
            load, {"authorisations": authorisations, "fee_lines": fee_lines}
        )
        self._refresh_tier_1()
        self.catch_up(through_tier)

    def rebuild(self, reason: str, through_tier: int = 3) -> None:
        """Rebuild the tables from all raw rows as a baseline for later incremental loads."""
        self._intake.take_all(self._tables, reason)
        self._merchants.mark_finished()
        self._refresh_tier_1()
        self.catch_up(through_tier)

    def catch_up(self, through_tier: int = 3) -> None:
        """Apply any tier 1 loads that the downstream tiers have not processed yet."""
        downstream_tables = {
            "fact_transactions": (2, self._refresh_fact),
            "daily_merchant_metrics": (3, self._refresh_days),
            "payment_product_performance": (3, self._refresh_products),
        }

        def apply_pending_loads(name: str, refresh: Callable[[Load], None]) -> None:
            for load in self._loads_after(self._table(name).last_load):
                refresh(load)

        refresh_tasks = [
            partial(apply_pending_loads, name, refresh)
            for name, (tier, refresh) in downstream_tables.items()
            if tier <= through_tier
        ]
        run_concurrently(self._warehouse.spark, *refresh_tasks)

    def refresh_log(self) -> DataFrame:
        """Return the five tables' refresh history, with each mode and any full refresh reason."""
        return union_all(self._table(name).history() for name in TIER_TABLES)

    def control_totals(self) -> DataFrame:
        """Total each table's rows, amounts, fees and active merchants by segment, day or product."""
        label = (
            when(
                col("table_name") == "daily_merchant_metrics", expr("string(auth_date)")
            )
            .when(
                col("table_name") == "payment_product_performance", col(PRODUCT_KEY[0])
            )
            .otherwise(col("merchant_segment"))
        )
        amount = coalesce("auth_amount", "processed_volume_eur")
        fees = coalesce("fee_amount_eur", "total_fees_eur")
        return (
            union_all(
                self._table(x).read().withColumn("table_name", lit(x))
                for x in TIER_TABLES
            )
            .groupBy("table_name", label.alias("group_label"))
            .agg(
                count("*").alias("row_count"),
                F.sum(amount).cast("decimal(28,2)").alias("amount_eur"),
                F.sum(fees).cast("decimal(28,4)").alias("fees_eur"),
                F.sum("active_merchants").alias("active_merchants"),
            )
        )

    def verify(self) -> None:
        """Raise if any stored table differs from a full rebuild from all raw rows.

        Tier 1 is checked against the raw tables. If it matches, the downstream tiers only need to
        match results derived from the stored tier 1.
        """
        stored = [self._table(name).read() for name in TIER_TABLES]
        require_equal(
            dict(zip(TIER_TABLES, build_comparison_pairs(self._tables, *stored)))
        )

    def _products(self) -> str:
        return fingerprint_of_all([definitions.rename_product_columns(self._tables)])

    def _loads_after(self, load_number: int | None) -> list[Load]:
        authorisations = self._table("enriched_authorisations")
        loads = self._table("enriched_fee_lines").loads_after(load_number)
        return [load for load in loads if authorisations.has_load(load)]

    def _refresh_tier_1(self) -> None:
        tier_1 = self._table("enriched_authorisations"), self._lines.matched
        for load in self._intake.loads_after(
            min(table.last_load or 0 for table in tier_1)
        ):
            tables = self._tables.replacing(merchants=self._merchants.for_load(load))
            if not self._lines.matched.is_extended_by(load):
                self._register_definitions()
            self._enrich_authorisations(load, tables)
            self._enrich_fee_lines(load, tables)

    def _register_definitions(self) -> None:
        self._warehouse.registry(DEFINITIONS_REGISTRY).add(
            {
                name: {"inputs": inputs, "schedule": schedule}
                for name, (inputs, schedule) in definitions.LINEAGE.items()
            }
        )

    def _enrich_authorisations(self, load: Load, tables: RawTables) -> None:
        attempts = self._intake.logs["authorisations"].read_load(load)
        enriched = definitions.enrich_authorisations(attempts, tables)
        self._table("enriched_authorisations").append(
            enriched.select(*definitions.ENRICHED_AUTHORISATION_COLUMNS),
            replace(load, inputs=self._products()),
            partial(distinct_labels, attempts, auth_date()),
        )

    def _enrich_fee_lines(self, load: Load, tables: RawTables) -> None:
        lines = self._intake.logs["fee_lines"].read_load(load)
        enriched = self._table("enriched_authorisations").read_load(load)
        self._lines.apply(
            lines,
            load,
            definitions.card_details,
            definitions.ENRICHED_FEE_COLUMNS,
            finish=lambda joined_lines: definitions.enrich_matches_with_billed_merchant(
                joined_lines, tables, lines
            ),
            dated_by="auth_date",
            pair=lambda new_lines: definitions.join_same_merchant_authorisation(
                new_lines, enriched
            ),
        )

    def _refresh_fact(self, load: Load) -> None:
        """Add a load to the fact table. Paired lines already have its columns and skip the join."""
        fact = self._table("fact_transactions")
        days = self._lines.matched.labels_of_load(load)
        unpaired = self._lines.unpaired_matches(load)
        lines = self._lines.matched.read_load(load) if unpaired is None else unpaired
        authorisations = self._table("enriched_authorisations").read(labels=days)
        authorisations = authorisations.filter(in_dates("auth_date", days))
        authorisations = prefilter_by_key_hashes(
            authorisations, lines.select("auth_id")
        )
        fact_rows = definitions.build_transaction_fact(lines, authorisations)
        if unpaired is None:
            fact.append(fact_rows, load, days)
        else:
            joined = self._table("fact_transactions_last_joined").replace(
                fact_rows, load=load
            )
            fact.adopt(
                [joined, self._lines.paired], "matched", fact_rows.columns, load, days
            )

    def _refresh_days(self, load: Load) -> None:
        attempts = self._table("enriched_authorisations").read_load(load)
        partials = [
            attempts.groupBy("auth_date").agg(*definitions.daily_attempt_aggregates()),
            count_newly_active_merchants(
                self._table("daily_merchants"), attempts, ["auth_date"], load
            ),
            definitions.aggregate_daily_fees(
                self._table("enriched_fee_lines").read_load(load)
            ),
        ]
        load_number = lit(load.number).cast("long")
        # A day may have fees before it has an enriched authorisation. It is not published until
        # then, so its totals are staged in a separate table.
        totals = merge_totals(
            self._table("daily_totals"),
            combine_partials(union_all(partials), ["auth_date"]).withColumn(
                "changed_by", load_number
            ),
            ["auth_date"],
            load,
            combine={"changed_by": F.max},
        )
        month_changed_by = F.max("changed_by").over(
            Window.partitionBy(truncate_to_month("auth_date"))
        )
        changed_months = (
            totals.read()
            .withColumn("changed_by", month_changed_by)
            .filter((col("changed_by") == load_number) & (col("auth_attempts") > 0))
        )
        self._table("daily_merchant_metrics").overwrite_labels(
            definitions.derive_daily_metrics(changed_months),
            partition_by_period("auth_date", "month"),
            load,
        )

    def _refresh_products(self, load: Load) -> None:
        attempts = self._table("enriched_authorisations").read_load(load)
        partials = [
            attempts.groupBy(*PRODUCT_KEY).agg(*attempt_aggregates()),
            count_newly_active_merchants(
                self._table("product_merchants"), attempts, PRODUCT_KEY, load
            ),
        ]
        merge_totals(
            self._table("payment_product_performance"),
            combine_partials(union_all(partials), PRODUCT_KEY),
            PRODUCT_KEY,
            load,
            finish=definitions.product_metrics,
        )


def count_newly_active_merchants(
    seen_merchants: StoredTable, attempts: DataFrame, keys: Sequence[str], load: Load
) -> DataFrame:
    """Count merchants first seen in this load per key, making the exact distinct count additive."""
    key_columns = [*keys, "merchant_id"]
    pairs = attempts.filter(col("merchant_id").isNotNull()).select(*key_columns)
    date_column = "auth_date" if "auth_date" in keys else None
    new_pairs = append_new_keys(seen_merchants, pairs, key_columns, load, date_column)
    return new_pairs.groupBy(*keys).agg(count("*").alias("active_merchants"))


def tiered_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: tuple[date, ...] = (date(2025, 9, 1), date(2025, 10, 1)),
) -> DataFrame:
    """Refresh all tiers in loads split by posting time and return table totals after each load.

    The final tables are checked against a full rebuild. A later run on the same warehouse adds one
    load containing any rows delivered since the previous run.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    pipeline = TierPipeline(warehouse, tables)
    pipeline.refresh(cut_offs)
    pipeline.verify()

    loads = dict(
        enumerate(warehouse.table("fact_transactions").loads_after(None), start=1)
    )
    snapshot_keys = [(load_no, name) for load_no in loads for name in TIER_TABLES]
    placeholder_rows = create_local_dataframe(
        spark, snapshot_keys, "load_no int, table_name string"
    )
    snapshots = [
        warehouse.table(name)
        .read_after(loads[load_no])
        .selectExpr(
            f"{load_no} AS load_no",
            f"'{name}' AS table_name",
            "true AS is_row",
            f"{TIER_TABLES[name]} AS amount",
        )
        for load_no, name in snapshot_keys
    ]
    return (
        union_all([placeholder_rows, *snapshots])
        .groupBy("load_no", "table_name")
        .agg(
            count("is_row").alias("row_count"),
            sum_or_zero("amount").cast("decimal(28,4)").alias("amount_eur"),
        )
    )
