"""Serving tables with one row per merchant or per authorisation, clustered by key."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillsight.functions.payments import attempt_aggregates, auth_date
from tillsight.operators.arrivals import refresh_incrementally
from tillsight.operators.changes import upsert
from tillsight.operators.incremental import merge_totals
from tillsight.plans.tiers.definitions import (
    approval_columns,
    enrich_raw_authorisations,
    with_products,
)
from tillsight.sources.layouts import cluster_by_key, monthly
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.stored import Load, StoredTable
from tillsight.sources.warehouse import Warehouse

MERCHANT_PROFILE_COLUMNS = (
    "merchant_id",
    "dba_name",
    "merchant_segment",
    "risk_tier",
    "acquiring_region",
    "country_code",
    "mcc_description",
)
LOOKUP_COLUMNS = (
    "auth_id",
    "merchant_id",
    "dba_name",
    "auth_timestamp",
    "auth_date",
    "auth_amount",
    "auth_result",
    "decline_reason",
    "entry_mode",
    "card_scheme",
    "card_bin",
    "payment_product_name",
    "acquiring_region",
    "country_code",
    "chargeback_flag",
    "chargeback_reason",
)
DISPUTE_COLUMNS = (
    "auth_id",
    "merchant_id",
    "auth_timestamp",
    "auth_amount",
    "auth_result",
    "chargeback_flag",
    "chargeback_reason",
)


def refresh_merchant_summary(
    summary: StoredTable, tables: RawTables, attempts: DataFrame, load: Load
) -> StoredTable:
    """Merge new, already deduplicated authorisations into the per-merchant totals."""
    merchants = tables["merchants"]
    attempts = with_products(attempts, tables)
    totals = attempts.groupBy("merchant_id").agg(
        *attempt_aggregates(),
        F.min(auth_date()).alias("first_auth_date"),
        F.max(auth_date()).alias("last_auth_date"),
    )

    def with_profile_and_rates(merged: DataFrame) -> DataFrame:
        return merged.join(merchants, "merchant_id").select(
            *MERCHANT_PROFILE_COLUMNS,
            "auth_attempts",
            "approved_count",
            *approval_columns(),
            "chargeback_count",
            "first_auth_date",
            "last_auth_date",
        )

    return merge_totals(
        summary,
        totals,
        ["merchant_id"],
        load,
        combine={"first_auth_date": F.min, "last_auth_date": F.max},
        finish=with_profile_and_rates,
        layout=cluster_by_key("merchant_id", merchants),
    )


def catch_up_merchant_summary(
    warehouse: Warehouse, tables: RawTables, cut_offs: tuple[date, ...] = ()
) -> StoredTable:
    """Create the summary, or merge in all authorisations received since its last refresh."""
    summary = warehouse.table("merchant_summary")
    dimensions = [
        tables["merchants"].select(*MERCHANT_PROFILE_COLUMNS),
        tables["payment_products"].select("product_id"),
    ]
    merge = partial(refresh_merchant_summary, summary, tables)
    refresh_incrementally(warehouse, summary, tables, dimensions, merge, cut_offs)
    return summary


def write_auth_lookup(lookup: StoredTable, enriched: DataFrame) -> StoredTable:
    """Overwrite the lookup table with enriched authorisations, one sorted file per hash bucket."""
    return lookup.replace(
        enriched.select(*LOOKUP_COLUMNS), cluster_by_key("auth_id", enriched)
    )


def merchant_serving_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: tuple[date, ...] = (date(2025, 9, 30),),
) -> DataFrame:
    """Incrementally maintain a per-merchant summary, clustered by merchant, as rows are posted."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return catch_up_merchant_summary(warehouse, tables, cut_offs).read()


def auth_lookup_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per authorisation, bucketed so that a lookup by ID reads a single file."""
    tables = open_tables(spark, data_dir)
    lookup = Warehouse(spark, warehouse_dir).table("auth_lookup")
    return write_auth_lookup(
        lookup, enrich_raw_authorisations(tables["authorisations"], tables)
    ).read()


class DisputeLookup:
    """Dispute status per authorisation, which chargebacks can update weeks after the sale.

    ``last_action`` records whether a row was ``kept`` from the initial load, ``inserted`` or
    ``updated``. Both methods accept exact duplicates but not conflicting rows for the same ID, and
    assume that an authorisation's timestamp never changes.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("dispute_lookup")

    def build(self, authorisations: DataFrame) -> None:
        """Write the initial load, partitioned by month and clustered by ``auth_id``.

        Later merges rewrite only the months with new sales or disputes, not the full history.
        """
        deduplicated = authorisations.select(*DISPUTE_COLUMNS).distinct()
        layout = monthly(cluster_by_key("auth_id", deduplicated), "auth_timestamp")
        self.table.replace(deduplicated.withColumn("last_action", lit("kept")), layout)

    def merge(self, changes: DataFrame) -> None:
        """Upsert new and disputed authorisations in a single idempotent operation."""
        upsert(
            self.table,
            changes.select(*DISPUTE_COLUMNS).distinct(),
            ["auth_id"],
            "last_action",
        )
