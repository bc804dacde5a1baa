"""An independently maintained tier 3 table of chargeback rates by segment and month."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.arithmetic import rounded_percent
from tillsight.functions.payments import attempt_aggregates, auth_month
from tillsight.operators.arrivals import refresh_incrementally
from tillsight.operators.incremental import combine_partials, merge_totals
from tillsight.plans.tiers.definitions import with_products
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.stored import Load, StoredTable
from tillsight.sources.warehouse import Warehouse

_GROUP_KEY = ("merchant_segment", "auth_month")
_COUNT_COLUMNS = ("auth_attempts", "approved_count", "chargeback_count")


def refresh_chargeback_rates(
    table: StoredTable, tables: RawTables, attempts: DataFrame, load: Load
) -> None:
    """Merge new, already deduplicated authorisations; late arrivals update their original month."""
    merchant_totals = (
        with_products(attempts, tables)
        .groupBy("merchant_id", auth_month())
        .agg(*attempt_aggregates())
        .join(tables["merchants"], "merchant_id")
    )
    rate = rounded_percent("chargeback_count", "approved_count", 4)
    merge_totals(
        table,
        combine_partials(
            merchant_totals.select(*_GROUP_KEY, *_COUNT_COLUMNS), _GROUP_KEY
        ),
        _GROUP_KEY,
        replace(load, rows_read=attempts.count()),
        finish=lambda totals: totals.withColumn("chargeback_rate_pct", rate),
    )


def chargeback_by_segment_month(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: tuple[date, ...] = (date(2025, 9, 1),),
) -> DataFrame:
    """Incrementally maintain the chargeback rate by merchant segment and month.

    The table's ``history()`` records the mode of each refresh and the number of new rows read.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("chargeback_by_segment_month")
    dimensions = [
        tables["merchants"].select("merchant_id", "merchant_segment"),
        tables["payment_products"].select("product_id"),
    ]
    merge = partial(refresh_chargeback_rates, table, tables)
    refresh_incrementally(warehouse, table, tables, dimensions, merge, cut_offs)
    return table.read()
