"""Raw table profiling, data quality monitors and monitor coverage checks."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit

from tillsight.functions.dates import truncate_to_day, truncate_to_month
from tillsight.operators.assertions import find_orphan_keys
from tillsight.operators.incremental import append_idempotent
from tillsight.operators.joins import union_all
from tillsight.operators.monitors import (
    Monitor,
    MonitorRegistry,
    measure,
    profile_nulls,
)
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.schemas import LEDGER_TABLES, SOURCE_TABLES
from tillsight.sources.warehouse import Warehouse

RESULTS_TABLE = "monitor_results"
NULL_MONITORS = (
    Monitor("authorisations", "auth_amount", "null_count"),
    Monitor("fee_lines", "fee_amount_eur", "null_count"),
    Monitor("fee_lines", "fee_category", "null_count"),
)
DELIVERY_MONITORS = (
    Monitor("authorisations", "auth_id", "duplicate_count"),
    Monitor("authorisations", "auth_id", "unique_count"),
    Monitor("authorisations", "posted_at", "freshness"),
    Monitor("fee_lines", "fee_line_id", "duplicate_count"),
    Monitor("fee_lines", "fee_line_id", "unique_count"),
    Monitor("fee_lines", "posted_at", "freshness"),
)
NULL_BY_DESIGN = (
    "authorisations.decline_reason",
    "authorisations.chargeback_reason",
    "fee_lines.fee_basis_points",
)
BUSINESS_DATES = {
    "merchants": "onboarded_date",
    "authorisations": "auth_timestamp",
    "merchant_feedback": "feedback_date",
    "support_cases": "opened_date",
}
# Each entry is (child table, foreign key, parent table, parent key).
RELATIONSHIPS = (
    ("authorisations", "merchant_id", "merchants", "merchant_id"),
    ("authorisations", "payment_product_id", "payment_products", "product_id"),
    ("fee_lines", "auth_id", "authorisations", "auth_id"),
    ("fee_lines", "merchant_id", "merchants", "merchant_id"),
    ("merchant_feedback", "merchant_id", "merchants", "merchant_id"),
    ("support_cases", "merchant_id", "merchants", "merchant_id"),
)


def attached_monitors(warehouse: Warehouse) -> list[Monitor]:
    """Return the warehouse's monitors, attaching the default null monitors if it has none."""
    registry = MonitorRegistry(warehouse)
    return registry.monitors() or registry.attach(*NULL_MONITORS)


def get_null_coverage(
    tables: RawTables, table_names: Sequence[str], monitors: Iterable[Monitor]
) -> DataFrame:
    """Count nulls per column and flag unmonitored columns with unexpected nulls as gaps."""
    monitored = [
        f"{m.table_name}.{m.column_name}"
        for m in monitors
        if m.metric_name == "null_count"
    ]
    qualified_name = concat_ws(".", "table_name", "column_name")
    is_monitored = qualified_name.isin(monitored)
    allows_nulls = qualified_name.isin(*NULL_BY_DESIGN)
    return union_all(
        profile_nulls(tables[name], name) for name in table_names
    ).withColumns(
        {
            "is_monitored": is_monitored,
            "null_by_design": allows_nulls,
            "is_gap": (col("null_count") > 0) & ~is_monitored & ~allows_nulls,
        }
    )


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six source tables: row count, distinct key count and date range."""
    tables = open_tables(spark, data_dir)
    counts = union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
        )
        for name, df in ((name, tables[name]) for name in SOURCE_TABLES)
    )
    date_ranges = (
        union_all(
            tables[name].select(
                lit(name).alias("table_name"), truncate_to_day(column).alias("day")
            )
            for name, column in BUSINESS_DATES.items()
        )
        .groupBy("table_name")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count_distinct(truncate_to_month("day")).alias("month_count"),
        )
    )
    return counts.join(date_ranges, "table_name", "left").fillna({"month_count": 0})


def run_monitors(
    warehouse: Warehouse, tables: RawTables, measured_at: datetime
) -> DataFrame:
    """Evaluate every attached monitor, then store and return the results."""
    history = warehouse.table(RESULTS_TABLE)
    results = measure(tables, MonitorRegistry(warehouse).monitors(), measured_at)
    return append_idempotent(history, results, history.next_load())


def quality_monitor_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    measured_at: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Run all attached monitors, append to the results history, and return the new results."""
    warehouse = Warehouse(spark, warehouse_dir)
    attached_monitors(warehouse)
    MonitorRegistry(warehouse).attach(*DELIVERY_MONITORS)
    return run_monitors(warehouse, open_tables(spark, data_dir), measured_at).drop(
        "measured_at"
    )


def monitor_coverage_gap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count nulls in every ledger column and flag unmonitored columns with unexpected nulls."""
    monitors = attached_monitors(Warehouse(spark, warehouse_dir))
    return get_null_coverage(open_tables(spark, data_dir), LEDGER_TABLES, monitors)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values missing from their parent table, with orphan row counts."""
    tables = open_tables(spark, data_dir)
    return union_all(
        find_orphan_keys(tables[child], foreign_key, tables[parent], parent_key).select(
            lit(child).alias("child_table"),
            lit(foreign_key).alias("child_column"),
            col(foreign_key).cast("string").alias("missing_key"),
            col("rows").alias("orphan_rows"),
        )
        for child, foreign_key, parent, parent_key in RELATIONSHIPS
    )
