"""Audit a warehouse against its expected state and catalogue its contents.

Both operations are read-only and use only stored data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillsight.operators.joins import row_counts
from tillsight.operators.monitors import MonitorRegistry
from tillsight.operators.ranking import global_row_number
from tillsight.plans.metrics.requests import MODEL_REGISTRY, registered_queries
from tillsight.plans.provisioning.product import provision
from tillsight.plans.quality.monitoring import RESULTS_TABLE, run_monitors
from tillsight.plans.search.indexes import StoredIndex
from tillsight.plans.serving.lookups import UNCLUSTERED_COPY
from tillsight.plans.tiers import definitions
from tillsight.plans.tiers.refresh import DEFINITIONS_REGISTRY, TIER_TABLES
from tillsight.sources.corpora import CORPORA
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.policies import RowPolicy
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.warehouse import Warehouse

SERVING_KEYS = {"merchant_summary": "merchant_id", "auth_lookup": "auth_id"}

_CATALOGUE_SCHEMA = """
    object_kind string, table_name string, column_name string, schedule string, depends_on string,
    refreshes_unprompted boolean, refresh_mode string, refresh_mode_reason string"""


def audit_product(warehouse: Warehouse) -> DataFrame:
    """Check that all product objects exist and tier row counts match, ranking failures first.

    A missing object fails its own checks without stopping the others. The unclustered copy of the
    lookup table is not provisioned; ``write_unclustered_copy`` adds it.
    """
    actual = _stored_row_counts(warehouse, TIER_TABLES).withColumnRenamed(
        "row_count", "actual"
    )
    expected = _expected_row_counts(warehouse.raw_tables(missing_ok=True))
    row_count_checks = actual.join(expected, "table_name").selectExpr(
        "table_name || '_rows' AS check_name", "actual", "row_count AS expected"
    )
    object_checks = create_local_dataframe(
        warehouse.spark, _object_counts(warehouse), row_count_checks.schema
    )
    status = when(col("actual") == col("expected"), "PASS").otherwise("FAIL")
    checks = object_checks.unionByName(row_count_checks).withColumn("status", status)
    return checks.withColumn("position", global_row_number("status", "check_name"))


def list_product(warehouse: Warehouse) -> DataFrame:
    """List the maintained tables, monitors and policies, each with its table's row count.

    ``null_count`` is the result of a null monitor's latest run.
    """
    monitors = MonitorRegistry(warehouse).monitors()
    policies = warehouse.policies.attached()
    controls = [
        *(
            (m.kind, m.table_name, m.column_name, f"{m.schedule_minutes} minutes")
            for m in monitors
        ),
        *((policy.kind, policy.table, policy.column, None) for policy in policies),
    ]
    objects = _maintained_tables(warehouse) + [
        (*row, None, None, None, None) for row in controls
    ]
    catalogue = create_local_dataframe(warehouse.spark, objects, _CATALOGUE_SCHEMA)
    return (
        catalogue.join(
            _stored_row_counts(warehouse, {row[1] for row in objects}), "table_name"
        )
        .join(
            _latest_null_counts(warehouse),
            ["object_kind", "table_name", "column_name"],
            "left",
        )
        .select(*catalogue.columns, "row_count", "null_count")
    )


def data_product_catalogue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Provision the product, run its monitors, and list its tables, monitors and policies."""
    warehouse = Warehouse(spark, warehouse_dir)
    provision(open_tables(spark, data_dir), warehouse)
    run_monitors(warehouse, warehouse.raw_tables(), datetime.now())
    return list_product(warehouse)


def _object_counts(warehouse: Warehouse) -> list[tuple[str, int, int]]:
    def exists_sorted_by(name: str, sort_key: str | None) -> bool:
        table = warehouse.table(name)
        return table.exists and (table.layout and table.layout.sort_key) == sort_key

    model = warehouse.registry(MODEL_REGISTRY).entries()
    policies = warehouse.policies.attached()
    row_policy_tables = [
        policy.table for policy in policies if isinstance(policy, RowPolicy)
    ]
    monitored_cols = [
        (m.table_name, m.column_name) for m in MonitorRegistry(warehouse).monitors()
    ]
    return [
        (
            "maintained_tables",
            sum(warehouse.table(name).exists for name in TIER_TABLES),
            5,
        ),
        (
            "search_indexes",
            sum(StoredIndex(warehouse, corpus).exists for corpus in CORPORA),
            2,
        ),
        ("metric_models", int(any(name.startswith("metric ") for name in model)), 1),
        ("verified_queries", len(registered_queries(warehouse)), 5),
        (
            "clustered_serving_tables",
            sum(exists_sorted_by(*x) for x in SERVING_KEYS.items()),
            2,
        ),
        ("unclustered_lookup_copies", int(exists_sorted_by(UNCLUSTERED_COPY, None)), 1),
        ("merchant_row_policies", row_policy_tables.count("merchants"), 1),
        ("fee_type_monitors", monitored_cols.count(("fee_lines", "fee_type")), 0),
    ]


def _expected_row_counts(tables: RawTables) -> DataFrame:
    raw_auths = tables["authorisations"]
    merchants = tables["merchants"]
    # Deduplicate by key so only keys are shuffled. Duplicates add no new day or product groups.
    enriched = definitions.enrich_authorisations(tables.attempts(), tables, raw_auths)
    attempts = definitions.with_products(raw_auths, tables)
    fee_lines = definitions.build_enriched_fee_lines(tables)
    expected_tables = {
        "enriched_authorisations": enriched,
        "daily_merchant_metrics": definitions.build_daily_metrics(
            attempts, fee_lines, merchants
        ),
        "payment_product_performance": definitions.build_product_metrics(
            attempts, merchants
        ),
    }
    return row_counts(tables.spark, expected_tables).unionByName(
        definitions.count_fee_lines(tables)
    )


def _stored_row_counts(warehouse: Warehouse, names) -> DataFrame:
    tables = map(warehouse.table, names)
    return row_counts(
        warehouse.spark, {t.name: t.read() if t.exists else None for t in tables}
    )


def _maintained_tables(warehouse: Warehouse) -> list[tuple]:
    entries = warehouse.registry(DEFINITIONS_REGISTRY).entries()
    entries = {
        name: entry for name, entry in entries.items() if warehouse.table(name).exists
    }

    def is_auto_refreshed(name: str) -> bool:
        consumers = [
            other for other, entry in entries.items() if name in entry["inputs"]
        ]
        return entries[name]["schedule"] != definitions.ON_DEMAND or any(
            map(is_auto_refreshed, consumers)
        )

    def build_catalogue_row(name: str, inputs: list[str], schedule: str) -> tuple:
        is_incremental = warehouse.table(name).last_load is not None
        mode = ("INCREMENTAL", None) if is_incremental else ("FULL", "written whole")
        lineage = ",".join(sorted(inputs))
        return (
            "maintained_table",
            name,
            None,
            schedule,
            lineage,
            is_auto_refreshed(name),
            *mode,
        )

    return [build_catalogue_row(name, **entry) for name, entry in entries.items()]


def _latest_null_counts(warehouse: Warehouse) -> DataFrame:
    results = warehouse.table(RESULTS_TABLE)
    if not results.exists:
        schema = "object_kind string, table_name string, column_name string, null_count bigint"
        return create_local_dataframe(warehouse.spark, [], schema)
    (last_run,) = results.loads_after(results.last_load - 1)
    return (
        results.read_load(last_run)
        .filter("metric_name = 'null_count'")
        .withColumns(
            {"object_kind": lit("null_monitor"), "null_count": col("metric_value")}
        )
    )
