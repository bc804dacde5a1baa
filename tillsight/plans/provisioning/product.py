"""Provisioning steps that build a warehouse from raw tables through to serving tables.

Each step reads only the stored output of upstream steps and overwrites its own output. Steps can
therefore be rerun individually, and a full rerun is idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from tillsight.operators.joins import row_counts
from tillsight.operators.monitors import MonitorRegistry
from tillsight.plans.governance.access import ADMINISTRATORS, standard_policies
from tillsight.plans.metrics.requests import (
    create_verified_views,
    register_metric_model,
)
from tillsight.plans.quality.monitoring import NULL_MONITORS
from tillsight.plans.search.indexes import rebuild_indexes
from tillsight.plans.serving.tables import catch_up_merchant_summary, write_auth_lookup
from tillsight.plans.tiers.refresh import TIER_TABLES, TierPipeline
from tillsight.session import run_concurrently
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.schemas import SOURCE_TABLES
from tillsight.sources.stored import FIRST_LOAD
from tillsight.sources.warehouse import Warehouse

LAYERS = {
    "raw": SOURCE_TABLES,
    "maintained": tuple(TIER_TABLES),
    "search": ("feedback_documents", "case_documents"),
    "serving": ("merchant_summary", "auth_lookup"),
}


def load_raw_tables(source: RawTables, warehouse: Warehouse) -> None:
    """Copy the six source tables into the warehouse, every row as it is."""
    loads = [
        partial(warehouse.table(name).replace, source[name]) for name in SOURCE_TABLES
    ]
    run_concurrently(warehouse.spark, *loads)


def build_tiers(warehouse: Warehouse) -> None:
    """Write the five maintained tables, ready for incremental loads."""
    is_rerun = warehouse.table("enriched_authorisations").exists
    pipeline = TierPipeline(warehouse, warehouse.raw_tables())
    pipeline.rebuild("provisioned again" if is_rerun else FIRST_LOAD)


def build_search(warehouse: Warehouse) -> None:
    """Write both search indexes with their documents."""
    rebuild_indexes(warehouse.raw_tables(), warehouse)


def register_metrics(warehouse: Warehouse) -> None:
    """Register the metric model and create temporary views for its verified queries.

    Defaults to the product owner's role if the session has no role set.
    """
    register_metric_model(warehouse)
    role = warehouse.role or ADMINISTRATORS[0]
    create_verified_views(Warehouse(warehouse.spark, warehouse.folder.path, role))


def build_serving(warehouse: Warehouse) -> None:
    """Write both serving tables, clustered by their lookup keys."""
    enriched = warehouse.table("enriched_authorisations").read()
    run_concurrently(
        warehouse.spark,
        partial(catch_up_merchant_summary, warehouse, warehouse.raw_tables()),
        partial(write_auth_lookup, warehouse.table("auth_lookup"), enriched),
    )


def attach_controls(warehouse: Warehouse) -> None:
    """Attach the null monitors and access policies if they are not already attached."""
    MonitorRegistry(warehouse).attach(*NULL_MONITORS)
    standard_policies(warehouse)


# These chains are independent once the raw tables are loaded. Steps within a chain run in order.
_STEP_CHAINS = (
    {"maintained": build_tiers, "serving": build_serving},
    {"search": build_search},
    {"controls": attach_controls, "metrics": register_metrics},
)
STEPS = ("raw", *(step for chain in _STEP_CHAINS for step in chain))


def provision(
    source: RawTables, warehouse: Warehouse, steps: Sequence[str] = STEPS
) -> None:
    """Run the given steps in dependency order."""
    if unknown := set(steps) - set(STEPS):
        raise ValueError(
            f"unknown steps {sorted(unknown)}; there are {', '.join(STEPS)}"
        )
    if "raw" in steps:
        load_raw_tables(source, warehouse)

    def run_chain(chain: dict) -> None:
        for name, step in chain.items():
            if name in steps:
                step(warehouse)

    run_concurrently(
        warehouse.spark, *[partial(run_chain, chain) for chain in _STEP_CHAINS]
    )


def provision_data_product(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    steps: Sequence[str] = STEPS,
) -> DataFrame:
    """Run the provisioning ``steps`` (all by default) and list the tables with their row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    provision(open_tables(spark, data_dir), warehouse, steps)
    layers = {name: layer for layer, names in LAYERS.items() for name in names}
    written = {
        table.name: table.read()
        for table in map(warehouse.table, layers)
        if table.exists
    }
    layer_map = map_from_arrays(lit(list(layers)), lit(list(layers.values())))
    return row_counts(spark, written).select(
        layer_map[col("table_name")].alias("layer"), "*"
    )
