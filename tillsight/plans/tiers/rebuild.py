"""Jobs that each rebuild one tier table from the raw tables, overwriting any existing version."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.tiers import definitions
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse


def enriched_authorisations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tier 1: write deduplicated authorisations with merchant and payment product attributes."""
    tables = open_tables(spark, data_dir)
    enriched = definitions.enrich_raw_authorisations(tables["authorisations"], tables)
    return Warehouse(spark, warehouse_dir).store("enriched_authorisations", enriched)


def enriched_fee_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tier 1: write fee lines with authorisation date, card details and merchant attributes."""
    enriched = definitions.build_enriched_fee_lines(open_tables(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("enriched_fee_lines", enriched)


def fact_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tier 2: write fee lines joined to their enriched authorisations."""
    fact = definitions.build_transaction_fact_from_raw(open_tables(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("fact_transactions", fact)


def daily_merchant_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tier 3: write approvals, volume, chargebacks, active merchants and fees per day."""
    tables = open_tables(spark, data_dir)
    metrics = definitions.build_daily_metrics(
        definitions.build_attempts_with_products(tables),
        definitions.build_enriched_fee_lines(tables),
        tables["merchants"],
    )
    return Warehouse(spark, warehouse_dir).store("daily_merchant_metrics", metrics)


def payment_product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tier 3: write approvals, volume, chargebacks and active merchants per payment product."""
    tables = open_tables(spark, data_dir)
    attempts = definitions.build_attempts_with_products(tables)
    metrics = definitions.build_product_metrics(attempts, tables["merchants"])
    return Warehouse(spark, warehouse_dir).store("payment_product_performance", metrics)
