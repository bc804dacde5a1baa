"""Streaming tables built incrementally from the authorisations stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.arithmetic import rounded_percent
from tillsight.functions.payments import approved_amount, auth_date, is_approved
from tillsight.operators.incremental import (
    combine_partials,
    append_new_keys,
    merge_totals,
)
from tillsight.operators.joins import union_all
from tillsight.plans.tiers.definitions import PRODUCT_KEY, enrich_authorisations
from tillsight.plans.tiers.refresh import count_newly_active_merchants
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.stored import Load
from tillsight.sources.warehouse import Warehouse
from tillsight.streaming.runtime import REPLAY_BATCHES, replay, start_query

ENRICHED_TABLE = "live_enriched_authorisations"
METRICS_TABLE = "live_daily_metrics"

_INPUT_COLUMNS = (
    "auth_id",
    "merchant_id",
    "auth_timestamp",
    "auth_amount",
    "auth_result",
    "chargeback_flag",
    "payment_product_id",
    "posted_at",
)
_ENRICHED_COLUMNS = (
    "auth_id",
    "merchant_id",
    "auth_timestamp",
    "auth_date",
    "auth_amount",
    "auth_result",
    "chargeback_flag",
    "dba_name",
    "merchant_segment",
    "risk_tier",
    "acquiring_region",
    *PRODUCT_KEY,
)
_METRIC_KEY = ("auth_date", "payment_product_id")


def follow_enriched_authorisations(
    authorisations: DataFrame,
    tables: RawTables,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated authorisations, enriched with merchants and products from ``tables``."""
    output_table = warehouse.table(ENRICHED_TABLE)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        def enrich(new_df: DataFrame) -> DataFrame:
            enriched_df = enrich_authorisations(new_df, tables, skew_like=batch_df)
            return enriched_df.select(*_ENRICHED_COLUMNS, "posted_at")

        append_new_keys(
            output_table,
            batch_df,
            ["auth_id"],
            load,
            dated_by="posted_at",
            finish=enrich,
        )

    stream_df = authorisations.select(*_INPUT_COLUMNS)
    return start_query(output_table, stream_df, warehouse, process_batch, interval)


def follow_daily_metrics(
    authorisations: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge new authorisations into totals by event date and product, with no late-data cutoff."""
    dedup_table = warehouse.table(f"{METRICS_TABLE}_attempts")
    active_merchants_table = warehouse.table(f"{METRICS_TABLE}_merchants")
    output_table = warehouse.table(METRICS_TABLE)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        attempts = append_new_keys(
            dedup_table, batch_df, ["auth_id"], load, dated_by="posted_at"
        )
        attempts = attempts.select("*", auth_date())
        totals = attempts.groupBy(*_METRIC_KEY).agg(
            count("*").alias("auth_attempts"),
            count_if(is_approved()).alias("approved_count"),
            F.sum(approved_amount()).alias("processed_volume_eur"),
        )
        new_merchant_counts = count_newly_active_merchants(
            active_merchants_table, attempts, _METRIC_KEY, load
        )
        partials = combine_partials(
            union_all([totals, new_merchant_counts]), _METRIC_KEY
        )
        merge_totals(
            output_table, partials, _METRIC_KEY, load, finish=_with_approval_rate
        )

    stream_df = authorisations.select(*_INPUT_COLUMNS)
    return start_query(output_table, stream_df, warehouse, process_batch, interval)


def stream_enriched_authorisations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay authorisations as a stream and return the enriched table on completion."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_stream = partial(
        follow_enriched_authorisations, tables=tables, warehouse=warehouse
    )
    replay(ENRICHED_TABLE, tables, warehouse, ["authorisations"], start_stream, batches)
    return warehouse.table(ENRICHED_TABLE).read().select(*_ENRICHED_COLUMNS)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Compute attempts, volume and exact active merchant counts by day and product from a stream."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_stream = partial(follow_daily_metrics, warehouse=warehouse)
    replay(METRICS_TABLE, tables, warehouse, ["authorisations"], start_stream, batches)
    return warehouse.table(METRICS_TABLE).read()


def _with_approval_rate(totals: DataFrame) -> DataFrame:
    return totals.select(
        *_METRIC_KEY,
        "auth_attempts",
        "approved_count",
        rounded_percent("approved_count", "auth_attempts", 2).alias(
            "approval_rate_pct"
        ),
        "processed_volume_eur",
        zeroifnull("active_merchants").alias("active_merchants"),
    )
