"""Authorisation point lookups: batch replay of logged lookups and a table layout benchmark."""

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    median,
    regexp_extract,
    struct,
    zeroifnull,
)

from tillsight.operators.changes import point_lookup
from tillsight.operators.joins import prefilter_by_broadcast_keys
from tillsight.operators.sampling import deterministic_sample
from tillsight.plans.serving.tables import write_auth_lookup
from tillsight.plans.tiers.definitions import enrich_raw_authorisations
from tillsight.sources.layouts import MIN_BUCKETS
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.raw import open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import (
    TINY_BYTES,
    collect_with_input_bytes,
    build_input_metrics_session,
    estimate_file_count,
    input_bytes,
)
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Warehouse

LOOKUP_PATTERN = r"(?i)auth_id = '([^']+)'"
UNCLUSTERED_COPY = "auth_lookup_unclustered"


def batch_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all logged authorisation lookups in one job, reporting hot and missing keys."""
    tables = open_tables(spark, data_dir)
    logged_keys = _get_logged_keys(tables["query_history"])
    candidates = prefilter_by_broadcast_keys(
        tables["authorisations"], logged_keys.select("auth_id")
    )
    deduplicated = candidates.dropDuplicates(["auth_id"]).withColumn("found", lit(True))
    return (
        logged_keys.join(deduplicated, "auth_id", "left")
        .select(
            "auth_id",
            "lookup_count",
            "found",
            "auth_amount",
            "merchant_id",
            "auth_result",
        )
        .fillna({"found": False})
    )


def write_unclustered_copy(warehouse: Warehouse) -> StoredTable:
    """Copy the lookup table into files sorted by timestamp, each spanning the full key range.

    Hash bucketing already distributes the keys, so rows are shuffled only to produce enough files.
    """
    df = warehouse.table("auth_lookup").read()
    num_files = estimate_file_count(df, MIN_BUCKETS)
    if input_bytes(df) <= TINY_BYTES or df.rdd.getNumPartitions() < num_files:
        df = df.repartition(num_files, "auth_timestamp", "auth_id")
    sorted_df = df.sortWithinPartitions("auth_timestamp")
    return warehouse.table(UNCLUSTERED_COPY).replace(sorted_df)


def lookup_layout_comparison(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookups: int = 21,
) -> DataFrame:
    """Compare files, bytes and latency for the same lookups on clustered and unclustered tables.

    Returns one row per layout. The ``logged_`` columns cover every lookup in the query history,
    including hot and missing keys: they total the count and size of the files whose bucket and
    min/max key range match the key.

    The other columns come from ``lookups`` timed trials, with ``bytes_read`` taken from task
    metrics. Trials alternate between the layouts to avoid warm-up bias.
    """
    spark = build_input_metrics_session(spark)
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    enriched = enrich_raw_authorisations(tables["authorisations"], tables)
    clustered = write_auth_lookup(warehouse.table("auth_lookup"), enriched)
    layouts = {"clustered": clustered, "unclustered": write_unclustered_copy(warehouse)}
    logged_keys = _get_logged_keys(tables["query_history"])
    clustered_cost, unclustered_cost = (
        _estimate_lookup_cost(name, table, logged_keys)
        for name, table in layouts.items()
    )
    sample_keys = deterministic_sample(
        clustered.read().select("auth_id"), "auth_id", lookups
    ).collect()
    trials = [
        (name, *_measure_lookup(layouts[name], key))
        for (key,) in sample_keys
        for name in layouts
    ]
    metrics = "rows_found", "files_touched", "bytes_read"
    schema = f"layout string, {', '.join(f'{name} bigint' for name in metrics)}, elapsed_ms double"
    return (
        create_local_dataframe(spark, trials, schema)
        .groupBy("layout")
        .agg(
            count("*").alias("lookups"),
            *[F.sum(name).alias(name) for name in metrics],
            median("elapsed_ms").alias("median_ms"),
        )
        .join(clustered_cost.unionByName(unclustered_cost), "layout")
    )


def _get_logged_keys(query_history: DataFrame) -> DataFrame:
    return materialise(
        query_history.select(
            "query_id", regexp_extract("query_text", LOOKUP_PATTERN, 1).alias("auth_id")
        )
        .where(col("auth_id") != "")
        .groupBy("auth_id")
        .agg(count_distinct("query_id").alias("lookup_count"))
    )


def _estimate_lookup_cost(
    layout_name: str, table: StoredTable, logged_keys: DataFrame
) -> DataFrame:
    """Return one row with the logged lookup count and the files and bytes to scan after pruning."""
    df, key = table.read(), "auth_id"
    bucket = (table.layout.label() if table.layout else lit(0)).alias("bucket")
    empty_metadata = struct(lit("").alias("file_path"), lit(0).alias("file_size"))
    metadata = col("_metadata") if df.inputFiles() else empty_metadata
    file_stats = df.groupBy(
        bucket, metadata.file_path.alias("path"), metadata.file_size.alias("size")
    ).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    stats_pdf = file_stats.drop("path").toPandas()

    def compute_partial_costs(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        # Count each file's lookups with two binary searches; a join would emit a row per key and file.
        for batch in batches:
            for label, keys in batch.sort_values(key).groupby("bucket"):
                bucket_files = stats_pdf[stats_pdf["bucket"] == label]
                sorted_keys = keys[key].to_numpy()
                prefix_sums = np.append(0, keys["lookup_count"].cumsum())
                hits = prefix_sums[
                    sorted_keys.searchsorted(bucket_files["last"].to_numpy(), "right")
                ]
                hits -= prefix_sums[
                    sorted_keys.searchsorted(bucket_files["first"].to_numpy())
                ]
                yield pd.DataFrame(
                    [
                        (
                            prefix_sums[-1],
                            hits.sum(),
                            int(hits @ bucket_files["size"].to_numpy()),
                        )
                    ]
                )

    metrics = "logged_lookups", "logged_files_touched", "logged_bytes_touched"
    partial_costs = logged_keys.select("*", bucket).mapInPandas(
        compute_partial_costs, ", ".join(f"{x} long" for x in metrics)
    )
    return partial_costs.agg(
        lit(layout_name).alias("layout"),
        *[zeroifnull(F.sum(x)).alias(x) for x in metrics],
    )


def _measure_lookup(table: StoredTable, key: str) -> tuple[int, int, int, float]:
    start_time = time.perf_counter()
    scan = point_lookup(table, "auth_id", [key])
    rows, bytes_read = collect_with_input_bytes(scan)
    elapsed_ms = 1000 * (time.perf_counter() - start_time)
    return len(rows), len(scan.inputFiles()), bytes_read, elapsed_ms
