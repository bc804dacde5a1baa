"""Approximate active merchant counts from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillsight.functions.dates import truncate_to_month
from tillsight.functions.payments import auth_date
from tillsight.operators.reshape import explode_records
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse

# A sketch has 2^14 registers: at most 16 KiB, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def approx_active_merchants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate active merchants per region by day, by month and overall.

    One HyperLogLog sketch is stored per day and region. Longer periods are computed by merging
    the daily sketches, without rescanning the authorisations.
    """
    tables = open_tables(spark, data_dir)
    sketches = (
        tables["authorisations"]
        .select("merchant_id", auth_date())
        .distinct()
        .join(tables["merchants"], "merchant_id")
        .groupBy("auth_date", "acquiring_region")
        .agg(hll_sketch_agg("merchant_id", SKETCH_PRECISION).alias("sketch"))
    )
    start_dates = {
        "day": col("auth_date"),
        "month": truncate_to_month("auth_date"),
        "all": None,
    }
    periods = explode_records(
        {"grain": grain, "period_start": start} for grain, start in start_dates.items()
    )
    return (
        Warehouse(spark, warehouse_dir)
        .store("active_merchant_sketches", sketches)
        .select(periods, "acquiring_region", "sketch")
        .groupBy("grain", "period_start", "acquiring_region")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_merchants"))
    )
