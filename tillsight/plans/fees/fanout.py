"""Audit of join fan-out, the most common volume error: summing after a join to fee lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillsight.functions.arithmetic import safe_divide, sum_or_zero
from tillsight.functions.payments import is_approved
from tillsight.operators.incremental import combine_partials
from tillsight.sources.raw import open_tables


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by region how much volume is overstated when it is summed once per fee line.

    Inflated volume is computed as amount times fee line count, which avoids the fan-out join.
    """
    tables = open_tables(spark, data_dir)
    line_counts = tables["fee_lines"].groupBy("auth_id").agg(count("*").alias("lines"))
    inflated_amount = col("auth_amount") * col("lines")
    per_merchant = (
        tables.attempts(is_approved())
        .join(line_counts, "auth_id", "left")
        .groupBy("merchant_id")
        .agg(
            count("*").alias("approved_auths"),
            sum_or_zero("lines").alias("fee_line_count"),
            count_if(col("lines").isNull()).alias("auths_without_fees"),
            F.sum("auth_amount").alias("processed_volume_eur"),
            F.sum(inflated_amount).cast("decimal(28,2)").alias("inflated_volume_eur"),
        )
    )
    regions = tables["merchants"].select("merchant_id", "acquiring_region")
    with_region = per_merchant.join(regions, "merchant_id").drop("merchant_id")
    return combine_partials(with_region, ["acquiring_region"]).withColumn(
        "inflation_ratio", safe_divide("inflated_volume_eur", "processed_volume_eur")
    )
