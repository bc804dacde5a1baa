"""Volume reports by region, category, segment, product and merchant.

Authorisations are aggregated per merchant before joining the merchants table. The join is then
one-to-one and reuses the aggregation's partitioning, regardless of skew from large merchants.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    when,
)

from tillsight.functions.arithmetic import (
    percent,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from tillsight.functions.payments import is_approved
from tillsight.operators.ranking import (
    global_row_number,
    top_n_per_group,
    global_window,
)
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.warehouse import Warehouse

# Maps each acquiring region to its column in the volume pivot.
REGION_COLUMNS = {
    "Benelux": "benelux_eur",
    "DACH": "dach_eur",
    "Southern Europe": "southern_europe_eur",
    "Ireland & France": "ireland_france_eur",
}


def aggregate_approvals_by_merchant(tables: RawTables) -> DataFrame:
    """Return ``approvals``, ``priced`` (approvals with an amount) and ``volume`` per merchant."""
    return (
        tables.attempts(is_approved())
        .groupBy("merchant_id")
        .agg(
            count("*").alias("approvals"),
            count("auth_amount").alias("priced"),
            F.sum("auth_amount").alias("volume"),
        )
    )


def aggregate_category_volumes(tables: RawTables) -> DataFrame:
    """Aggregate approvals, active merchants, volume and average ticket by region and category."""
    return (
        aggregate_approvals_by_merchant(tables)
        .join(tables["merchants"], "merchant_id")
        .groupBy("acquiring_region", col("mcc_description").alias("merchant_category"))
        .agg(
            F.sum("approvals").alias("approved_transactions"),
            count("*").alias("active_merchants"),
            F.sum("volume").cast("decimal(28,2)").alias("approved_volume_eur"),
            F.sum("priced").alias("priced"),
        )
        .withColumn(
            "average_ticket_eur", rounded_ratio("approved_volume_eur", "priced", 2)
        )
        .drop("priced")
    )


def category_by_region(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write approved volume by acquiring region and merchant category."""
    volumes = aggregate_category_volumes(open_tables(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("category_by_region", volumes)


def top_categories_per_region(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the top merchant categories by approved volume in each acquiring region."""
    order_by = [
        desc_nulls_last("approved_volume_eur"),
        asc_nulls_last("merchant_category"),
    ]
    volumes = aggregate_category_volumes(open_tables(spark, data_dir))
    return top_n_per_group(volumes, ["acquiring_region"], order_by, limit).select(
        "acquiring_region",
        "position",
        "merchant_category",
        "approved_volume_eur",
        "average_ticket_eur",
    )


def category_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot approved volume to one row per merchant category and one column per region."""
    region = col("acquiring_region")
    conditions = {column: region == name for name, column in REGION_COLUMNS.items()}
    conditions["other_eur"] = region.isNull() | ~region.isin(*REGION_COLUMNS)
    agg_exprs = [
        F.sum(when(in_region, col("approved_volume_eur")))
        .cast("decimal(28,2)")
        .alias(column)
        for column, in_region in conditions.items()
    ]
    return (
        aggregate_category_volumes(open_tables(spark, data_dir))
        .groupBy("merchant_category")
        .agg(*agg_exprs)
    )


def peer_group_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction-merchant pairs within each region and category.

    Every transaction in a group pairs with every merchant in it, so the pair count is the
    product of the two counts and the cross join is never materialised.
    """
    tables = open_tables(spark, data_dir)
    attempts = tables.attempts().groupBy("merchant_id").count()
    return (
        tables["merchants"]
        .dropna(subset=["acquiring_region", "mcc_description"])
        .join(attempts, "merchant_id", "left")
        .groupBy("acquiring_region", col("mcc_description").alias("merchant_category"))
        .agg(
            count("*").alias("peer_merchants"),
            F.sum("count").alias("distinct_transactions"),
        )
        .filter(col("distinct_transactions") > 0)
        .withColumn("pair_count", col("peer_merchants") * col("distinct_transactions"))
    )


def top_merchants_by_volume(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top merchants by processed volume, with their share of the total."""
    tables = open_tables(spark, data_dir)
    merchants = (
        aggregate_approvals_by_merchant(tables)
        .filter(col("priced") > 0)
        .join(tables["merchants"], "merchant_id")
    )
    order_by = [desc("volume"), asc("merchant_id")]
    return (
        merchants.orderBy(*order_by)
        .limit(limit)
        .select(
            global_row_number(*order_by).alias("position"),
            "merchant_id",
            "dba_name",
            "merchant_segment",
            col("priced").alias("approved_count"),
            col("volume").alias("processed_volume_eur"),
            percent("volume", merchants.agg(F.sum("volume")).scalar()).alias(
                "volume_share_pct"
            ),
        )
    )


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's share of merchants with its share of volume.

    The segment with the highest volume does not necessarily have the highest concentration.
    """
    tables = open_tables(spark, data_dir)
    segments = (
        tables["merchants"]
        .join(aggregate_approvals_by_merchant(tables), "merchant_id", "left")
        .groupBy("merchant_segment")
        .agg(
            count("*").alias("merchant_count"),
            sum_or_zero("volume").cast("decimal(28,2)").alias("processed_volume_eur"),
        )
    )
    merchant_share = _percent_of_total("merchant_count")
    volume_share = _percent_of_total("processed_volume_eur")
    return segments.select(
        "merchant_segment",
        "merchant_count",
        merchant_share.alias("merchant_share_pct"),
        "processed_volume_eur",
        volume_share.alias("volume_share_pct"),
        safe_divide(volume_share, merchant_share).alias("concentration"),
        safe_divide("processed_volume_eur", "merchant_count").alias(
            "volume_per_merchant_eur"
        ),
    )


def merchant_portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant count, share and average terminal count by segment and risk tier."""
    return (
        open_tables(spark, data_dir)["merchants"]
        .groupBy("merchant_segment", "risk_tier")
        .agg(
            count("*").alias("merchant_count"),
            avg("terminal_count").alias("avg_terminals"),
        )
        .withColumn("merchant_share_pct", _percent_of_total("merchant_count"))
    )


def product_attempt_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment product's share of attempts, including products with no attempts."""
    tables = open_tables(spark, data_dir)
    attempts = (
        tables.attempts().groupBy(col("payment_product_id").alias("product_id")).count()
    )
    return (
        tables["payment_products"]
        .join(attempts, "product_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "channel",
            "zeroifnull(count) AS auth_attempts",
        )
        .withColumn("attempt_share_pct", _percent_of_total("auth_attempts"))
    )


def _percent_of_total(column: str) -> Column:
    return percent(column, F.sum(column).over(global_window()))
