"""Trace null totals to their source rows and build a null-safe mart. All-null groups sum to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.payments import is_approved, is_retained
from tillsight.operators.joins import lookup_join, union_all
from tillsight.operators.reconcile import require_equal
from tillsight.plans.marts.models import FEE_GRAIN, fee_lines_with_month
from tillsight.plans.marts.staging import StagingViews
from tillsight.sources.raw import open_tables
from tillsight.sources.scratch import materialise
from tillsight.sources.warehouse import Warehouse

_MONEY_COLUMNS = ("processed_volume_eur", "total_fees_eur", "net_fee_revenue_eur")


def null_group_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows that feed a null amount into a mart, and whether their group total is null."""
    staged = StagingViews(open_tables(spark, data_dir))
    attempt_counts = _count_by_offending_row(
        staged.attempts().filter(col("merchant_id").isNotNull()),
        "authorisations",
        ["merchant_id", "auth_month"],
        when(is_approved() & col("auth_amount").isNull(), col("auth_id")),
    )
    matched_attempt_counts = lookup_join(
        attempt_counts,
        staged["merchants"].select("merchant_id"),
        "merchant_id",
        spread_by="source_id",
        how="left_semi",
        skew_like=staged["authorisations"],
    )
    fee_counts = _count_by_offending_row(
        fee_lines_with_month(staged),
        "fee_lines",
        FEE_GRAIN,
        when(is_retained() & col("fee_amount_eur").isNull(), col("fee_line_id")),
    )
    # Null struct fields compare as equal, so the struct works as a null-safe join key.
    group_key = struct("source_table", *FEE_GRAIN).alias("group")
    counts = materialise(
        union_all([matched_attempt_counts, fee_counts]).select(
            group_key, "source_id", "rows"
        )
    )
    groups_with_nulls = (
        counts.groupBy("group")
        .agg(
            F.sum("rows").alias("group_rows"),
            count("source_id").alias("group_null_rows"),
        )
        .filter(col("group_null_rows") > 0)
    )
    offending_rows = counts.filter(col("source_id").isNotNull())
    return lookup_join(
        offending_rows, groups_with_nulls, "group", spread_by="source_id"
    ).select(
        "group.source_table",
        "source_id",
        "group.merchant_id",
        "group.auth_month",
        "group_rows",
        "group_null_rows",
        (col("group_rows") == col("group_null_rows")).alias("breaks_group"),
    )


def repaired_monthly_money(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write non-null monthly volume and revenue totals, with counts of missing amounts.

    Rows with unmatched foreign keys are kept, and the job fails unless the totals reconcile.
    """
    staged = StagingViews(open_tables(spark, data_dir))
    keys = ("merchant_id", "auth_month")
    is_complete = (col("missing_auth_amounts") == 0) & (col("missing_fee_amounts") == 0)
    repaired = (
        _union_ledgers(
            staged.attempts(), fee_lines_with_month(staged, how="left"), keys
        )
        .groupBy(*keys)
        .agg(
            sum_or_zero("processed_volume_eur").alias("processed_volume_eur"),
            count_if("lacks_auth_amount").alias("missing_auth_amounts"),
            sum_or_zero("total_fees_eur").alias("total_fees_eur"),
            sum_or_zero("net_fee_revenue_eur").alias("net_fee_revenue_eur"),
            count_if("lacks_fee_amount").alias("missing_fee_amounts"),
        )
        .withColumn("is_complete", is_complete)
    )
    written = Warehouse(spark, warehouse_dir).store("repaired_monthly_money", repaired)

    totals = [
        sum_or_zero(name).cast("decimal(38,4)").alias(name) for name in _MONEY_COLUMNS
    ]
    null_count = sum(count_if(col(name).isNull()) for name in _MONEY_COLUMNS)
    raw = _union_ledgers(staged.attempts(is_approved()), staged["fee_lines"], ())
    actual = written.agg(*totals, null_count.alias("nulls"))
    require_equal({"monthly money": (actual, raw.agg(*totals, expr("0L AS nulls")))})
    return written


def _count_by_offending_row(
    df: DataFrame, source_table: str, grain: Sequence[str], offending_id: Column
) -> DataFrame:
    """Return one count per offending row, plus one per group for all of its valid rows."""
    counts = df.groupBy(*grain, offending_id.alias("source_id")).agg(
        count("*").alias("rows")
    )
    return counts.withColumn("source_table", lit(source_table))


def _union_ledgers(
    attempts: DataFrame, fee_lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union attempts and fee lines, avoiding the fan-out that a join would cause."""
    is_amount_missing = is_approved() & col("auth_amount").isNull()
    return union_all(
        [
            attempts.select(
                *keys,
                "processed_volume_eur",
                is_amount_missing.alias("lacks_auth_amount"),
            ),
            fee_lines.select(
                *keys,
                col("fee_amount_eur").alias("total_fees_eur"),
                col("retained_eur").alias("net_fee_revenue_eur"),
                col("fee_amount_eur").isNull().alias("lacks_fee_amount"),
            ),
        ]
    )
