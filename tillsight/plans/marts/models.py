"""The four marts. Rates always come from summed counts, never from averaging other rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillsight.functions.arithmetic import percent, divide_or_zero
from tillsight.functions.dates import truncate_to_month
from tillsight.operators.joins import lookup_join
from tillsight.plans.marts.staging import StagingViews
from tillsight.session import run_concurrently
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse

MART_TABLES = (
    "merchant_daily",
    "merchant_monthly_performance",
    "merchant_dimension",
    "fee_economics",
)
UNTYPED_FEE = "Unclassified"
FEE_GRAIN = ("merchant_id", "auth_month", "fee_type", "fee_category")

_MERCHANT_COLUMNS = (
    "merchant_id",
    "merchant_name",
    "merchant_segment",
    "acquiring_region",
    "mcc_description",
)
_COUNT_COLUMNS = (
    "auth_attempts",
    "approved_count",
    "declined_count",
    "chargeback_count",
)


def daily_mart(staged: StagingViews) -> DataFrame:
    """Aggregate authorisations by merchant and day. Fee lines are excluded to avoid fan-out."""
    return (
        staged.attempts()
        .groupBy("merchant_id", "auth_date")
        .agg(*_activity_totals())
        .join(staged["merchants"], "merchant_id")
        .select(
            *_MERCHANT_COLUMNS,
            "auth_date",
            "auth_attempts",
            "approved_count",
            "processed_volume_eur",
            "declined_count",
            "chargeback_count",
            _approval_rate(),
            _average_ticket(),
        )
    )


def monthly_mart(daily: DataFrame) -> DataFrame:
    """Roll up the daily mart by merchant and month."""
    return (
        daily.groupBy(
            *_MERCHANT_COLUMNS, truncate_to_month("auth_date").alias("auth_month")
        )
        .agg(*_activity_totals(), count("*").alias("active_days"))
        .select(
            *_MERCHANT_COLUMNS,
            "auth_month",
            *_COUNT_COLUMNS,
            "processed_volume_eur",
            _approval_rate(),
            divide_or_zero("chargeback_count", "approved_count", 100).alias(
                "chargeback_rate_pct"
            ),
            _average_ticket(),
            "active_days",
        )
    )


def dimension_mart(staged: StagingViews, activity: DataFrame) -> DataFrame:
    """Return all merchants with lifetime totals of ``activity`` (staged attempts or daily mart)."""
    lifetime_totals = activity.groupBy("merchant_id").agg(
        *_activity_totals(),
        F.min("auth_date").alias("first_transaction_date"),
        F.max("auth_date").alias("last_transaction_date"),
    )
    return (
        staged["merchants"]
        .join(lifetime_totals, "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "mcc",
            "mcc_description",
            "merchant_segment",
            "risk_tier",
            "country_code",
            "acquiring_region",
            "onboarded_date",
            "tenure_months",
            "terminal_count",
            zeroifnull("auth_attempts").alias("lifetime_auth_attempts"),
            zeroifnull("approved_count").alias("lifetime_approved_count"),
            zeroifnull("processed_volume_eur").alias("lifetime_volume_eur"),
            zeroifnull("chargeback_count").alias("lifetime_chargeback_count"),
            "first_transaction_date",
            "last_transaction_date",
            _approval_rate().alias("lifetime_approval_rate_pct"),
            col("auth_attempts").isNotNull().alias("has_transacted"),
        )
    )


def fee_lines_with_month(staged: StagingViews, how: str = "inner") -> DataFrame:
    """Add the authorisation month to fee lines, labelling null fee types so they stay visible."""
    fee_lines = staged["fee_lines"].fillna({"fee_type": UNTYPED_FEE})
    auth_months = staged.attempts().select("auth_id", "auth_month")
    return lookup_join(
        fee_lines, auth_months, "auth_id", spread_by="fee_line_id", how=how
    )


def fee_mart(staged: StagingViews) -> DataFrame:
    """Aggregate billed fees and retained revenue by merchant, month, fee type and category."""
    effective_rate = divide_or_zero("total_fees_eur", "fee_basis_volume_eur", 10_000)
    return (
        fee_lines_with_month(staged)
        .groupBy(*FEE_GRAIN)
        .agg(
            count("*").alias("fee_line_count"),
            F.sum("fee_amount_eur").alias("total_fees_eur"),
            F.sum("retained_eur").alias("net_fee_revenue_eur"),
            F.sum("calculated_on_amount").alias("fee_basis_volume_eur"),
        )
        .withColumn("effective_rate_bps", effective_rate)
    )


def build_marts(staged: StagingViews, warehouse: Warehouse) -> None:
    """Write all four marts in dependency order, overwriting existing tables."""

    def build_merchant_marts() -> None:
        daily = warehouse.store("merchant_daily", daily_mart(staged))
        run_concurrently(
            staged.spark,
            lambda: warehouse.store(
                "merchant_monthly_performance", monthly_mart(daily)
            ),
            lambda: warehouse.store(
                "merchant_dimension", dimension_mart(staged, daily)
            ),
        )

    run_concurrently(
        staged.spark,
        build_merchant_marts,
        lambda: warehouse.store("fee_economics", fee_mart(staged)),
    )


def merchant_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write attempts, approvals, volume and chargebacks per merchant and day."""
    staged = StagingViews(open_tables(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("merchant_daily", daily_mart(staged))


def merchant_monthly_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each merchant's monthly totals, with rates computed from the summed counts."""
    monthly = monthly_mart(daily_mart(StagingViews(open_tables(spark, data_dir))))
    return Warehouse(spark, warehouse_dir).store(
        "merchant_monthly_performance", monthly
    )


def merchant_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every merchant with tenure and lifetime metrics, even if it never transacted."""
    staged = StagingViews(open_tables(spark, data_dir))
    dimension = dimension_mart(staged, staged.attempts())
    return Warehouse(spark, warehouse_dir).store("merchant_dimension", dimension)


def fee_economics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write billed fees, retained revenue and the effective rate per merchant, month and type."""
    staged = StagingViews(open_tables(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("fee_economics", fee_mart(staged))


def _activity_totals() -> list[Column]:
    volume = (
        F.sum("processed_volume_eur")
        .cast("decimal(28,2)")
        .alias("processed_volume_eur")
    )
    return [*[F.sum(name).alias(name) for name in _COUNT_COLUMNS], volume]


def _approval_rate() -> Column:
    return percent("approved_count", "auth_attempts").alias("approval_rate_pct")


def _average_ticket() -> Column:
    return divide_or_zero("processed_volume_eur", "approved_count").alias(
        "avg_ticket_eur"
    )
