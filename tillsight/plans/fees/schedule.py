"""Expected fees for approved authorisations, and reconciliation against billed fees."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from tillsight.functions.arithmetic import percent, safe_divide
from tillsight.functions.payments import ACQUIRER_REVENUE, PASS_THROUGH, is_approved
from tillsight.operators.joins import union_all
from tillsight.operators.ranking import global_window
from tillsight.operators.reshape import explode_records
from tillsight.plans.tiers.definitions import rename_product_columns
from tillsight.sources.raw import open_tables

# Maps an amount column to a fee column.
Price = Callable[[Column], Column]

_FEE_DECIMAL = "decimal(18,4)"


def basis_points(points: int) -> Price:
    """Return a price in basis points of the amount, rounded half away from zero to 4 decimals."""
    return lambda amount: F.round(amount * lit(Decimal(points).scaleb(-4)), 4).cast(
        _FEE_DECIMAL
    )


def fixed_euros(euros: str) -> Price:
    """Return a flat price in euros, independent of the amount."""
    return lambda amount: lit(Decimal(euros)).cast(_FEE_DECIMAL)


@dataclass(frozen=True)
class FeeComponent:
    """A fee schedule entry. If ``channels`` is set, it applies only to those payment channels."""

    fee_type: str
    fee_category: str
    low: Price
    high: Price
    channels: tuple[str, ...] = ()


# The acquirer's price list: the allowed range of every fee component.
FEE_SCHEDULE = (
    FeeComponent("Interchange", PASS_THROUGH, basis_points(20), basis_points(30)),
    FeeComponent("Scheme Fee", PASS_THROUGH, basis_points(2), basis_points(5)),
    FeeComponent(
        "Acquirer Margin", ACQUIRER_REVENUE, basis_points(30), basis_points(50)
    ),
    FeeComponent(
        "Gateway Fee",
        ACQUIRER_REVENUE,
        fixed_euros("0.02"),
        fixed_euros("0.05"),
        channels=("E-commerce", "MOTO"),
    ),
)


def is_billable() -> Column:
    """Check whether an authorisation is approved and has a non-null amount."""
    return is_approved() & col("auth_amount").isNotNull()


def compute_fees_due(
    billable: DataFrame,
    products: DataFrame,
    schedule: Sequence[FeeComponent] = FEE_SCHEDULE,
) -> DataFrame:
    """Explode authorisations into their applicable fee components in one pass, with no shuffle."""
    amount = col("auth_amount")
    channel = col("payment_channel")
    components = explode_records(
        {
            "fee_type": component.fee_type,
            "fee_category": component.fee_category,
            "calculated_on_amount": amount,
            "low_fee_eur": component.low(amount),
            "high_fee_eur": component.high(amount),
            "is_due": channel.isin(*component.channels) if component.channels else True,
        }
        for component in schedule
    )
    return (
        billable.join(products, "payment_product_id", "left")
        .select("auth_id", "merchant_id", components)
        .filter("is_due")
        .drop("is_due")
    )


def expected_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected fee components and their allowed ranges per billable authorisation."""
    tables = open_tables(spark, data_dir)
    return compute_fees_due(
        tables.attempts(is_billable()), rename_product_columns(tables)
    )


def fee_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fee components that are not due, missing, duplicated, without amount or mispriced."""
    tables = open_tables(spark, data_dir)
    # A single aggregation matches expected to billed rows and deduplicates the expected rows.
    expected = compute_fees_due(
        tables["authorisations"].filter(is_billable()), rename_product_columns(tables)
    )
    billed = tables["fee_lines"].selectExpr(
        "auth_id", "fee_type", "fee_amount_eur", "1 AS line"
    )
    comparison = (
        union_all(
            [
                expected.select("auth_id", "fee_type", "low_fee_eur", "high_fee_eur"),
                billed,
            ]
        )
        .groupBy("auth_id", "fee_type")
        .agg(
            F.min(least("low_fee_eur", "high_fee_eur")).alias("at_least"),
            F.max(greatest("low_fee_eur", "high_fee_eur")).alias("at_most"),
            count("line").alias("line_count"),
            F.sum("fee_amount_eur").alias("billed_eur"),
        )
    )
    finding = (
        when(col("at_least").isNull(), "not_due")
        .when(col("line_count") == 0, "missing")
        .when(col("line_count") > 1, "repeated")
        .when(col("billed_eur").isNull(), "no_amount")
        .when(~col("billed_eur").between(col("at_least"), col("at_most")), "mispriced")
    )
    return comparison.filter(finding.isNotNull()).select(
        "auth_id", "fee_type", finding.alias("finding"), "line_count", "billed_eur"
    )


def fee_component_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fee type's share of total fees, effective rate and count of missing amounts."""
    billed = col("total_fees_eur")
    priced_volume = when(col("fee_amount_eur").isNotNull(), col("calculated_on_amount"))
    effective_rate = safe_divide(F.sum("fee_amount_eur"), F.sum(priced_volume), 10_000)
    return (
        open_tables(spark, data_dir)["fee_lines"]
        .groupBy("fee_category", "fee_type")
        .agg(
            count("*").alias("fee_line_count"),
            count_if(col("fee_amount_eur").isNull()).alias("missing_amounts"),
            F.sum("fee_amount_eur").alias("total_fees_eur"),
            effective_rate.alias("effective_rate_bps"),
        )
        .withColumn(
            "fee_share_pct", percent(billed, F.sum(billed).over(global_window()))
        )
    )
