"""Shared business rules for card acquiring.

Labels must match exactly: a referral or a misspelt ``approved`` is an attempt, not an approval.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillsight.functions.dates import truncate_to_day, truncate_to_month

APPROVED = "Approved"
DECLINED = "Declined"
REFERRED = "Referred"
PASS_THROUGH = "Pass-through"
ACQUIRER_REVENUE = "Acquirer Revenue"
SEGMENTS = ("Enterprise", "Mid-Market", "SMB")
ONE_CENT = Decimal("0.01")


def auth_date() -> Column:
    """Return the business date of an authorisation."""
    return truncate_to_day("auth_timestamp").alias("auth_date")


def auth_month() -> Column:
    """Return the first day of an authorisation's business month."""
    return truncate_to_month("auth_timestamp").alias("auth_month")


def has_result(result: str) -> Column:
    """Check whether ``auth_result`` equals ``result`` (null-safe)."""
    return col("auth_result").eqNullSafe(result)


def is_approved() -> Column:
    """Check whether the attempt was approved (null-safe)."""
    return has_result(APPROVED)


def approved_amount() -> Column:
    """Return the amount if approved, else null. Other attempts have amounts but never settle."""
    return when(is_approved(), col("auth_amount"))


def booked_revenue() -> Column:
    """Return the fee amount if it is explicitly booked as acquirer revenue, else null."""
    return when(col("fee_category") == ACQUIRER_REVENUE, col("fee_amount_eur"))


def is_retained() -> Column:
    """Check whether the acquirer retains a fee. Includes adjustments and uncategorised lines."""
    return ~col("fee_category").eqNullSafe(PASS_THROUGH)


def retained_fee() -> Column:
    """Return the fee amount, or null if it is passed through to the issuer or card scheme."""
    return when(is_retained(), col("fee_amount_eur"))


def attempt_aggregates() -> list[Column]:
    """Return the additive aggregates used for approval rate, average ticket and chargeback rate."""
    return [
        count("*").alias("auth_attempts"),
        count_if(is_approved()).alias("approved_count"),
        F.sum(approved_amount()).alias("processed_volume_eur"),
        count_if("chargeback_flag").alias("chargeback_count"),
    ]
