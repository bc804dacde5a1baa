"""Definitions of the five tier tables, shared by full builds, refreshes and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tillsight.functions.arithmetic import rounded_percent, rounded_ratio
from tillsight.functions.payments import (
    DECLINED,
    REFERRED,
    attempt_aggregates,
    auth_date,
    booked_revenue,
    has_result,
)
from tillsight.operators.incremental import combine_partials
from tillsight.operators.joins import lookup_join
from tillsight.sources.raw import RawTables
from tillsight.sources.sizing import broadcast_if_tiny

MERCHANT_ATTRIBUTES = (
    "dba_name",
    "mcc",
    "mcc_description",
    "merchant_segment",
    "risk_tier",
    "country_code",
    "acquiring_region",
)
PRODUCT_KEY = ("payment_product_name", "payment_channel")

# Each table's upstream inputs and target lag: a duration, or on demand for downstream consumers.
ON_DEMAND = "DOWNSTREAM"
_TIER_1_TABLES = ["enriched_authorisations", "enriched_fee_lines"]
LINEAGE = {
    "enriched_authorisations": (
        ["authorisations", "merchants", "payment_products"],
        "1 minute",
    ),
    "enriched_fee_lines": (["authorisations", "fee_lines", "merchants"], "1 minute"),
    "fact_transactions": (_TIER_1_TABLES, ON_DEMAND),
    "daily_merchant_metrics": (_TIER_1_TABLES, ON_DEMAND),
    "payment_product_performance": (_TIER_1_TABLES[:1], ON_DEMAND),
}

ENRICHED_AUTHORISATION_COLUMNS = (
    "auth_id",
    "merchant_id",
    "auth_timestamp",
    "auth_date",
    "auth_amount",
    "currency_code",
    "entry_mode",
    "auth_result",
    "decline_reason",
    "card_bin",
    "card_scheme",
    "chargeback_flag",
    "chargeback_reason",
    *MERCHANT_ATTRIBUTES,
    "payment_product_id",
    *PRODUCT_KEY,
)
CARD_DETAILS = ("entry_mode", "card_scheme", "payment_product_id")
BILLED_MERCHANT_ATTRIBUTES = ("merchant_segment", "acquiring_region", "mcc")
ENRICHED_FEE_COLUMNS = (
    "fee_line_id",
    "auth_id",
    "merchant_id",
    "fee_type",
    "fee_category",
    "fee_amount_eur",
    "fee_basis_points",
    "calculated_on_amount",
    "auth_date",
    *CARD_DETAILS,
    *BILLED_MERCHANT_ATTRIBUTES,
)
_FACT_FEE_DETAILS = ("fee_type", "fee_category", "fee_amount_eur", "fee_basis_points")
_FACT_AUTH_DETAILS = (
    "auth_amount",
    "auth_result",
    "entry_mode",
    "card_scheme",
    "chargeback_flag",
    "chargeback_reason",
    *MERCHANT_ATTRIBUTES,
    *PRODUCT_KEY,
)
_LINE_KEYS = ("fee_line_id", "auth_id", "merchant_id")
FACT_LINE_COLUMNS = (*_LINE_KEYS, *_FACT_FEE_DETAILS)
FACT_AUTH_COLUMNS = ("auth_id", "auth_date", *_FACT_AUTH_DETAILS)
FACT_COLUMNS = (*_LINE_KEYS, "auth_date", *_FACT_FEE_DETAILS, *_FACT_AUTH_DETAILS)


def rename_product_columns(tables: RawTables) -> DataFrame:
    """Return payment products with columns renamed to match the authorisation schema."""
    return broadcast_if_tiny(tables["payment_products"]).selectExpr(
        "product_id AS payment_product_id",
        "product_name AS payment_product_name",
        "channel AS payment_channel",
    )


def enrich_authorisations(
    attempts: DataFrame, tables: RawTables, skew_like: DataFrame | None = None
) -> DataFrame:
    """Add date, merchant and product columns, dropping rows with an unknown merchant or product."""
    with_merchant = lookup_join(
        attempts,
        tables["merchants"].select("merchant_id", *MERCHANT_ATTRIBUTES),
        "merchant_id",
        spread_by="auth_id",
        skew_like=skew_like,
    )
    return with_merchant.join(
        rename_product_columns(tables), "payment_product_id"
    ).select("*", auth_date())


def enrich_raw_authorisations(raw_auths: DataFrame, tables: RawTables) -> DataFrame:
    """Deduplicate and enrich raw authorisations to produce tier 1 rows."""
    # Duplicates match on every column, and distinct is much faster than dropDuplicates on wide rows.
    attempts = raw_auths.drop("posted_at").distinct()
    enriched = enrich_authorisations(attempts, tables, skew_like=raw_auths)
    return enriched.select(*ENRICHED_AUTHORISATION_COLUMNS)


def with_billed_merchant(fee_lines: DataFrame, tables: RawTables) -> DataFrame:
    """Add the billed merchant's attributes, dropping fee lines with no matching merchant."""
    merchants = tables["merchants"].select("merchant_id", *BILLED_MERCHANT_ATTRIBUTES)
    lines = fee_lines.drop("posted_at")
    return lookup_join(lines, merchants, "merchant_id", spread_by="fee_line_id")


def enrich_matches_with_billed_merchant(
    joined_lines: DataFrame, tables: RawTables, fee_lines: DataFrame
) -> DataFrame:
    """Like :func:`with_billed_merchant`, but keep lines whose authorisation has not arrived yet."""
    merchants = tables["merchants"].select("merchant_id", *BILLED_MERCHANT_ATTRIBUTES)
    return lookup_join(
        joined_lines,
        merchants.withColumn("has_merchant", lit(True)),
        "merchant_id",
        spread_by="fee_line_id",
        how="left",
        skew_like=fee_lines,
    ).filter("has_merchant OR has_parent IS NULL")


def card_details(attempts: DataFrame) -> DataFrame:
    """Select the date and card columns that fee lines inherit, as they have no business date."""
    return attempts.select("auth_id", auth_date(), *CARD_DETAILS)


def join_same_merchant_authorisation(
    fee_lines: DataFrame, authorisations: DataFrame
) -> DataFrame:
    """Left join fee lines to enriched authorisations, adding the columns tiers 1 and 2 need.

    ``has_parent`` is true when both sides have the same merchant. Those lines need no further join.
    """
    auth_columns = dict.fromkeys((*FACT_AUTH_COLUMNS, *CARD_DETAILS))
    parents = authorisations.select(
        *auth_columns, col("merchant_id").alias("seller_id")
    )
    return (
        lookup_join(
            fee_lines,
            parents,
            "auth_id",
            spread_by="fee_line_id",
            how="left",
            sized=True,
        )
        .withColumn("has_parent", col("merchant_id") == col("seller_id"))
        .drop("seller_id")
    )


def build_enriched_fee_lines(tables: RawTables) -> DataFrame:
    """Build tier 1 fee lines, keeping those with a matching authorisation and billed merchant."""
    fee_lines = tables["fee_lines"]
    return lookup_join(
        with_billed_merchant(fee_lines, tables),
        card_details(tables.attempts()),
        "auth_id",
        spread_by="fee_line_id",
        skew_like=fee_lines,
    ).select(*ENRICHED_FEE_COLUMNS)


def build_transaction_fact(
    fee_lines: DataFrame, authorisations: DataFrame, skew_like: DataFrame | None = None
) -> DataFrame:
    """Build the tier 2 fact at fee line grain. Never sum ``auth_amount``: it repeats per line."""
    return lookup_join(
        fee_lines.select(*FACT_LINE_COLUMNS),
        authorisations.select(*FACT_AUTH_COLUMNS),
        "auth_id",
        spread_by="fee_line_id",
        skew_like=skew_like,
    ).select(*FACT_COLUMNS)


def build_transaction_fact_from_raw(tables: RawTables) -> DataFrame:
    """Build the tier 2 fact from raw tables, with one ``auth_id`` join covering tiers 1 and 2."""
    fee_lines = tables["fee_lines"]
    authorisations = enrich_raw_authorisations(tables["authorisations"], tables)
    return build_transaction_fact(
        with_billed_merchant(fee_lines, tables), authorisations, fee_lines
    )


def count_fee_lines(tables: RawTables) -> DataFrame:
    """Count rows in :func:`build_enriched_fee_lines` and :func:`build_transaction_fact_from_raw`.

    Both counts share one join on ``auth_id``, and lines are aggregated before the merchant joins.
    """
    merchants = tables["merchants"].select("merchant_id")
    products = rename_product_columns(tables).withColumn("has_product", lit(True))
    sellers = (
        tables.attempts()
        .join(products, "payment_product_id", "left")
        .selectExpr("auth_id", "if(has_product, merchant_id, NULL) AS seller_id")
    )
    return (
        lookup_join(tables["fee_lines"], sellers, "auth_id", spread_by="fee_line_id")
        .groupBy("merchant_id", "seller_id")
        .agg(count("*").alias("lines"))
        .join(merchants, "merchant_id")
        .join(
            merchants.selectExpr("merchant_id AS seller_id", "1 AS known"),
            "seller_id",
            "left",
        )
        .selectExpr(
            "zeroifnull(sum(lines)) AS lines", "zeroifnull(sum(lines * known)) AS facts"
        )
        .toDF("enriched_fee_lines", "fact_transactions")
        .unpivot([], None, "table_name", "row_count")
    )


def daily_attempt_aggregates() -> list[Column]:
    """Return the additive authorisation aggregates for the daily metrics table."""
    return [
        *attempt_aggregates(),
        count_if(has_result(DECLINED)).alias("declined_count"),
        count_if(has_result(REFERRED)).alias("referred_count"),
    ]


def aggregate_daily_fees(enriched_fee_lines: DataFrame) -> DataFrame:
    """Sum fees per day, separately from authorisations to avoid join fan-out."""
    return enriched_fee_lines.groupBy("auth_date").agg(
        F.sum("fee_amount_eur").alias("total_fees_eur"),
        F.sum(booked_revenue()).alias("net_fee_revenue_eur"),
    )


def build_attempts_with_products(tables: RawTables) -> DataFrame:
    """Build the minimal tier 1 input for tier 3, which validates merchants after aggregating."""
    return with_products(tables.attempts(), tables)


def with_products(attempts: DataFrame, tables: RawTables) -> DataFrame:
    """Add date and product to deduplicated authorisations, dropping those with no product match."""
    return attempts.join(rename_product_columns(tables), "payment_product_id").select(
        "*", auth_date()
    )


def build_daily_metrics(
    attempts: DataFrame, fee_lines: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Build tier 3 daily metrics from all attempts and all enriched fee lines."""
    totals = _aggregate_with_active_merchants(
        attempts, merchants, ["auth_date"], daily_attempt_aggregates()
    )
    return derive_daily_metrics(
        totals.join(aggregate_daily_fees(fee_lines), "auth_date", "left")
    )


def build_product_metrics(attempts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build tier 3 product metrics from all attempts."""
    return product_metrics(
        _aggregate_with_active_merchants(
            attempts, merchants, PRODUCT_KEY, attempt_aggregates()
        )
    )


def derive_daily_metrics(totals: DataFrame) -> DataFrame:
    """Derive the daily metrics table from daily totals."""
    return totals.select(
        "auth_date",
        "auth_attempts",
        "approved_count",
        "declined_count",
        "referred_count",
        *_performance_columns(),
        "total_fees_eur",
        "net_fee_revenue_eur",
    )


def product_metrics(totals: DataFrame) -> DataFrame:
    """Derive the product metrics table from per-product totals."""
    return totals.select(
        *PRODUCT_KEY, "auth_attempts", "approved_count", *_performance_columns()
    )


def approval_columns() -> list[Column]:
    """Return approval rate, volume and average ticket columns.

    Approvals with a null amount still count in the average ticket's denominator.
    """
    return [
        rounded_percent("approved_count", "auth_attempts", 2).alias(
            "approval_rate_pct"
        ),
        col("processed_volume_eur"),
        rounded_ratio("processed_volume_eur", "approved_count", 2).alias(
            "average_ticket_eur"
        ),
    ]


def _performance_columns() -> list[Column]:
    return [
        *approval_columns(),
        col("chargeback_count"),
        rounded_percent("chargeback_count", "approved_count", 4).alias(
            "chargeback_rate_pct"
        ),
        col("active_merchants"),
    ]


def _aggregate_with_active_merchants(
    attempts: DataFrame, merchants: DataFrame, keys: Sequence[str], totals: list[Column]
) -> DataFrame:
    """Compute totals and an exact active merchant count per key.

    Pre-aggregating by merchant and key reduces skew from hot merchants before the join, and turns
    the distinct count into a plain count.
    """
    per_merchant = (
        attempts.groupBy("merchant_id", *keys)
        .agg(*totals, expr("1L AS active_merchants"))
        .join(merchants, "merchant_id", "left_semi")
    )
    return combine_partials(per_merchant.drop("merchant_id"), keys)
