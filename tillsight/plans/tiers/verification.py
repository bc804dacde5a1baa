"""A full rebuild of the tiers, used only for reconciliation against the stored tables.

Tables are compared by checksums (sums of hashes), so the rebuild hashes columns before joining.
Every row and column is still covered, but only keys and hashes are shuffled.

Merchant attributes are checksummed separately from the rest of the row. Both hashes include the
merchant ID, which determines the attributes, so the two checksums are equivalent to a full-row one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tillsight.functions.arithmetic import sum_as_decimal
from tillsight.operators.joins import lookup_join, union_all
from tillsight.operators.reconcile import digest
from tillsight.plans.tiers import definitions
from tillsight.plans.tiers.definitions import (
    BILLED_MERCHANT_ATTRIBUTES,
    MERCHANT_ATTRIBUTES,
)
from tillsight.sources.raw import RawTables
from tillsight.sources.scratch import materialise

ComparisonPair = tuple[DataFrame, DataFrame]


def build_comparison_pairs(
    tables: RawTables,
    attempts: DataFrame,
    fee_lines: DataFrame,
    fact: DataFrame,
    days: DataFrame,
    product_metrics: DataFrame,
) -> list[ComparisonPair]:
    """Return an (actual, expected) pair of DataFrames for each of the five stored tables."""
    merchants = tables["merchants"]
    return [
        _build_attempt_checksums(tables, attempts),
        *_build_fee_line_checksums(tables, attempts, fee_lines, fact),
        (days, definitions.build_daily_metrics(attempts, fee_lines, merchants)),
        (product_metrics, definitions.build_product_metrics(attempts, merchants)),
    ]


def _build_attempt_checksums(
    tables: RawTables, stored_attempts: DataFrame
) -> ComparisonPair:
    auth_hash = digest(
        *set(definitions.ENRICHED_AUTHORISATION_COLUMNS) - set(MERCHANT_ATTRIBUTES)
    )
    raw_auths = definitions.with_products(tables["authorisations"], tables)
    attempts = raw_auths.select("merchant_id", auth_hash.alias("own")).distinct()
    merchants = _merchants(tables, MERCHANT_ATTRIBUTES)
    expected = lookup_join(
        attempts, merchants, "merchant_id", spread_by="own", skew_like=raw_auths
    )
    actual = stored_attempts.select(
        auth_hash.alias("own"), _merchant_digest(MERCHANT_ATTRIBUTES)
    )
    return actual, expected.drop("merchant_id")


def _build_fee_line_checksums(
    tables: RawTables, attempts: DataFrame, fee_lines: DataFrame, fact: DataFrame
) -> tuple[ComparisonPair, ComparisonPair]:
    """Build checksum pairs for enriched fee lines and the fact table, joining raw lines once."""
    card_columns = "auth_date", *definitions.CARD_DETAILS
    hashed_columns = (
        *definitions.FACT_LINE_COLUMNS,
        *card_columns,
        *BILLED_MERCHANT_ATTRIBUTES,
    )
    remaining_columns = [
        name for name in definitions.ENRICHED_FEE_COLUMNS if name not in hashed_columns
    ]
    line_hash = digest(*definitions.FACT_LINE_COLUMNS).alias("line")
    card_hash = digest(*card_columns).alias("card")
    auth_hash = digest(*definitions.FACT_AUTH_COLUMNS).alias("sale")
    line_aggregates = count("*").alias("lines"), sum_as_decimal(
        digest("line", "card", *remaining_columns)
    ).alias("own")
    fact_hash = when(col("sale").isNotNull(), digest("line", "sale"))
    fact_aggregates = count("sale").alias("facts"), sum_as_decimal(fact_hash).alias(
        "fact"
    )

    card_hashes = definitions.card_details(tables["authorisations"]).select(
        "auth_id", card_hash
    )
    parent_hashes = (
        union_all([card_hashes, attempts.select("auth_id", auth_hash)])
        .groupBy("auth_id")
        .agg(F.max("card").alias("card"), F.max("sale").alias("sale"))
        .filter("card IS NOT NULL")
    )
    lines = tables["fee_lines"].select(
        "auth_id", "merchant_id", line_hash, *remaining_columns
    )
    per_merchant = (
        lookup_join(lines, parent_hashes, "auth_id", spread_by="line")
        .groupBy("merchant_id")
        .agg(*line_aggregates, *fact_aggregates)
        .join(_merchants(tables, BILLED_MERCHANT_ATTRIBUTES), "merchant_id")
        .withColumn("merchant", col("merchant").cast("decimal(20,0)") * col("lines"))
        .drop("merchant_id")
    )
    expected = materialise(
        per_merchant.agg(*[F.sum(x).alias(x) for x in per_merchant.columns])
    )

    stored_lines = fee_lines.select(
        line_hash,
        card_hash,
        *remaining_columns,
        _merchant_digest(BILLED_MERCHANT_ATTRIBUTES)
    )
    actual = (
        stored_lines.agg(
            *line_aggregates, sum_as_decimal("merchant").alias("merchant")
        ),
        fact.select(line_hash, auth_hash).agg(*fact_aggregates),
    )
    return tuple(
        (
            _cast_sums_to_string(sums),
            _cast_sums_to_string(expected.select(*sums.columns)),
        )
        for sums in actual
    )


def _merchant_digest(attributes: Sequence[str]) -> Column:
    return digest("merchant_id", *attributes).alias("merchant")


def _merchants(tables: RawTables, attributes: Sequence[str]) -> DataFrame:
    return tables["merchants"].select("merchant_id", _merchant_digest(attributes))


def _cast_sums_to_string(sums: DataFrame) -> DataFrame:
    return sums.select(
        *[zeroifnull(name).cast("string").alias(name) for name in sums.columns]
    )
