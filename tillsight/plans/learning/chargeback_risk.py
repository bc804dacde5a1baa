"""Chargeback probability model for approved payments."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, isnull, lit, log1p

from tillsight.functions.dates import build_period_filters
from tillsight.functions.payments import is_approved
from tillsight.operators.joins import lookup_join
from tillsight.plans.learning import SCORING_START
from tillsight.plans.tiers.definitions import rename_product_columns
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.scratch import materialise

RISK_FACTORS = ["payment_channel", "risk_tier", "amount_level", "lacks_amount"]
_FEATURES = 2**10


def chargeback_risk_model(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train a chargeback model on channel, merchant risk tier and amount; score later approvals.

    Training rows are pre-aggregated into counts per feature combination. The logistic regression
    iterates over those few weighted rows, so authorisations are scanned only once for training.
    """
    tables = open_tables(spark, data_dir)
    training_filter, scoring_filter = build_period_filters(
        "auth_timestamp", scoring_start
    )
    risk_tiers = tables["merchants"].select("merchant_id", "risk_tier")
    auth_factors = [factor for factor in RISK_FACTORS if factor != "risk_tier"]
    training_df = materialise(
        _approval_features(tables, training_filter & col("chargeback_flag").isNotNull())
        .groupBy("merchant_id", *auth_factors, "chargeback_flag")
        .count()
        .join(risk_tiers, "merchant_id", "left")
        .groupBy(*RISK_FACTORS, col("chargeback_flag").cast("double").alias("label"))
        .agg(F.sum("count").alias("weight"))
    )
    scoring_df = lookup_join(
        _approval_features(tables, scoring_filter),
        risk_tiers,
        "merchant_id",
        spread_by="auth_id",
        how="left",
        skew_like=tables["authorisations"],
    )
    labels = [row.label for row in training_df.select("label").distinct().collect()]
    if len(labels) < 2:
        score = lit(labels[0] if labels else 0.0)
    else:
        hasher = FeatureHasher(
            inputCols=RISK_FACTORS, outputCol="features", numFeatures=_FEATURES
        )
        lr = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50)
        scoring_df = lr.fit(hasher.transform(training_df)).transform(
            hasher.transform(scoring_df)
        )
        score = vector_to_array(col("probability"))[1]
    return scoring_df.select("auth_id", "chargeback_flag", score.alias("risk_score"))


def _approval_features(tables: RawTables, condition: Column) -> DataFrame:
    """Return approvals with their channel and log amount, bucketed in steps of 0.25."""
    amount_bucket = floor(4 * log1p(greatest("auth_amount", lit(0)))) / 4
    return (
        tables.attempts(is_approved() & condition)
        .join(rename_product_columns(tables), "payment_product_id", "left")
        .withColumns(
            {"amount_level": amount_bucket, "lacks_amount": isnull("auth_amount")}
        )
    )
