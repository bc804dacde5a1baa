"""Staging views that apply shared business rules to the raw tables without filtering rows."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillsight.functions.dates import calendar_month_diff
from tillsight.functions.payments import (
    DECLINED,
    approved_amount,
    auth_date,
    auth_month,
    has_result,
    is_approved,
    retained_fee,
)
from tillsight.sources.raw import RawTables
from tillsight.sources.schemas import LEDGER_TABLES

AS_OF = date(2025, 10, 1)


class StagingViews(RawTables):
    """The raw tables, each with the derived columns that the marts build on."""

    def __init__(self, raw: RawTables, as_of: date = AS_OF):
        super().__init__(raw.spark, cache(lambda name: _stage(name, raw[name], as_of)))

    def create_views(self) -> None:
        """Register the four ledger tables as temporary views named ``stg_<table>``."""
        for name in LEDGER_TABLES:
            self[name].createOrReplaceTempView(f"stg_{name}")


def _stage(name: str, df: DataFrame, as_of: date) -> DataFrame:
    if name == "authorisations":
        # Precompute additive measures per row so the marts only need to sum them.
        return df.withColumns(
            {
                "auth_date": auth_date(),
                "auth_month": auth_month(),
                "auth_attempts": lit(1),
                "approved_count": is_approved().cast("int"),
                "declined_count": has_result(DECLINED).cast("int"),
                "chargeback_count": col("chargeback_flag").eqNullSafe(True).cast("int"),
                "processed_volume_eur": approved_amount().otherwise(0),
            }
        )
    if name == "fee_lines":
        return df.withColumn("retained_eur", retained_fee().otherwise(0))
    if name == "merchants":
        renamed = df.withColumnRenamed("dba_name", "merchant_name")
        return renamed.withColumn(
            "tenure_months", calendar_month_diff("onboarded_date", as_of)
        )
    return df
