"""Queries against the payments metric model, including verified queries for standard questions."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, row_number

from tillsight.operators.ranking import global_row_number
from tillsight.plans.metrics.model import PAYMENTS
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.warehouse import Warehouse

MODEL_REGISTRY = "metric_model"
_VERIFIED_QUERY_PREFIX = "verified query "


@dataclass(frozen=True)
class VerifiedQuery:
    """A metric query validated by the business. Filters out nulls in ``required`` dimensions."""

    metrics: tuple[str, ...]
    dimensions: tuple[str, ...]
    required: tuple[str, ...] = ()

    def run(self, tables: RawTables) -> DataFrame:
        filters = {name: lambda column: column.isNotNull() for name in self.required}
        return PAYMENTS.query(tables, self.metrics, self.dimensions, filters)


VERIFIED_QUERIES = {
    "net_revenue_by_month": VerifiedQuery(("net_fee_revenue",), ("auth_month",)),
    "approval_rate_by_month": VerifiedQuery(
        ("approval_rate", "auth_attempt_count"), ("auth_month",)
    ),
    "volume_by_region": VerifiedQuery(("processed_volume",), ("acquiring_region",)),
    "decline_reasons_by_month": VerifiedQuery(
        ("auth_attempt_count",),
        ("auth_month", "decline_reason"),
        required=("decline_reason",),
    ),
    "volume_by_segment": VerifiedQuery(
        ("processed_volume", "average_ticket"), ("merchant_segment",)
    ),
}

HEADLINE_METRICS = (
    "merchant_count",
    "auth_attempt_count",
    "transaction_count",
    "chargeback_count",
    "processed_volume",
    "approval_rate",
    "average_ticket",
    "chargeback_rate",
    "total_fees",
    "net_fee_revenue",
)

DEFAULT_REQUESTS = (
    ("TPV", "channel"),
    ("our revenue", "scheme"),
    ("dispute rate", "risk"),
    ("gross fees", "charge type"),
    ("volume", "fee type"),
    ("number of merchants", "network"),
    ("profit", "region"),
)


def register_metric_model(warehouse: Warehouse) -> None:
    """Write the model's metrics, dimensions and verified queries to the warehouse registry."""
    definitions = {
        **{f"metric {metric.name}": metric for metric in PAYMENTS.metrics},
        **{
            f"dimension {dimension.name}": dimension
            for dimension in PAYMENTS.dimensions
        },
        **{
            _VERIFIED_QUERY_PREFIX + name: query
            for name, query in VERIFIED_QUERIES.items()
        },
    }
    warehouse.registry(MODEL_REGISTRY).set_all(
        {name: asdict(definition) for name, definition in definitions.items()}
    )


def registered_queries(warehouse: Warehouse) -> dict[str, VerifiedQuery]:
    """Return the verified queries registered in the warehouse."""
    entries = warehouse.registry(MODEL_REGISTRY).entries()
    return {
        name.removeprefix(_VERIFIED_QUERY_PREFIX): VerifiedQuery(**entry)
        for name, entry in entries.items()
        if name.startswith(_VERIFIED_QUERY_PREFIX)
    }


def create_verified_views(warehouse: Warehouse) -> None:
    """Create a ``verified_<name>`` temp view per query, applying the caller's access policies."""
    tables = warehouse.visible()
    for name, query in registered_queries(warehouse).items():
        query.run(tables).createOrReplaceTempView(f"verified_{name}")


def metric_net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquirer's net fee revenue by authorisation month."""
    return VERIFIED_QUERIES["net_revenue_by_month"].run(open_tables(spark, data_dir))


def metric_approval_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval rate and authorisation attempts by month."""
    return VERIFIED_QUERIES["approval_rate_by_month"].run(open_tables(spark, data_dir))


def metric_volume_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed volume by acquiring region, ranked in descending order."""
    regions = VERIFIED_QUERIES["volume_by_region"].run(open_tables(spark, data_dir))
    return _rank_by_volume(regions, "acquiring_region")


def metric_volume_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed volume and average ticket by merchant segment, ranked by volume."""
    segments = VERIFIED_QUERIES["volume_by_segment"].run(open_tables(spark, data_dir))
    return _rank_by_volume(segments, "merchant_segment")


def metric_decline_reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by decline reason, ranked by descending frequency within each month."""
    reasons = VERIFIED_QUERIES["decline_reasons_by_month"].run(
        open_tables(spark, data_dir)
    )
    sort_order = [desc("auth_attempt_count"), "decline_reason"]
    month_window = Window.partitionBy("auth_month").orderBy(*sort_order)
    return reasons.withColumn("position", row_number().over(month_window))


def metric_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merchant, auth and fee metrics by region and segment, each from its own grain."""
    dimensions = ["acquiring_region", "merchant_segment"]
    return PAYMENTS.query(open_tables(spark, data_dir), HEADLINE_METRICS, dimensions)


def metric_requests_by_synonym(
    spark: SparkSession,
    data_dir: str,
    requests: tuple[tuple[str, str], ...] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Resolve synonyms and run the requests, rejecting any that fan out or use unknown terms."""
    return PAYMENTS.answer(open_tables(spark, data_dir), requests)


def metric_dashboard_month_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly attempts, volume and approval rate per region, flagging its lowest rate."""
    monthly_metrics = PAYMENTS.query(
        open_tables(spark, data_dir),
        ["auth_attempt_count", "processed_volume", "approval_rate"],
        ["auth_month", "acquiring_region"],
    )
    region_window = Window.partitionBy("acquiring_region").orderBy(
        "approval_rate", "auth_month"
    )
    return monthly_metrics.withColumn(
        "is_lowest", row_number().over(region_window) == 1
    )


def _rank_by_volume(df: DataFrame, tiebreak_col: str) -> DataFrame:
    rank = global_row_number(
        desc_nulls_last("processed_volume"), asc_nulls_last(tiebreak_col)
    )
    return df.withColumn("position", rank)
