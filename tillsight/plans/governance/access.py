"""Row-level security and masking policies, with reports showing their effect on each role."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.payments import attempt_aggregates
from tillsight.operators.joins import union_all
from tillsight.sources.policies import MaskPolicy, PolicyRegistry, RowPolicy
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.warehouse import Warehouse

ADMINISTRATORS = ("ACCOUNTADMIN", "SYSADMIN")
ALL_ROLES = (*ADMINISTRATORS, "SOUTHERN_EUROPE_MANAGER", "ANALYST")

REGION_POLICY = RowPolicy(
    "own_region_only",
    "merchants",
    "acquiring_region",
    exempt_roles=ADMINISTRATORS,
    grants={"SOUTHERN_EUROPE_MANAGER": ("Southern Europe",)},
)
CONTACT_MASK = MaskPolicy(
    "hide_mailbox_name",
    "merchant_feedback",
    "contact_email",
    exempt_roles=ADMINISTRATORS,
    pattern="^[^@]+",
    replacement="****",
)


def standard_policies(warehouse: Warehouse) -> PolicyRegistry:
    """Attach the region policy and contact mask, and return the warehouse's policy registry."""
    warehouse.policies.attach(REGION_POLICY, CONTACT_MASK)
    return warehouse.policies


def region_report(tables: RawTables) -> DataFrame:
    """Aggregate merchants, attempts and volume by region. Access control is left to ``tables``."""
    activity = tables.attempts().groupBy("merchant_id").agg(*attempt_aggregates())
    return (
        tables["merchants"]
        .join(activity, "merchant_id", "left")
        .groupBy("acquiring_region")
        .agg(
            count("*").alias("merchant_count"),
            sum_or_zero("auth_attempts").alias("auth_attempts"),
            sum_or_zero("processed_volume_eur")
            .cast("decimal(28,2)")
            .alias("processed_volume_eur"),
        )
    )


def row_policy_by_role(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    roles: Sequence[str] = ALL_ROLES,
) -> DataFrame:
    """Run the region report as each role to show the effect of the row policy.

    Also stores the policies attached to each table and column in ``policy_references``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store("policy_references", standard_policies(warehouse).listing())
    return _run_as_each_role(
        spark, data_dir, warehouse.folder.path, roles, region_report
    )


def masked_feedback_contacts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    roles: Sequence[str] = ("ACCOUNTADMIN", "ANALYST"),
) -> DataFrame:
    """Read feedback as each role; only administrators see unmasked email addresses."""

    def select_contacts(tables: RawTables) -> DataFrame:
        return tables["merchant_feedback"].select(
            "feedback_id", "merchant_id", "rating", "feedback_theme", "contact_email"
        )

    return _run_as_each_role(spark, data_dir, warehouse_dir, roles, select_contacts)


def _run_as_each_role(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    roles: Sequence[str],
    report_fn,
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    policies = standard_policies(Warehouse(spark, warehouse_dir))
    return union_all(
        report_fn(policies.as_role(tables, role)).select(
            lit(role).alias("role_name"), "*"
        )
        for role in roles
    )
