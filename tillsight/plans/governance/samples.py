"""Small, deterministic feedback samples for analyses too expensive to run on the full table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.ranking import top_n_per_group
from tillsight.operators.sampling import deterministic_sample
from tillsight.plans.governance.access import CONTACT_MASK
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse


def governed_feedback_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    size: int = 300,
) -> DataFrame:
    """Write a reproducible random sample of exactly ``size`` comments.

    The contact mask is attached to the sample table before any rows are written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.policies.attach(replace(CONTACT_MASK, table="feedback_sample"))
    feedback = open_tables(spark, data_dir)["merchant_feedback"].drop("text_vector")
    return warehouse.store(
        "feedback_sample", deterministic_sample(feedback, "feedback_id", size)
    )


def feedback_stratified_sample(
    spark: SparkSession, data_dir: str, per_theme: int = 6
) -> DataFrame:
    """Take each theme's first comments by ID, so that even a small sample covers every theme."""
    feedback = open_tables(spark, data_dir)["merchant_feedback"]
    return top_n_per_group(
        feedback, ["feedback_theme"], ["feedback_id"], per_theme
    ).select("feedback_id", "feedback_theme", "position", "rating", "feedback_text")
