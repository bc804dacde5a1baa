"""Unsupervised topic clustering, used to cross-check manually assigned themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.functions.vectors import is_valid_vector
from tillsight.operators.clustering import fit_centres, refine_clusters
from tillsight.sources.raw import open_tables


def feedback_topic_clusters(
    spark: SparkSession, data_dir: str, topics: int = 7
) -> DataFrame:
    """Cluster text vectors with k-means and return each comment's cluster and recorded theme."""
    comments = (
        open_tables(spark, data_dir)["merchant_feedback"]
        .filter(is_valid_vector("text_vector"))
        .selectExpr(
            "feedback_id", "feedback_theme AS recorded_theme", "text_vector AS vector"
        )
    )
    if comments.isEmpty():
        return comments.drop("vector").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )
    clustering = refine_clusters(comments, fit_centres(comments, topics), topics)
    return clustering.assign(comments).drop("vector")
