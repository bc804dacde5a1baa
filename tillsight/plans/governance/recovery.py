"""A data recovery drill that deletes rows and restores them from a clone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.operators.changes import delete_where
from tillsight.operators.joins import union_all
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse


def table_delete_and_restore(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    region: str = "DACH",
) -> DataFrame:
    """Delete a region from a merchants copy, restore it from a clone and summarise each state."""
    in_region = col("acquiring_region") == region
    table = Warehouse(spark, warehouse_dir).table("rehearsal_merchants")
    pre_delete_version = table.replace(
        open_tables(spark, data_dir)["merchants"]
    ).version
    clone = table.clone("rehearsal_merchants_clone")
    post_delete_version = delete_where(table, in_region).version
    table.append(clone.read().filter(in_region))

    snapshots = {
        "clone": clone.read(),
        "before_delete": table.read(pre_delete_version),
        "after_delete": table.read(post_delete_version),
        "restored": table.read(),
    }
    return (
        union_all(df.withColumn("version", lit(name)) for name, df in snapshots.items())
        .groupBy("version", "acquiring_region")
        .agg(
            count("*").alias("row_count"),
            F.sum("terminal_count").alias("terminal_total"),
        )
    )
