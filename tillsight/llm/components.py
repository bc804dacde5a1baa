"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tillsight.sources.scratch import materialise


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its smallest reachable id, ``component_id``.

    Self-loops are ignored. The number of iterations is polylogarithmic in the component size, and
    each is materialised to the shared checkpoint directory. Neighbours are only aggregated or
    joined between materialised tables, so AQE can split partitions skewed by high-degree nodes.
    """
    edges = materialise(_canonicalise_edges(raw_edges, *raw_edges.columns))
    for step in cycle((_large_star, _small_star)):
        nodes = materialise(_aggregate_neighbours(edges))
        if nodes.filter((col("lowest") < col("id")) & (col("degree") > 1)).isEmpty():
            return nodes.select("id", col("lowest").alias("component_id"))
        edges = materialise(step(edges, nodes))


def _canonicalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among the node and its neighbours."""
    return (
        edges.select(explode(array("high", "low")).alias("id"), "low")
        .groupBy("id")
        .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    return _canonicalise_edges(
        edges.join(nodes, col("low") == col("id")), "high", "lowest"
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id in its neighbourhood."""
    joined = edges.join(nodes, col("high") == col("id"))
    return _canonicalise_edges(
        joined.withColumn("end", explode(array("high", "low"))), "end", "lowest"
    )
