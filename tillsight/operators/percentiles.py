"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, when

from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import running_totals

# The two middle ranks of a group, which are equal when the group size is odd.
MEDIAN_RANKS = {
    "lower_middle": lambda size: shiftright(size + 1, 1),
    "upper_middle": lambda size: shiftright(size + 2, 1),
}


def median() -> Column:
    """Return the mean of the values at ``MEDIAN_RANKS``."""
    return col("lower_middle") / 2 + col("upper_middle") / 2


def values_at_ranks(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    frequency_col: str,
    ranks: dict[str, Callable[[Column], Column]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's values at the given 1-based ranks in ascending order.

    ``histogram`` has one row per group and distinct value. Each entry of ``ranks`` maps the group
    size to a target rank. This avoids Spark's exact ``percentile``, which holds all distinct
    values of a group in one task's memory. ``extra_aggs`` are computed in the same aggregation.
    """
    histogram = histogram.withColumn("_group", struct(*group_cols))
    group_sizes = histogram.groupBy("_group").agg(F.sum(frequency_col).alias("_size"))
    cumulative_df = running_totals(
        histogram, group_cols, [value_col], {"_reached": col(frequency_col)}
    )
    rank_aggs = [
        F.min(when(col("_reached") >= rank_fn(col("_size")), col(value_col))).alias(
            name
        )
        for name, rank_fn in ranks.items()
    ]
    joined_df = lookup_join(
        cumulative_df, group_sizes, "_group", spread_by=value_col, skew_like=histogram
    )
    return joined_df.groupBy(*group_cols).agg(*rank_aggs, *extra_aggs)


def medians(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    frequency_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's size (as ``frequency_col``), exact ``median`` and ``extra_aggs``."""
    group_size = F.sum(frequency_col).alias("_size")
    stats_df = values_at_ranks(
        histogram,
        group_cols,
        value_col,
        frequency_col,
        MEDIAN_RANKS,
        [group_size, *extra_aggs],
    )
    extra_cols = stats_df.drop(*group_cols, *MEDIAN_RANKS, "_size").columns
    return stats_df.select(
        *group_cols,
        col("_size").alias(frequency_col),
        median().alias("median"),
        *extra_cols
    )
