"""Ranks, row numbers and running totals that never sort a large group in one task."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillsight.functions import ColumnOrName
from tillsight.operators.joins import null_safe_join
from tillsight.sources.sizing import estimate_file_count, get_shuffle_partitions

MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on data already aggregated by label or period."""
    return Window.partitionBy()


def global_row_number(*order_cols: ColumnOrName) -> Column:
    """Return the 1-based row number across all rows of an already aggregated DataFrame."""
    return F.row_number().over(global_window().orderBy(*order_cols))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[ColumnOrName],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in every input partition before the shuffle, so a skewed group sends
    only a few rows per partition to the task that ranks it.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, sorted ascending by ``order_cols``."""
    return running_totals(df, group_cols, order_cols, {name: lit(1)})


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amounts: dict[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum column for each entry in ``amounts``.

    Rows are range-partitioned into slices at sampled keys. Each slice computes a local running
    sum and adds the total of the group's preceding slices. Slice assignment is deterministic, so
    retried tasks produce the same results. ``order_cols`` must be unique within a group. ``df``
    is scanned several times, mostly for its keys only; materialise it first if it is expensive.
    """
    sliced_df = df.withColumn("_slice", _slice_number(df, [*group_cols, *order_cols]))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in amounts}
    # Only a slice's first group can span earlier slices, so at most MAX_SLICES rows remain.
    offsets_df = (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *group_cols,
            "_slice",
            count("*").over(preceding_window).alias("_earlier"),
            *[
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in amounts
            ],
        )
        .filter(col("_earlier") > 0)
        .drop("_earlier")
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: zeroifnull(F.sum(amount).over(running_window))
        + zeroifnull(offset_cols[name])
        for name, amount in amounts.items()
    }
    return (
        null_safe_join(
            sliced_df, broadcast(offsets_df), [*group_cols, "_slice"], "left"
        )
        .withColumns(totals)
        .drop("_slice", *offset_cols.values())
    )


def _slice_number(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the sampled range boundaries at or below each row's key, using binary search."""
    key = struct(*columns)
    keys_df = df.select(key.alias("key"))
    num_slices = min(
        estimate_file_count(df, 4 * get_shuffle_partitions(df.sparkSession)), MAX_SLICES
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(keys_df.count(), 1))
    sorted_keys_json = to_json(sort_array(collect_list("key")))
    sampled_keys = json.loads(
        keys_df.sample(fraction, seed=0).agg(sorted_keys_json).first()[0]
    )
    boundary_keys = sampled_keys[:: math.ceil(len(sampled_keys) / num_slices) or 1][1:]
    key_type = keys_df.schema["key"].dataType
    boundaries = sort_array(
        from_json(lit(json.dumps(boundary_keys)), ArrayType(key_type))
    )
    strides = [
        2**power for power in reversed(range(len(boundary_keys).bit_length() or 1))
    ]

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(boundaries, offset + stride - 1) <= key, offset + stride
        ).otherwise(offset)

    return aggregate(lit(strides), lit(0), advance)
