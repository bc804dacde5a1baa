"""Join utilities that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.sizing import (
    fits_broadcast,
    input_bytes,
    get_shuffle_partitions,
    estimate_task_count,
)

# Key-only DataFrames are broadcast if within both limits; larger ones use a shuffle join.
BROADCAST_KEYS = 2_000_000
BROADCAST_KEY_BYTES = 32 * 2**20

_SAMPLE_BYTES_PER_PARTITION = 2**19
_MIN_SAMPLE_OCCURRENCES = 16
_FACT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return ``row_count`` per ``table_name`` in a single query. None counts as an empty table."""
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, df in tables.items()
        if df is not None
    ]
    zeros_df = create_local_dataframe(
        spark, [(name, 0) for name in tables], "table_name string, rows int"
    )
    return (
        union_all([zeros_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def detect_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return hashes of keys estimated, by sampling, to fill at least half a shuffle partition each.

    There are at most two such keys per partition, and the sample scales with the partition count.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(input_bytes(df), 1)
    )
    sample_df = df.select(xxhash64(key).alias("key_hash")).sample(fraction, seed=0)
    top_counts = (
        sample_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key_hash"))
        .take(2 * num_partitions + 1)
    )
    if not top_counts:
        return []
    total_row, *key_rows = top_counts
    threshold = max(_MIN_SAMPLE_OCCURRENCES, total_row["count"] / (2 * num_partitions))
    return [row["key_hash"] for row in key_rows if row["count"] >= threshold]


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    skew_like: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension with one row per key, salting hot keys if needed.

    If either side fits the session's broadcast threshold, this is a plain join. Otherwise hot keys
    are salted across all shuffle partitions using a hash of ``spread_by``, and only their
    dimension rows are replicated. Adaptive query execution cannot handle this skew when a side
    comes directly from an aggregate, as deduplicated tables do. The salt is deterministic per row,
    so task retries reproduce it, and the result never depends on which hot keys were detected.

    ``skew_like`` is a cheaper DataFrame with the same key distribution, sampled instead of
    ``fact_df``. With ``sized``, two stored inputs are repartitioned according to their size, so
    wide rows are neither sorted nor spilled.
    """
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(
            f"a lookup join is one of {_FACT_PRESERVING_JOINS}, not {how!r}"
        )
    sample_source_df = fact_df if skew_like is None else skew_like
    if fits_broadcast(dimension_df) or fits_broadcast(sample_source_df):
        return fact_df.join(dimension_df, key, how)

    join_keys = [key]
    if hot_key_hashes := detect_hot_keys(sample_source_df, key):
        num_salts = 4 * get_shuffle_partitions(fact_df.sparkSession)
        is_hot = xxhash64(key).isin(hot_key_hashes)
        fact_salt = when(is_hot, pmod(xxhash64(spread_by), lit(num_salts))).otherwise(0)
        dimension_salt = explode(
            sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
        )
        fact_df = fact_df.withColumn("_salt", fact_salt.cast("int"))
        dimension_df = dimension_df.withColumn("_salt", dimension_salt)
        join_keys.append("_salt")
    if sized and (num_tasks := estimate_task_count(fact_df, dimension_df)) > 1:
        fact_df = fact_df.repartition(num_tasks, *join_keys)
        dimension_df = dimension_df.repartition(num_tasks, *join_keys).hint(
            "shuffle_hash"
        )
    return fact_df.join(dimension_df, join_keys, how).drop(*join_keys[1:])


def filter_by_keys(
    df: DataFrame, keys: DataFrame, spread_by: str, how: str
) -> DataFrame:
    """Semi- or anti-join on the single-column ``keys``, broadcasting them if small enough."""
    (key,) = keys.columns
    if not fits_broadcast(keys):
        bytes_expr = zeroifnull(F.sum(octet_length(col(key).cast("string"))))
        key_count, key_bytes = keys.agg(count("*"), bytes_expr).first()
        if key_count <= BROADCAST_KEYS and key_bytes <= BROADCAST_KEY_BYTES:
            return df.join(broadcast(keys), key, how)
    return lookup_join(df, keys, key, spread_by=spread_by, how=how)


def prefilter_by_key_hashes(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop nearly all rows with no match in the single-column ``keys``, without shuffling ``df``.

    Only hashes are broadcast, so keys may be long or duplicated. ``keys`` is read twice. If there
    are too many keys, ``df`` is returned unchanged.
    """
    key_hash = xxhash64(*keys.columns)
    hashes_df = keys.select(key_hash.alias("_key_hash"))
    if not fits_broadcast(keys):
        if (
            hashes_df.agg(approx_count_distinct("_key_hash")).first()[0]
            > BROADCAST_KEYS
        ):
            return df
        hashes_df = hashes_df.distinct()
    return df.join(broadcast(hashes_df), key_hash == col("_key_hash"), "left_semi")


def prefilter_by_broadcast_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys`` ahead of a later join, if ``keys`` can be broadcast.

    This keeps those rows out of intermediate shuffles. Otherwise ``df`` is returned unchanged.
    """
    return df.join(keys, keys.columns, "left_semi") if fits_broadcast(keys) else df


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality. Key columns come from ``left_df``."""
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(
            f"a null-safe join is one of {_FACT_PRESERVING_JOINS}, not {how!r}"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    void_cols = {name for name, dtype in left_df.dtypes if dtype == "void"}
    # Spark's hash and sort-merge joins never match on a NullType (void) key.
    conditions = [
        (col(key).cast("string") if key in void_cols else col(key)).eqNullSafe(
            col(right_key)
        )
        for key, right_key in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
