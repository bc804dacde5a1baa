"""Deduplication for wide DataFrames with few duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tillsight.operators.joins import BROADCAST_KEYS
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import TINY_BYTES, input_bytes


def deduplicate_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct rows, shuffling only hashes of ``keys`` and rows with a duplicate hash.

    Falls back to a full shuffle if the input is small, has only key columns or has too many
    duplicate keys to broadcast.
    """
    if input_bytes(df) <= TINY_BYTES or set(df.columns) == set(keys):
        return df.distinct()
    key_hash = xxhash64(*keys)
    hash_counts_df = df.groupBy(key_hash.alias("_key_hash")).count()
    duplicate_hashes_df = materialise(
        hash_counts_df.filter("count > 1").select("_key_hash")
    )
    if duplicate_hashes_df.count() > BROADCAST_KEYS:
        return df.distinct()
    unique_df, candidates_df = (
        df.join(broadcast(duplicate_hashes_df), key_hash == col("_key_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(candidates_df.distinct())
