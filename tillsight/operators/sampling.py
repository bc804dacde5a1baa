"""Deterministic key-based sampling, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5


def deterministic_sample(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest MD5 key hashes, or all rows if there are fewer."""
    return df.orderBy(md5(col(key_col).cast("string")), key_col).limit(size)
