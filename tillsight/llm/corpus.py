"""Read corpus tables and join results back to them, avoiding text shuffles where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json

from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import input_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise_and_release(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and have Spark clean up its shuffle files immediately.

    Otherwise they remain until the next garbage collection, and shuffle files from
    several large steps can accumulate on the executors' disks.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialise(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialised lookup table with one row per key.

    The lookup table is broadcast if its row count and file size are within the broadcast limits.
    Otherwise both sides are shuffled, and hot keys are salted by ``spread_by`` if it is given.
    """
    if input_bytes(lookup) <= BROADCAST_BYTES and lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    if spread_by is None:
        return rows.join(lookup, key, how)
    return lookup_join(rows, lookup, key, spread_by=spread_by, how=how)


def split_hot_keys(counts: DataFrame, count_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into the most frequent keys, up to the broadcast row limit, and the rest.

    Ties are never split. Only distinct count values are collected to the driver, and there are
    fewer than ``sqrt(2 * sum(counts))`` of them.
    """
    histogram = counts.groupBy(count_col).agg(F.count("*")).collect()
    row_budget = BROADCAST_ROWS
    for count, num_keys in sorted(histogram, reverse=True):
        if (row_budget := row_budget - num_keys) < 0:
            return counts.filter(col(count_col) > count), counts.filter(
                col(count_col) <= count
            )
    return counts, counts.limit(0)


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and deduplicate the rest, keeping the greatest row per key.

    The key column is checked for duplicates first, so full rows are not shuffled if it is unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if (
        rows.groupBy(key)
        .agg((F.count("*") > 1).alias("repeated"))
        .filter("repeated")
        .isEmpty()
    ):
        return rows
    row_struct = struct("*")
    # Maps and variants are not orderable, so rows that contain them are compared as JSON.
    is_orderable = not any(
        "map<" in dtype or "variant" in dtype for _, dtype in rows.dtypes
    )
    max_row = max_by(row_struct, row_struct if is_orderable else to_json(row_struct))
    return rows.groupBy(key).agg(max_row.alias("greatest")).select("greatest.*")
