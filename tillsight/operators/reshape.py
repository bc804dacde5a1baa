"""Operators that explode one row into multiple rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    crc32,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tillsight.functions.documents import quote_json_decimals
from tillsight.sources.sizing import repartition_for_parallelism

_ROWS_PER_BLOCK = 10_000


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Yield one output row per record in a single pass. Values are columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def repeat_rows(df: DataFrame, repeat_count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``repeat_count`` times, with a 1-based index in ``index_col``.

    Repeats are first split into blocks and repartitioned across tasks, so a very large count
    creates neither a huge array nor a straggler task.
    """
    counted_df = df.withColumn("_times", repeat_count.cast("long")).filter(
        col("_times") > 0
    )
    block_starts = sequence(lit(1).cast("long"), col("_times"), lit(_ROWS_PER_BLOCK))
    blocks_df = counted_df.withColumn("_start", explode(block_starts))
    block_end = least(col("_start") + (_ROWS_PER_BLOCK - 1), col("_times"))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks_df.repartition(num_partitions, *blocks_df.columns)
        .withColumn(index_col, explode(sequence("_start", block_end)))
        .drop("_times", "_start")
    )


def parse_json_documents(
    df: DataFrame,
    json_col: str,
    schema: str = "variant",
    keep_rejected: bool = False,
    label_keys: Sequence[str] = (),
) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column where it contains exactly one JSON object.

    ``schema`` is the output type: a full VARIANT, or a cheaper struct of selected keys in which
    missing or incompatible values are null. Invalid rows are dropped, or get a null document
    with ``keep_rejected``. Duplicate keys resolve to the last value; Spark supports this only
    through a session config, which this function enables. Decimal numbers under ``label_keys``
    are preserved as their original text.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text
    # in an array followed by its checksum, then verify that the checksum is the second element.
    checksum = crc32(col(json_col).cast("binary"))
    payload = quote_json_decimals(json_col, label_keys) if label_keys else col(json_col)
    pair = try_parse_json(
        concat(lit("["), payload, lit(","), checksum.cast("string"), lit("]"))
    )
    is_object = col(json_col).rlike(r"\A\s*\{") & (
        try_variant_get("_pair", "$[1]", "long") == checksum
    )
    # A filter would be pushed below the projection and parse every string a second time.
    explode_fn = explode_outer if keep_rejected else explode
    document = explode_fn(
        when(is_object, array(try_variant_get("_pair", "$[0]", schema)))
    )
    parsed_df = repartition_for_parallelism(df).withColumn("_pair", pair)
    return parsed_df.withColumn("document", document).drop("_pair")
