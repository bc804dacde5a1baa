"""Apply Python functions to whole texts inside Spark tasks, in batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillsight.sources.sizing import repartition_for_parallelism

SLICE_BYTES = 2**18


class BroadcastModel:
    """A model broadcast with cloudpickle, which unlike a plain broadcast ships its class code."""

    def __init__(self, spark: SparkSession, model):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
        self._model = None

    @property
    def value(self):
        """The model, deserialised once per task."""
        if self._model is None:
            self._model = pickle.loads(self._broadcast.value)
        return self._model


def sanitise_utf8(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield row slices of about ``slice_bytes`` bytes with their texts. Texts are never split."""
    lengths = np.asarray(pc.binary_length(texts), np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()


def with_text_columns(
    df: DataFrame,
    column: str,
    schema: str,
    analyse: Callable[[list[str]], Iterable[tuple]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``analyse``, which returns one tuple per text.

    Only the text column is sent to Python workers, with nulls as empty strings. Every row is kept,
    and existing output columns are overwritten.
    """
    output_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def analyse_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            list(analyse(batch)) for _, batch in iter_text_slices(texts, slice_bytes)
        )
        return pa.chunked_array(
            [pa.array(x, row_type) for x in chunks], row_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser won't rerun it for each filter on its result.
    result = analyse_udf.asNondeterministic()(sanitise_utf8(column))
    result_col = f"result_{uuid4().hex}"
    return (
        repartition_for_parallelism(df)
        .withColumn(result_col, result)
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )
