"""Lossless CSV: every string is quoted, inner quotes are doubled, and null is an empty field."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.types import StringType, StructType


def csv_record(schema: StructType) -> Column:
    """Serialise a row as a CSV record. Spark's CSV writer cannot quote only string columns."""

    def format_field(name: str) -> Column:
        if isinstance(schema[name].dataType, StringType):
            quote = lit('"')
            return concat(quote, replace(name, quote, lit('""')), quote)
        return col(name).cast("string")

    return concat_ws(
        ",", *[coalesce(format_field(name), lit("")) for name in schema.names]
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read lossless CSV files. An invalid header, field count, number or date fails the job."""
    return (
        spark.read.schema(schema)
        .options(
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            multiLine=True,
            escape='"',
            # Defaults to the NUL character, which the parser would then drop from values.
            charToEscapeQuoteEscaping='"',
            # Without an explicit separator, the parser normalises line breaks in quoted fields.
            lineSep="\n",
            dateFormat="yyyy-MM-dd",
            enableDateTimeParsingFallback=False,
            unescapedQuoteHandling="RAISE_ERROR",
            # Quoted empty strings are read as null by default; a unique sentinel prevents this.
            nullValue=uuid4().hex,
        )
        .csv(list(paths))
    )
