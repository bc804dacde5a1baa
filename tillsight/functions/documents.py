"""Extract typed values from VARIANT documents by JSON path.

A missing key, JSON null or type mismatch returns null instead of raising an error.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    try_variant_get,
    when,
)

from tillsight.functions import ColumnOrName

_DIGITS = r"\A[0-9]+\z"
_DECIMAL_NUMBER = r"-?(?:0|[1-9][0-9]*)\.[0-9]+"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quote_json_decimals(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Quote the decimal values of ``keys`` in JSON text so that 2.10 is not parsed as 2.1."""
    key_pattern = "|".join(keys)
    return regexp_replace(
        text, rf'("(?:{key_pattern})"\s*:\s*)({_DECIMAL_NUMBER})(?=\s*[,}}])', '$1"$2"'
    )


def get_json_string(document: ColumnOrName, path: str) -> Column:
    """Extract a string as is, or any other value as compact JSON text."""
    return try_variant_get(document, path, "string")


def get_json_integer(document: ColumnOrName, path: str = "$") -> Column:
    """Extract a JSON integer or digit string. A plain cast would also accept 1.5, true and ' 7'."""
    value_type = schema_of_variant(try_variant_get(document, path, "variant"))
    digits = regexp_extract(get_json_string(document, path), _DIGITS, 0)
    return when(value_type == "BIGINT", try_variant_get(document, path, "bigint")).when(
        value_type == "STRING", digits.try_cast("bigint")
    )


def get_json_date(document: ColumnOrName, path: str = "$") -> Column:
    """Extract a valid date in strict yyyy-MM-dd format."""
    return regexp_extract(get_json_string(document, path), _ISO_DATE, 0).try_cast(
        "date"
    )


def get_json_array(document: ColumnOrName, path: str) -> Column:
    """Extract an array of VARIANT elements."""
    return try_variant_get(document, path, "array<variant>")
