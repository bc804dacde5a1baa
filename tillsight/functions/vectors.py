"""Validation of text embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, array_size, lit

from tillsight.functions import ColumnOrName

ENCODER_DIMENSIONS = 32


def is_valid_vector(
    vector: ColumnOrName, dimensions: int = ENCODER_DIMENSIONS
) -> Column:
    """Check that a vector is non-zero and has exactly ``dimensions`` finite, non-null elements."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # array_contains returns null instead of false when the array contains a null.
    has_no_nan_or_null = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        has_no_nan_or_null
        & (array_size(vector) == dimensions)
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value < 0) | (max_value > 0))
    )
