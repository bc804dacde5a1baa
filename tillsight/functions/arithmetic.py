"""Arithmetic helpers that handle division by zero and avoid double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_mod, when

from tillsight.functions import ColumnOrName, as_column


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Return ``scale * numerator / denominator`` as a double, or null for a zero divisor."""
    return try_divide(
        as_column(numerator).cast("double") * scale,
        as_column(denominator).cast("double"),
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(part, total, 100)


def divide_or_zero(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Divide like :func:`safe_divide`, but return 0 for a zero divisor. Nulls still propagate."""
    is_division_by_zero = as_column(numerator).isNotNull() & (
        as_column(denominator) == 0
    )
    return when(is_division_by_zero, 0.0).otherwise(
        safe_divide(numerator, denominator, scale)
    )


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int,
    scale: int = 1,
    precision: int = 18,
) -> Column:
    """Divide two integers or decimals, rounding half away from zero to ``places``.

    Decimal division rounds its own result, which can push a value just below the midpoint onto
    it. To avoid double rounding, truncate exactly to ``places + 1`` digits and then round once.
    """
    divisor = as_column(denominator)
    scaled = as_column(numerator) * lit(Decimal(scale * 10 ** (places + 1)))
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    quotient = truncated * lit(Decimal(1).scaleb(-places - 1))
    return F.round(quotient, places).cast(f"decimal({precision},{places})")


def rounded_percent(part: ColumnOrName, total: ColumnOrName, places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero to ``places``."""
    return rounded_ratio(part, total, places, scale=100)


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(col), lit(0))


def sum_as_decimal(col: ColumnOrName) -> Column:
    """Sum an integer column as a decimal to avoid overflow on extreme values."""
    return F.sum(as_column(col).cast("decimal(20,0)"))
