"""Calendar arithmetic on DATE and TIMESTAMP_NTZ columns."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, month, trunc, year

from tillsight.functions import ColumnOrName, as_column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal that is unaffected by the host or session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(time_col: ColumnOrName) -> Column:
    """Truncate a timestamp to its calendar date."""
    return as_column(time_col).cast("date")


def truncate_to_week(time_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(truncate_to_day(time_col), "week")


def truncate_to_month(time_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(time_col), "month")


def calendar_month_diff(start: ColumnOrName, end: date) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return (end.year - year(start)) * 12 + end.month - month(start)


def in_period(time_col: ColumnOrName, start: date | None, end: date | None) -> Column:
    """Check ``start <= time_col < end``; ``None`` means unbounded. Supports Parquet pushdown."""
    predicate = lit(True)
    if start is not None:
        predicate &= as_column(time_col) >= timestamp_ntz_literal(start)
    if end is not None:
        predicate &= as_column(time_col) < timestamp_ntz_literal(end)
    return predicate


def in_dates(time_sql: str, days: Sequence[str]) -> Column:
    """Check whether a timestamp falls on one of ``days``, given as yyyy-MM-dd strings."""
    date_literals = ", ".join(f"date'{day}'" for day in days)
    return expr(f"date({time_sql}) IN ({date_literals})" if days else "false")


def build_period_filters(time_col: ColumnOrName, *cutoffs: date) -> list[Column]:
    """Build one filter per period split at ascending ``cutoffs``, including both open ends."""
    return [
        in_period(time_col, *bounds)
        for bounds in zip((None, *cutoffs), (*cutoffs, None))
    ]
