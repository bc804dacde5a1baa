"""Checksum-based reconciliation of two computations of the same table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillsight.functions.arithmetic import sum_as_decimal
from tillsight.session import run_concurrently


class ReconciliationError(RuntimeError):
    """Raised when stored rows do not match their source data."""


def digest(*columns: str) -> Column:
    """Return a 64-bit hash of the columns, including null flags because xxhash64 skips nulls."""
    hash_args = ", ".join(
        f"`{column}`, isnull(`{column}`)" for column in sorted(columns)
    )
    return expr(f"xxhash64({hash_args})")


def fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and order-independent sum of row hashes, without shuffling rows."""
    return tuple(rows.agg(F.count("*"), sum_as_decimal(digest(*rows.columns))).first())


def fingerprint_of_all(tables: Sequence[DataFrame]) -> str:
    """Combine the tables' fingerprints into one string for change detection."""
    fingerprints = run_concurrently(
        tables[0].sparkSession, *[partial(fingerprint, df) for df in tables]
    )
    return " ".join(f"{count}:{checksum}" for count, checksum in fingerprints)


def find_mismatched_tables(
    pairs: Mapping[str, tuple[DataFrame, DataFrame]],
) -> list[str]:
    """Return the names of the pairs whose rows differ, including in duplicate counts."""
    dfs = [df for pair in pairs.values() for df in pair]
    fingerprints = run_concurrently(
        dfs[0].sparkSession, *[partial(fingerprint, df) for df in dfs]
    )
    return sorted(
        name
        for name, left, right in zip(pairs, fingerprints[::2], fingerprints[1::2])
        if left != right
    )


def require_equal(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> None:
    """Raise :class:`ReconciliationError` unless both sides of every pair contain the same rows."""
    mismatched = find_mismatched_tables(pairs)
    if mismatched:
        raise ReconciliationError(f"does not reconcile: {', '.join(mismatched)}")
