"""Data quality tests that count failures and expose the failing rows without modifying data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from tillsight.operators.joins import detect_hot_keys, union_all
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.sizing import estimate_task_count


@dataclass(frozen=True)
class Assertion:
    """A data test. ``findings`` has a ``failures`` column to sum; both fields are empty on a pass."""

    offending_rows: DataFrame
    findings: DataFrame


def expect_no_rows(offending_rows: DataFrame) -> Assertion:
    """Report one failure for each of the given rows."""
    return Assertion(offending_rows, _one_failure_per_row(offending_rows))


def not_null(df: DataFrame, column: str) -> Assertion:
    """Report one failure for each row where ``column`` is null."""
    return expect_no_rows(df.filter(col(column).isNull()))


def unique(df: DataFrame, column: str) -> Assertion:
    """Report one failure for each value that appears in more than one row."""
    duplicates_df = _key_counts(df, column).filter(col("rows") > 1)
    return Assertion(
        df.join(duplicates_df, column, "left_semi"), _one_failure_per_row(duplicates_df)
    )


def accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> Assertion:
    """Report one failure for each distinct value not in ``accepted``. Nulls are ignored."""
    invalid_df = df.filter(~col(column).isin(list(accepted)))
    return Assertion(
        invalid_df, _one_failure_per_row(invalid_df.select(column).distinct())
    )


def expect_relationship(
    df: DataFrame, column: str, parent_df: DataFrame, key: str
) -> Assertion:
    """Report one failure for each row with no matching parent. Null foreign keys are ignored."""
    orphan_keys_df = find_orphan_keys(df, column, parent_df, key)
    findings = orphan_keys_df.select(col("rows").alias("failures"))
    return Assertion(df.join(orphan_keys_df, column, "left_semi"), findings)


def find_orphan_keys(
    df: DataFrame, column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the values of ``column`` missing from ``parent_df``, with their counts in ``rows``.

    Both sides are reduced to one row per value first, so hot keys cannot skew the join.
    """
    parent_keys_df = parent_df.select(col(key).alias(column)).distinct()
    return _value_counts(df, column).join(parent_keys_df, column, "left_anti")


def verdict(condition: Column) -> Column:
    """Return ``PASS`` where the condition is true, otherwise ``FAIL``."""
    return when(condition, "PASS").otherwise("FAIL")


def run_assertions(
    tests: Mapping[tuple[str, ...], Assertion], key_columns: Sequence[str]
) -> DataFrame:
    """Run all tests in one job. The parts of each test's key populate ``key_columns``."""
    spark = next(iter(tests.values())).findings.sparkSession
    schema = ", ".join(f"{name} string" for name in key_columns) + ", failures bigint"
    zero_counts_df = create_local_dataframe(spark, [(*key, 0) for key in tests], schema)
    findings = [
        test.findings.withColumns(dict(zip(key_columns, map(lit, key))))
        for key, test in tests.items()
    ]
    return (
        union_all([zero_counts_df, *findings])
        .groupBy(*key_columns)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", verdict(col("failures") == 0))
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("rows"))
    )


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    """Compute ``_value_counts`` for a mostly unique column, using tasks of bounded size.

    Map-side aggregation of such values would hold a whole split in memory without reducing the
    shuffle. Only hot keys are pre-aggregated, so that no single task receives all their rows.
    """
    num_tasks = estimate_task_count(df)
    if num_tasks == 1:
        return _value_counts(df, column)
    values_df = df.select(column).filter(col(column).isNotNull())
    is_hot = xxhash64(column).isin(detect_hot_keys(values_df, column))
    subsets = values_df.filter(~is_hot).repartition(
        num_tasks, column
    ), values_df.filter(is_hot)
    return union_all(_value_counts(subset_df, column) for subset_df in subsets)


def _one_failure_per_row(df: DataFrame) -> DataFrame:
    return df.selectExpr("1L AS failures")
