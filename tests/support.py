"""Test helpers for writing small tables, comparing results and injecting mid-job failures."""

import math
import shutil
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from tempfile import mkdtemp
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tillsight.sources.journal import Journal
from tillsight.sources.schemas import SCHEMAS

_DUCKDB_TYPES = {
    "timestamp_ntz": "timestamp",
    "array<float>": "float[]",
    "array<string>": "string[]",
    "array< struct<": "struct(",
    "> >": ")[]",
    ":": "",
}


def write_tables(folder, **rows) -> str:
    """Write every raw table as Parquet. Rows are dicts; omitted columns default to null."""
    with duckdb.connect() as conn:
        for name, columns in SCHEMAS.items():
            columns = " ".join(columns.split())
            for spark_type, duckdb_type in _DUCKDB_TYPES.items():
                columns = columns.replace(spark_type, duckdb_type)
            conn.sql(f"CREATE TABLE {name} ({columns})")
            schema = pa.table(conn.table(name)).schema
            table = pa.Table.from_pylist(rows.pop(name, []), schema)
            pq.write_table(table, f"{folder}/{name}.parquet")
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def attempt(
    auth_id,
    merchant_id=1,
    day="2025-07-01",
    amount="10",
    result="Approved",
    **overrides,
):
    """Build an authorisation row for product 1; ``posted_at`` defaults to ``auth_timestamp``."""
    auth_timestamp = datetime.fromisoformat(day)
    return {
        "auth_id": auth_id,
        "merchant_id": merchant_id,
        "auth_timestamp": auth_timestamp,
        "auth_amount": amount and Decimal(amount),
        "auth_result": result,
        "payment_product_id": 1,
        "posted_at": auth_timestamp,
        **overrides,
    }


def make_fee_line(
    fee_line_id, auth_id, amount="1", category="Acquirer Revenue", **overrides
):
    """Build a fee line row billed to merchant 1."""
    return {
        "fee_line_id": fee_line_id,
        "auth_id": auth_id,
        "merchant_id": 1,
        "fee_amount_eur": amount and Decimal(amount),
        "fee_category": category,
        "posted_at": datetime(2025, 7, 1),
        **overrides,
    }


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def query_unit_vectors(data_dir: str, sql: str) -> dict:
    """Run a query for (key, vector) rows and return the valid vectors by key, L2-normalised."""
    _, rows = run_sql(data_dir, sql)
    vectors = {key: np.array(vector or [], dtype=float) for key, vector in rows}
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if len(vector) == 32 and np.isfinite(vector).all() and vector.any()
    }


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(rows, data_dir: str, sql: str) -> None:
    """Assert that collected rows match the query result on every column the query returns."""
    columns, expected = run_sql(data_dir, sql)
    assert_same_rows([[row[name] for name in columns] for row in rows], expected)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(observe):
    """Call ``observe`` with every DataFrame written as Parquet within the block."""
    original_write = DataFrameWriter.parquet

    def observe_and_write(writer, *args, **kwargs):
        observe(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", observe_and_write):
        yield


def append_table_files(data_dir: Path, **rows) -> str:
    """Append one Parquet file to each named table. Other tables are created empty if missing."""
    batch_dir = Path(write_tables(mkdtemp(dir=data_dir), **rows))
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in rows or not table_dir.exists():
            table_dir.mkdir(exist_ok=True)
            shutil.copy(
                batch_dir / table_dir.name, table_dir / f"{batch_dir.name}.parquet"
            )
    return str(data_dir)


@contextmanager
def stopping_before_commit_of(table: str):
    """Inject a failure between writing and committing a table, and assert that the block raises."""
    original_publish = Journal.publish

    def publish_or_fail(journal, version, entry):
        if f"/{table}/" in journal._folder.path:
            raise InterruptedError("the machine went down")
        original_publish(journal, version, entry)

    with mock.patch.object(Journal, "publish", publish_or_fail):
        with pytest.raises(Exception, match="the machine went down"):
            yield


def _values_match(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row):
    return [
        (
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value or 0,
            )
            if not isinstance(value, str)
            else (False, value)
        )
        for value in row
    ]
