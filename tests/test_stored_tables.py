"""Tests for stored tables: atomic commits, version history and partial rewrites."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.support import collect_sorted_rows, stopping_before_commit_of
from tillsight.operators.changes import delete_where, point_lookup, upsert
from tillsight.operators.reconcile import find_mismatched_tables
from tillsight.sources.journal import Journal
from tillsight.sources.layouts import cluster_by_key
from tillsight.sources.literals import create_local_dataframe
from tillsight.sources.scratch import materialise, get_checkpoint_dir
from tillsight.sources.stored import Load


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "id")]


def create_clustered_table(warehouse, df):
    return warehouse.table("items").replace(df, cluster_by_key("id", df))


def test_versions_and_clones_are_isolated_from_later_writes(spark, warehouse):
    table = warehouse.table("items").replace(spark.range(3))
    clone = table.clone("twin")
    table.replace(table.read().filter("id > 0")).append(spark.range(7, 8))
    clone.append(spark.range(9, 10))
    assert [ids(table.read(version)) for version in (1, 2, 3)] == [
        [0, 1, 2],
        [1, 2],
        [1, 2, 7],
    ]
    assert ids(warehouse.table("twin").read()) == [0, 1, 2, 9]
    with pytest.raises(LookupError, match="has no version 4"):
        table.read(4)
    with pytest.raises(LookupError, match="does not exist"):
        warehouse.table("absent").read()


def test_only_unreferenced_folders_expire(spark, warehouse):
    table = create_clustered_table(warehouse, spark.range(3))
    table.clone("twin")
    table.replace(spark.range(5, 6)).replace(spark.range(6, 7))
    assert warehouse.expired_folders(keep_versions=2) == []
    (expired,) = warehouse.expired_folders(keep_versions=1)
    assert ids(spark.read.parquet(expired)) == [5]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("items").replace(spark.range(2))
    with stopping_before_commit_of("items"):
        table.replace(spark.range(100))
    with pytest.raises(Exception, match="bad row"):
        table.append(
            spark.range(100).selectExpr("if(id = 99, raise_error('bad row'), id) AS id")
        )
    assert (table.version, ids(warehouse.table("items").read())) == (1, [0, 1])


def test_journal_rejects_conflicting_commit(warehouse):
    first = Journal(warehouse.folder / "journal")
    second = Journal(warehouse.folder / "journal")
    for version in range(1, 12):
        first.publish(version, {"writer": 1})
        assert len(Journal(warehouse.folder / "journal")) == len(second) == version
    with pytest.raises(FileExistsError):
        second.publish(11, {"writer": 2})
    assert second.read(11) == {"writer": 1}


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("items").replace(spark.range(2))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(2).selectExpr("string(id) AS id"))


def test_incremental_load_is_rejected_after_replace(spark, warehouse):
    table = warehouse.table("items").replace(spark.range(2))
    with pytest.raises(ValueError, match="only a full load"):
        table.append(spark.range(2), Load(1))
    assert ids(
        table.append(spark.range(1), Load(1, full_reason="start again")).read()
    ) == [0]


def test_compaction_preserves_rows_labels_and_load_progress(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillsight.sources.stored.COMPACT_EVERY", 4)
    table = warehouse.table("items")
    for i in range(4):
        table.append(spark.range(i, i + 1).coalesce(1), Load(i), [str(i // 3)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert ids(table.read(labels=["0"])) == [0, 1, 2]
    assert (table.last_load, ids(table.read_load(Load(1)))) == (3, [1])
    assert ids(table.read_appended(2, table.version)) == [2, 3]


def test_clustered_point_lookup_reads_one_sorted_file(spark, warehouse):
    table = create_clustered_table(warehouse, spark.range(1000).orderBy(xxhash64("id")))
    assert len(table.read().inputFiles()) == 8
    result_df = point_lookup(table, "id", [123])
    (file,) = result_df.inputFiles()
    stored_ids = pq.ParquetFile(unquote(urlparse(file).path)).read()["id"].to_pylist()
    assert stored_ids == sorted(stored_ids) and ids(result_df) == [123]
    assert ids(point_lookup(table, "id", [1, 2, 5000])) == [1, 2]


def test_delete_keeps_rows_whose_condition_is_null(spark, warehouse):
    table = create_clustered_table(warehouse, spark.range(100))
    files_before = set(table.read().inputFiles())
    delete_where(table, when(col("id") < 50, col("id") == 3))
    assert ids(table.read()) == [i for i in range(100) if i != 3]
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_upsert_is_idempotent_and_rewrites_only_affected_buckets(spark, warehouse):
    initial_df = spark.range(100).selectExpr("id", "'old' AS value", "'kept' AS action")
    table = create_clustered_table(warehouse, initial_df)
    files_before = set(table.read().inputFiles())
    changes = create_local_dataframe(
        spark, [(1, None), (2, "old"), (100, "new")], "id long, value string"
    )
    with stopping_before_commit_of("items"):
        upsert(table, changes, ["id"], "action")
    assert set(table.read().inputFiles()) == files_before
    for _ in range(2):
        merged = upsert(table, changes, ["id"], "action").read()
        expected = [(1, None, "updated"), (100, "new", "inserted")]
        assert (
            merged.count(),
            collect_sorted_rows(merged.filter("action <> 'kept'")),
        ) == (101, expected)
    assert len(files_before - set(merged.inputFiles())) <= 3


def test_reconciliation_detects_duplicates_and_swapped_nulls(spark):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, "a long, b long")

    pairs = {
        "reordered": (make_df((1, 2), (3, None)), make_df((3, None), (1, 2))),
        "repeated": (make_df((1, 2), (1, 2), (3, 4)), make_df((1, 2), (3, 4), (3, 4))),
        "moved": (make_df((1, None)), make_df((None, 1))),
        "emptied": (make_df((1, 2)), make_df()),
    }
    assert find_mismatched_tables(pairs) == ["emptied", "moved", "repeated"]


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialise(spark.range(3).coalesce(1)).inputFiles()
    assert urlparse(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
