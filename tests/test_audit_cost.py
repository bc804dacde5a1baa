"""Test that the product audit and writing the unclustered copy it expects shuffle no wide rows."""

from tests.support import (
    attempt,
    get_physical_plan,
    collect_sorted_rows,
    watching_writes,
)
from tillsight.plans.provisioning.inventory import audit_product
from tillsight.plans.provisioning.product import load_raw_tables
from tillsight.plans.serving.lookups import write_unclustered_copy
from tillsight.sources.layouts import cluster_by_key
from tillsight.sources.raw import open_tables
from tillsight.sources.warehouse import Warehouse


def test_audit_counts_authorisations_using_only_key_columns(
    spark, warehouse, tables_of
):
    load_raw_tables(
        open_tables(spark, tables_of(authorisations=[attempt("a")])), warehouse
    )
    assert "card_bin" not in get_physical_plan(audit_product(warehouse))


def test_large_unclustered_copy_avoids_shuffle(spark, warehouse_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 8)
    warehouse = Warehouse(session, warehouse_dir)
    plans = []
    df = session.range(100_000).selectExpr(
        "md5(string(id)) AS auth_id", "id AS auth_timestamp"
    )
    warehouse.store("auth_lookup", df, cluster_by_key("auth_id", df))
    with watching_writes(
        lambda written_df: plans.append(get_physical_plan(written_df))
    ):
        copy_df = write_unclustered_copy(warehouse).read()
    assert "Exchange" not in plans[0] and copy_df.count() == 100_000
    prefixes_df = copy_df.selectExpr(
        "_metadata.file_path", "left(auth_id, 1)"
    ).distinct()
    assert (
        collect_sorted_rows(prefixes_df.groupBy("file_path").count(), "count")
        == [(16,)] * 8
    )
