"""Tests for access control, auditing and lookups in a provisioned warehouse."""

import shutil

import pytest

from tests.support import collect_sorted_rows
from tillsight.cli import main
from tillsight.operators.monitors import Monitor, MonitorRegistry
from tillsight.plans.governance.access import REGION_POLICY
from tillsight.plans.metrics.requests import create_verified_views
from tillsight.plans.provisioning.inventory import audit_product, list_product
from tillsight.plans.provisioning.product import provision_data_product
from tillsight.plans.search.indexes import ATTRIBUTES, StoredIndex, UnknownAttribute
from tillsight.plans.search.saved_searches import feedback_keyword_search
from tillsight.plans.serving.lookups import (
    batch_point_lookup,
    lookup_layout_comparison,
    write_unclustered_copy,
)
from tillsight.plans.tiers.rebuild import payment_product_performance
from tillsight.sources.corpora import CASES
from tillsight.sources.warehouse import ROLE_SETTING, Warehouse

MANAGER = "SOUTHERN_EUROPE_MANAGER"
OWN_REGION = {"Southern Europe"}


@pytest.fixture(scope="module")
def product_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("product"))
    provision_data_product(spark, small_dir, output_dir)
    write_unclustered_copy(Warehouse(spark, output_dir))
    return output_dir


def collect_regions(df) -> set:
    return {region for (region,) in df.select("acquiring_region").distinct().collect()}


def test_stored_tables_are_filtered_to_role_region(spark, product_dir):
    manager, no_role, admin = (
        Warehouse(spark, product_dir, x) for x in (MANAGER, None, "SYSADMIN")
    )
    for name in ("merchants", "fact_transactions", "auth_lookup", "case_documents"):
        assert (
            collect_regions(manager.read(name))
            == OWN_REGION
            < collect_regions(admin.read(name))
        )
        assert no_role.read(name).isEmpty()


def test_views_and_searches_respect_session_role(spark, small_dir, product_dir):
    session = spark.newSession()
    session.conf.set(ROLE_SETTING, MANAGER)
    warehouse = Warehouse(session, product_dir)
    create_verified_views(warehouse)
    assert (
        collect_regions(session.sql("SELECT * FROM verified_volume_by_region"))
        == OWN_REGION
    )
    hits_df = feedback_keyword_search(session, small_dir, product_dir)
    documents_df = warehouse.table("feedback_documents").read()
    assert (
        collect_regions(
            documents_df.join(hits_df, documents_df.doc_id == hits_df.feedback_id)
        )
        == OWN_REGION
    )


def test_cli_respects_role(spark, small_dir, product_dir, capsys):
    data_args = ["--data", small_dir]
    warehouse_args = ["--warehouse", product_dir]
    metrics_command = ["metrics", "TPV", "--by", "region", *data_args]
    for command in (["show", "merchants"], ["search", "cases", "the"], metrics_command):
        assert main([*command, *warehouse_args, "--role", MANAGER]) == 0
        stdout = capsys.readouterr().out
        assert "Southern Europe" in stdout and "DACH" not in stdout
    assert (
        main([*metrics_command, *warehouse_args]) == 0
        and "Europe" not in capsys.readouterr().out
    )
    run_command = ["run", "metric_volume_by_region", *data_args, *warehouse_args]
    role_options = [], ["--role", MANAGER], ["--role", "SYSADMIN"]
    assert [main(run_command + role_args) for role_args in role_options] == [1, 1, 0]


def test_search_filters_on_declared_attributes_before_top_k(spark, product_dir):
    index = StoredIndex(Warehouse(spark, product_dir, "SYSADMIN"), CASES)
    top_k_ids = [row.case_id for row in index.search("the").collect()]
    cases_df = index.documents.read().withColumnRenamed("doc_id", "case_id")
    lower_ranked_df = cases_df.filter(
        cases_df.text.contains(" the ") & ~cases_df.case_id.isin(top_k_ids)
    )
    target = lower_ranked_df.select(*ATTRIBUTES[CASES]).dropna().first()
    assert collect_sorted_rows(index.search("the", target.asDict()), "case_id") == [
        (target.case_id,)
    ]
    with pytest.raises(UnknownAttribute, match="no rating"):
        index.search("the", {"rating": 1})


def test_audit_and_catalogue_detect_missing_or_changed_objects(
    spark, small_dir, product_dir, warehouse, warehouse_dir
):
    def get_failed_checks():
        checks = audit_product(warehouse).orderBy("position").collect()
        return [check.check_name for check in checks if check.status == "FAIL"]

    assert len(get_failed_checks()) == 7 and list_product(warehouse).isEmpty()
    shutil.copytree(product_dir, warehouse_dir)
    assert get_failed_checks() == []
    warehouse.table("fact_transactions").drop()
    warehouse.policies.detach(REGION_POLICY)
    MonitorRegistry(warehouse).attach(Monitor("merchants", "mcc", "unique_count"))
    payment_product_performance(spark, small_dir, warehouse_dir)
    assert get_failed_checks() == [
        "fact_transactions_rows",
        "maintained_tables",
        "merchant_row_policies",
    ]
    inventory = {row.table_name: row for row in list_product(warehouse).collect()}
    assert (
        "fact_transactions" not in inventory
        and inventory["merchants"].object_kind == "unique_monitor"
    )
    assert (
        inventory["payment_product_performance"].refresh_mode_reason == "written whole"
    )


def test_layout_comparison_covers_all_logged_lookups(spark, small_dir, warehouse_dir):
    lookup_rows = batch_point_lookup(spark, small_dir).collect()
    total_count = sum(row.lookup_count for row in lookup_rows)
    hit_count = sum(row.lookup_count for row in lookup_rows if row.found)
    comparison_df = lookup_layout_comparison(spark, small_dir, warehouse_dir, lookups=1)
    clustered, unclustered = sorted(comparison_df.collect())
    assert (
        clustered.logged_lookups
        == unclustered.logged_lookups
        == total_count
        > len(lookup_rows)
    )
    assert hit_count <= clustered.logged_files_touched <= total_count
    assert 4 * hit_count < unclustered.logged_files_touched <= 8 * total_count
    assert 0 < 4 * clustered.logged_bytes_touched < unclustered.logged_bytes_touched


def test_clustered_lookup_reads_fewer_bytes(
    spark, sample_dir, warehouse, warehouse_dir
):
    comparison_df = lookup_layout_comparison(
        spark, sample_dir, warehouse_dir, lookups=4
    )
    clustered, unclustered = sorted(comparison_df.collect())
    assert [row[1:4] for row in (clustered, unclustered)] == [(4, 4, 4), (4, 4, 32)]
    table_bytes = (warehouse.folder / "tables/auth_lookup/data").size_bytes()
    assert (
        table_bytes / 16
        < clustered.bytes_read / 4
        < table_bytes / 4
        < unclustered.bytes_read / 4
    )
