"""Export and load feedback and support cases. Email addresses and vectors are never exported."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillsight.operators.csv_export import export_csv
from tillsight.operators.joins import union_all
from tillsight.operators.reconcile import ReconciliationError
from tillsight.session import run_concurrently
from tillsight.sources.corpora import CORPORA, Corpus
from tillsight.sources.csv_files import read_csv
from tillsight.sources.raw import RawTables, open_tables
from tillsight.sources.schemas import SCHEMAS
from tillsight.sources.stage import copy_files, list_files
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import FileSet, Warehouse

log = logging.getLogger(__name__)

EXCLUDED_COLUMNS = ("contact_email", "text_vector")


def exchange_schema(corpus: Corpus) -> StructType:
    """Return the CSV schema of a corpus: its table schema without ``EXCLUDED_COLUMNS``."""
    table_schema = StructType.fromDDL(SCHEMAS[corpus.table])
    return StructType(
        [field for field in table_schema if field.name not in EXCLUDED_COLUMNS]
    )


def exported_files(warehouse: Warehouse, corpus: Corpus) -> FileSet:
    """Return the file set that holds the export of a corpus."""
    return warehouse.files(f"{corpus.table}_export")


def export_corpus(tables: RawTables, warehouse: Warehouse, corpus: Corpus) -> DataFrame:
    """Overwrite the export of a corpus, store its file manifest, and return its records."""
    df = tables[corpus.table].select(*exchange_schema(corpus).names)
    file_set = exported_files(warehouse, corpus)
    records = export_csv(df, corpus.id, file_set)
    warehouse.store(f"{corpus.table}_export_files", list_files(file_set.current()))
    return records.select(
        lit(corpus.name).alias("corpus"),
        col(corpus.id).alias("record_id"),
        "position",
        "csv_record",
    )


def text_csv_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export both corpora as sorted, quoted CSV that round-trips losslessly."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    exports = [partial(export_corpus, tables, warehouse, corpus) for corpus in CORPORA]
    return union_all(run_concurrently(spark, *exports))


def load_corpora(
    warehouse: Warehouse,
    files: Mapping[Corpus, Sequence[str]],
    expected_rows: Mapping[Corpus, int] | None = None,
) -> None:
    """Overwrite the ``loaded_<corpus table>`` tables from CSV files, all or nothing.

    The files are copied to a landing folder and loaded into staging tables. The target tables
    change only after every record of every corpus parses and the row counts are as expected.
    """

    def stage_corpus(corpus: Corpus) -> StoredTable:
        copy_to = partial(copy_files, files[corpus])
        landing = warehouse.files(f"{corpus.table}_landing").replace(copy_to)
        df = read_csv(warehouse.spark, [landing.path], exchange_schema(corpus))
        staging_table = warehouse.table(f"trial_{corpus.table}").replace(df)
        row_count = staging_table.read().count()
        if row_count != (expected := (expected_rows or {}).get(corpus, row_count)):
            raise ReconciliationError(
                f"{corpus.table}: {row_count} rows, but {expected} expected"
            )
        log.info("%s: %d rows read", corpus.table, row_count)
        return staging_table

    staged = run_concurrently(
        warehouse.spark, *[partial(stage_corpus, corpus) for corpus in files]
    )
    for corpus, staging_table in zip(files, staged):
        staging_table.clone(f"loaded_{corpus.table}")


def loaded_records(warehouse: Warehouse) -> DataFrame:
    """Union both loaded tables under a common schema."""

    def read_corpus(corpus: Corpus) -> DataFrame:
        column_mapping = {
            corpus.id: "record_id",
            corpus.date: "record_date",
            corpus.theme: "theme",
            corpus.text: "body",
        }
        df = warehouse.table(f"loaded_{corpus.table}").read()
        return df.withColumnsRenamed(column_mapping).withColumn(
            "corpus", lit(corpus.name)
        )

    return union_all(map(read_corpus, CORPORA)).select(
        "corpus",
        "record_id",
        "merchant_id",
        "record_date",
        "rating",
        "case_category",
        "priority",
        "theme",
        "body",
    )
