"""Terminal reports as JSON line files: into the warehouse, out of it, and listed in a stage."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    coalesce,
    col,
    count,
    desc,
    get_json_object,
    json_array_length,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from tillsight.functions.arithmetic import sum_or_zero
from tillsight.functions.dates import truncate_to_day
from tillsight.functions.documents import (
    get_json_date,
    get_json_array,
    get_json_integer,
    get_json_string,
)
from tillsight.operators.ranking import global_row_number
from tillsight.operators.reconcile import ReconciliationError
from tillsight.plans.telemetry.events import EVENTS_SCHEMA, parse_reports
from tillsight.session import run_concurrently
from tillsight.sources.folders import Folder
from tillsight.sources.layouts import Layout
from tillsight.sources.raw import open_tables
from tillsight.sources.sizing import estimate_file_count
from tillsight.sources.stage import list_files, read_lines, write_lines
from tillsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STANDARD_REPORT_SCHEMA = f"""struct<
    terminal_id: string, merchant_id: variant, reported_at: string,
    device: struct<
        model: string, firmware_version: string, connectivity: string, battery_percent: variant
    >,
    events: {EVENTS_SCHEMA}
>"""


class DocumentTable:
    """A table of schemaless JSON documents, with malformed lines quarantined."""

    _LAYOUT = Layout("if(document IS NULL, 'rejected', 'loaded')")

    def __init__(self, warehouse: Warehouse, name: str):
        self._table = warehouse.table(name)

    def load(self, stage: Folder) -> int:
        """Overwrite the table from staged files and return the number of documents loaded."""
        lines = read_lines(stage)
        rejected_line = when(col("document").isNull(), col("line"))
        parsed = parse_reports(lines.toDF("payload"), keep_rejected=True).toDF(
            "line", "document"
        )
        self._table.replace(parsed.withColumn("line", rejected_line), self._LAYOUT)
        input_count, loaded_count, rejected_count = run_concurrently(
            stage.spark,
            lines.count,
            self.documents().count,
            self.rejected_lines().count,
        )
        if loaded_count + rejected_count != input_count:
            raise ReconciliationError(
                f"{input_count} lines, {loaded_count} loaded, {rejected_count} rejected"
            )
        log.info(
            "%s: %d documents loaded, %d lines rejected",
            self._table.name,
            loaded_count,
            rejected_count,
        )
        return loaded_count

    def documents(self) -> DataFrame:
        return self._table.read(labels=["loaded"]).select("document")

    def rejected_lines(self) -> DataFrame:
        return self._table.read(labels=["rejected"]).select("line")


def extract_report_fields(documents: DataFrame) -> DataFrame:
    """Extract typed terminal report fields from documents by JSON path."""
    return documents.select(
        get_json_string("document", "$.terminal_id").alias("terminal_id"),
        get_json_integer("document", "$.merchant_id").alias("merchant_id"),
        get_json_date("document", "$.reported_at").alias("reported_at"),
        get_json_string("document", "$.device.model").alias("device_model"),
        get_json_string("document", "$.device.firmware_version").alias(
            "firmware_version"
        ),
        get_json_string("document", "$.device.connectivity").alias("connectivity"),
        get_json_integer("document", "$.device.battery_percent").alias(
            "battery_percent"
        ),
        array_size(get_json_array("document", "$.events")).alias("event_count"),
    )


def normalise_reports(reports: DataFrame) -> DataFrame:
    """Serialise valid reports as compact standard-schema JSON, omitting unknown and null fields."""

    def normalise_event(event: Column) -> Column:
        return struct(
            event.type.alias("type"),
            event.severity.alias("severity"),
            get_json_integer(event.latency_ms).alias("latency_ms"),
        )

    device = struct(
        "document.device.model",
        "document.device.firmware_version",
        "document.device.connectivity",
        get_json_integer("document.device.battery_percent").alias("battery_percent"),
    )
    report = struct(
        "report_id",
        "document.terminal_id",
        get_json_integer("document.merchant_id").alias("merchant_id"),
        "document.reported_at",
        device.alias("device"),
        coalesce(transform("document.events", normalise_event), array()).alias(
            "events"
        ),
    )
    report_json = to_json(report, {"ignoreNullFields": "true"})
    return parse_reports(reports, _STANDARD_REPORT_SCHEMA).select(
        report_json.alias("document")
    )


def telemetry_json_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage terminal payloads as JSON Lines, load them as documents and extract their fields."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _read_payloads(spark, data_dir).select(
        regexp_replace("payload", r"[\r\n]", " ")
    )
    stage = warehouse.files("telemetry_lines").replace(partial(write_lines, lines))
    table = DocumentTable(warehouse, "terminal_documents")
    table.load(stage)
    return extract_report_fields(table.documents())


def telemetry_json_unload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unload valid reports as normalised JSON Lines and return the written records."""
    lines = normalise_reports(_read_payloads(spark, data_dir))
    unload_files = Warehouse(spark, warehouse_dir).files("telemetry_unload")
    stage = unload_files.replace(partial(write_lines, lines))
    written = read_lines(stage)
    event_count = json_array_length(get_json_object("line", "$.events"))
    totals = written.agg(count("*"), sum_or_zero(event_count)).first()
    log.info(
        "unloaded %d documents with %d events to %d files",
        *totals,
        len(stage.entries()),
    )
    return written.select(
        regexp_extract("line", r'\A\{"report_id":(-?[0-9]+)', 1)
        .cast("long")
        .alias("report_id"),
        col("line").alias("document"),
    )


def get_largest_subfolders(stage: Folder, pattern: str, limit: int) -> DataFrame:
    """Return a stage's largest subfolders by total size of files whose path matches ``pattern``."""
    sort_order = [desc("size_bytes"), asc("folder")]
    return (
        list_files(stage, pattern)
        .groupBy(substring_index("path", "/", 1).alias("folder"))
        .agg(F.sum("size_bytes").alias("size_bytes"), count("*").alias("file_count"))
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("position", global_row_number(*sort_order))
    )


def stage_file_listing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pattern: str = "day=2025-0[789]-.*",
    limit: int = 10,
) -> DataFrame:
    """Stage payloads partitioned by day and find the largest partitions from file metadata alone."""
    payloads = _read_payloads(spark, data_dir).withColumn(
        "day", truncate_to_day("received_at")
    )
    # Range partitioning keeps each day in few files but splits a very large day across tasks.
    num_partitions = estimate_file_count(
        payloads, spark.sparkContext.defaultParallelism
    )
    lines = payloads.repartitionByRange(num_partitions, "day", "report_id").select(
        "day", "payload"
    )
    landing_files = Warehouse(spark, warehouse_dir).files("telemetry_drops")
    stage = landing_files.replace(partial(write_lines, lines, subfolders=["day"]))
    return get_largest_subfolders(stage, pattern, limit)


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["terminal_telemetry"].filter(
        col("payload").isNotNull()
    )
