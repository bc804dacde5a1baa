"""Export a table in parallel as sorted CSV files of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, octet_length, regexp_extract

from tillsight.operators.ranking import running_totals
from tillsight.sources.csv_files import csv_record
from tillsight.sources.folders import Folder
from tillsight.sources.scratch import materialise
from tillsight.sources.stage import rename_files, write_lines
from tillsight.sources.warehouse import FileSet

MAX_FILE_BYTES = 100 * 2**20


def export_csv(
    df: DataFrame, key: str, target: FileSet, file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Overwrite ``target`` with the rows of ``df``, sorted by the unique ``key``.

    A new file with its own header starts every ``file_bytes``, and file names preserve the sort
    order. Returns the ``key``, ``position`` and ``csv_record`` of each exported row.
    """
    header = ",".join(df.columns)
    data_bytes_per_file = file_bytes - len(header.encode()) - 1
    records_df = df.select(key, csv_record(df.schema).alias("csv_record"))
    increments = {"position": lit(1), "bytes_so_far": octet_length("csv_record") + 1}
    assigned_df = materialise(
        running_totals(records_df, [], [key], increments).selectExpr(
            key,
            "position",
            "csv_record",
            f"int((bytes_so_far - 1) div {data_bytes_per_file}) AS file_no",
        )
    )
    file_count = 1 + (assigned_df.agg(F.max("file_no")).first()[0] or 0)
    headers_df = df.sparkSession.range(0, file_count, numPartitions=1).select(
        lit(0).alias("position"),
        lit(header).alias("csv_record"),
        col("id").cast("int").alias("file_no"),
    )

    def write_files(folder: Folder) -> None:
        lines_df = headers_df.unionByName(assigned_df.drop(key)).repartitionById(
            file_count, col("file_no")
        )
        write_lines(
            lines_df.sortWithinPartitions("position").select("csv_record"), folder
        )
        partition_id = regexp_extract("path", r"/part-(\d+)-[^/]*$", 1).cast("int")
        rename_files(folder, format_string("part-%08d.csv", partition_id + 1))

    target.replace(write_files)
    return assigned_df.drop("file_no")
