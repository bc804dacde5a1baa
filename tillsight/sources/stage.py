"""Staging directories for file ingestion and export."""

import shutil
import sys
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, substr

from tillsight.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Spark URI schemes to Arrow schemes for the file systems that tasks can access directly.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "gs": "gs", "s3": "s3", "s3a": "s3"}


def list_files(stage: Folder, pattern: str = ".*") -> DataFrame:
    """List the relative ``path`` and ``size_bytes`` of data files that fully match ``pattern``.

    Only file metadata is read, not file contents.
    """
    files = stage.spark.read.load(
        stage.path, format="binaryFile", recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(stage.uri) + 2))
    return files.select(
        relative_path.alias("path"), col("length").alias("size_bytes")
    ).filter(col("path").rlike(rf"\A(?:{pattern})\z"))


def read_lines(stage: Folder) -> DataFrame:
    """Read the non-blank lines of all staged files into a ``line`` column."""
    lines = stage.spark.read.text(stage.path, recursiveFileLookup=True)
    return lines.filter(col("value").rlike(r"\S")).toDF("line")


def write_lines(
    lines: DataFrame, stage: Folder, subfolders: Sequence[str] = ()
) -> None:
    """Write one string column to a new directory as uncompressed, LF-terminated UTF-8 lines."""
    lines.write.partitionBy(*subfolders).text(stage.path, compression="none")


def can_stream(uri: str) -> bool:
    """Return whether tasks can open a fully qualified URI directly, without going through Spark."""
    return uri.partition(":")[0] in _ARROW_SCHEMES


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, for use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


def copy_files(paths: Sequence[str], landing: Folder) -> None:
    """Copy files and directory contents to a new directory, streaming raw bytes on executors.

    Each copy is named after a hash of its source path, so task retries are idempotent.
    """

    def copy_file(src_uri: str, dst_uri: str) -> None:
        (src_fs, src_path), (dst_fs, dst_path) = open_filesystem(
            src_uri
        ), open_filesystem(dst_uri)
        with src_fs.open_input_stream(src_path, None) as reader:
            with dst_fs.open_output_stream(dst_path, None) as writer:
                shutil.copyfileobj(reader, writer)

    _for_each_file(paths, landing.create(), md5("path"), copy_file)


def rename_files(stage: Folder, new_name: Column) -> None:
    """Rename a job's output files on executors. ``new_name`` is an expression over ``path``."""

    def rename_file(src_uri: str, dst_uri: str) -> None:
        (src_fs, src_path), (_, dst_path) = open_filesystem(src_uri), open_filesystem(
            dst_uri
        )
        # Skip files that an earlier task attempt has already renamed.
        if (
            not src_fs.get_file_info(dst_path).is_file
            or src_fs.get_file_info(src_path).is_file
        ):
            src_fs.move(src_path, dst_path)

    _for_each_file([stage.path], stage, new_name, rename_file)


def _for_each_file(
    paths: Sequence[str],
    dst_dir: Folder,
    dst_name: Column,
    action: Callable[[str, str], None],
) -> None:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                action(file["path"], file["target"])
            yield batch

    files = dst_dir.spark.read.load(list(paths), format="binaryFile")
    path_pairs = files.select(
        "path", concat(lit(f"{dst_dir.uri}/"), dst_name).alias("target")
    )
    path_pairs.mapInArrow(process_batches, path_pairs.schema).write.format("noop").mode(
        "append"
    ).save()
