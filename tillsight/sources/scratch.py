"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import re
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local sessions fall back to a temporary directory that is deleted on process exit. On a
    cluster the setting is required, because local directories are not shared between nodes.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillsight-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch directory, grouped by application so old runs are easy to expire."""
    app_dir = f"tillsight-{spark.sparkContext.applicationId}"
    return (
        Folder(spark, get_checkpoint_dir(spark)) / app_dir / f"{prefix}-{uuid4().hex}"
    )


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch storage and reading it back.

    Unlike caching, this survives executor loss and gives later joins accurate size statistics.
    """
    path = new_scratch_folder(df.sparkSession, "step").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
