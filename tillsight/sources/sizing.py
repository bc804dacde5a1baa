"""Size estimates for choosing join strategies, table layouts and task counts."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

TARGET_FILE_BYTES = 128 * 2**20
TINY_BYTES = 2**20
# Rows take roughly 20 times their on-disk size in task memory.
TASK_INPUT_BYTES = 8 * 2**20
_MIN_SHUFFLE_BYTES = 128 * 2**10
_BYTES_PER_CORE = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast threshold."""
    threshold = _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def broadcast_if_tiny(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are tiny, even when auto-broadcast is disabled.

    Shuffling on so few join keys would skew all rows into a few tasks. Larger inputs get no hint.
    """
    return rows.hint("broadcast") if 0 < input_bytes(rows) <= TINY_BYTES else rows


def input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the plan's largest input, or 0 if all sizes are unknown."""
    default_size = _get_sql_conf(rows.sparkSession).defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return max((size for size in sizes if size < default_size), default=0)


def estimate_file_count(rows: DataFrame, min_files: int) -> int:
    """Estimate the number of output files at the target file size, at least ``min_files``."""
    return max(min_files, math.ceil(input_bytes(rows) / TARGET_FILE_BYTES))


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the task count needed for each partition to fit in memory; 1 for tiny inputs."""
    size = sum(map(input_bytes, inputs))
    cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(cores, math.ceil(size / TINY_BYTES)), math.ceil(size / TASK_INPUT_BYTES)
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small to use all cores.

    Large inputs are returned unchanged, since their scan already has more tasks than cores.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if _MIN_SHUFFLE_BYTES < input_bytes(rows) < cores * _BYTES_PER_CORE:
        return rows.repartition(cores)
    return rows


def build_input_metrics_session(spark: SparkSession) -> SparkSession:
    """Create a session with Parquet vectored I/O disabled, since task input metrics omit it."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
    session.conf.set("parquet.hadoop.vectored.io.enabled", False)
    return session


def collect_with_input_bytes(rows: DataFrame) -> tuple[list[Row], int]:
    """Collect a small result and return it with the total input bytes reported by its tasks."""
    sc = rows.sparkSession.sparkContext
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        collected = rows.collect()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = map(
        jvm_sc.statusStore().lastStageAttempt, {x for job in jobs for x in job.stageIds}
    )
    return collected, sum(stage.inputBytes() for stage in stages)


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
