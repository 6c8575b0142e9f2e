"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.frames import estimate_source_bytes
from assayer.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_BYTES = 4 << 20


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, fall back to a temporary directory in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="assayer-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage.

    Shuffle files upstream of a checkpoint cannot be reused, so they are cleaned up immediately.
    """
    spark = frame.sparkSession
    get_scratch_root(spark)
    # A DataFrame captures this setting at creation, so no other DataFrame is affected.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        cleanup_enabled_df = frame.select("*")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return _checkpoint_as_scan(cleanup_enabled_df.checkpoint())


def _checkpoint_as_scan(checkpoint_df: DataFrame) -> DataFrame:
    """Coalesce a checkpoint so that, as in a file scan, one task reads multiple small files.

    A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop, the
    estimate soon reaches millions of digits and stalls the planner, so it is dropped above 64 bits.

    It also inherits its plan's constraints, which can reference dropped columns after a self-join.
    A union directly downstream would fail on them, so `coalesce` is needed even if it merges nothing.
    """
    spark = checkpoint_df.sparkSession
    plan = checkpoint_df._jdf.queryExecution().logical()
    checkpoint_rdd = plan.rdd()
    if estimate_source_bytes(checkpoint_df).bit_length() > 64:
        jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
            checkpoint_rdd, plan.schema(), False
        )
        checkpoint_df = DataFrame(jdf_without_stats, spark)
    target_partitions = 2 * spark.sparkContext.defaultParallelism
    if checkpoint_rdd.getNumPartitions() <= target_partitions:
        return checkpoint_df.coalesce(target_partitions)
    size_bytes = Folder(spark, checkpoint_rdd.getCheckpointFile().get()).size()
    return checkpoint_df.coalesce(max(target_partitions, size_bytes // _MIN_TASK_BYTES))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for multiple writes. Partitions lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
