"""SparkSession setup and default configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every AQE stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A window partition is at most one segment, which normally fits the in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "262144",
    # Window functions are CPU-intensive, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid writing a small cached batch as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streams and nightly backfills rerun plans with more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `SETTINGS` affects only performance, not results."""
    builder = SparkSession.builder.appName("assayer").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return prepare((builder.master(master) if master else builder).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys when parsing responses and logs; the last value is used."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return spark
