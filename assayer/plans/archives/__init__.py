"""Queries that load and audit the JSON Lines logs of legacy single-machine runs."""

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs import archive_loads
from assayer.operators import audits
from assayer.sources.scratch import new_scratch_path
from assayer.sources.tables import Tables


def load_ratio_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived ratio histories into a typed table, quarantining malformed lines."""
    archive_path = Tables(spark, data_dir).path("ratio_archive")
    return archive_loads.load_ratio_archive(
        spark, archive_path, new_scratch_path(spark, "ratio-archive")
    )


def load_portfolio_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived portfolio logs into a typed table in UTC, quarantining malformed lines."""
    input_paths = map(
        Tables(spark, data_dir).path, ("portfolio_archive", "accounts", "feeds")
    )
    output_dir = new_scratch_path(spark, "portfolio-archive")
    return archive_loads.load_portfolio_archive(spark, *input_paths, output_dir)


def audit_ratio_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived history records whose ratios are inconsistent with their prices."""
    return audits.find_inconsistent_ratios(Tables(spark, data_dir)["ratio_archive"])


def audit_portfolio_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log records whose values do not reconcile or whose balances change without a valid trade."""
    return audits.find_bookkeeping_violations(
        Tables(spark, data_dir)["portfolio_archive"]
    )


def archive_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the separate runs in each archived portfolio log."""
    return audits.summarize_runs(Tables(spark, data_dir)["portfolio_archive"])


def align_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each logged portfolio at the token price of the nearest ratio history record."""
    tables = Tables(spark, data_dir)
    return audits.revalue_at_nearest_price(
        tables["portfolio_archive"],
        tables["ratio_archive"],
        tables["accounts"],
        tables["feeds"],
    )
