"""Streaming jobs, each run over a stored table until all available input is processed.

Stored files are unordered, so they are processed as a single micro-batch, within which each series
is sorted. For live use, pass a `TriggerConfig` to the functions in `assayer.streaming`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayer.sources.json_lines import PORTFOLIO_LOG, RATIO_HISTORY
from assayer.sources.scratch import new_scratch_path
from assayer.sources.tables import Tables
from assayer.streaming import alerts, bars, portfolios, quotes, signals


def ratio_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the ratio history as quote responses arrive."""
    output_path = _run_stream_to_completion(
        spark, data_dir, quotes.start_ratio_history, "quote_polls"
    )
    return RATIO_HISTORY.read(spark, output_path)


def latest_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each feed's latest complete quote and health status."""
    output_path = _run_stream_to_completion(
        spark, data_dir, quotes.start_latest_quotes, "quote_polls"
    )
    return quotes.read_latest(spark, output_path)


def signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and the breakout signal for each incoming tick."""
    output_path = _run_stream_to_completion(
        spark, data_dir, signals.start_breakouts, "ticks"
    )
    return signals.read_breakouts(spark, output_path)


def ratio_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect moving-average crossovers of both ratios as quote responses arrive."""
    output_path = _run_stream_to_completion(
        spark, data_dir, signals.start_crossovers, "quote_polls"
    )
    return signals.read_crossovers(spark, output_path)


def portfolio_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append gzip files to the portfolio log as ticks arrive."""
    start_query = partial(portfolios.start_portfolio_log, compressed=True)
    output_path = _run_stream_to_completion(
        spark, data_dir, start_query, "ticks", "accounts"
    )
    return PORTFOLIO_LOG.read(spark, output_path)


def bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute bars from incoming ticks that are at most ten minutes late."""
    output_path = _run_stream_to_completion(spark, data_dir, bars.start_bars, "ticks")
    return bars.read_bars(spark, output_path)


def outage_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert after three consecutive failed index polls, and another on recovery."""
    output_path = _run_stream_to_completion(
        spark, data_dir, alerts.start_outage_alerts, "index_polls"
    )
    return alerts.read_outage_alerts(spark, output_path)


def premium_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minutes in which the gold token deviates more than 0.5% from the metal price."""
    output_path = _run_stream_to_completion(
        spark, data_dir, alerts.start_premium_alerts, "quote_polls", "index_polls"
    )
    return alerts.read_premium_alerts(spark, output_path)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *table_names: str,
) -> str:
    """Run a stream over the given tables in a new scratch directory and return its output path."""
    scratch_dir = new_scratch_path(spark, "stream")
    source_paths = map(Tables(spark, data_dir).path, table_names)
    start_query(
        spark, *source_paths, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return f"{scratch_dir}/output"
