"""Tracker queries that derive indicators, signals and portfolio logs from index polls and ticks."""

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs import cutover, ingest, late_repair, nightly, tracker
from assayer.operators import index_prices, indicators, ticks
from assayer.sources.scratch import new_scratch_path
from assayer.sources.tables import Tables

_POLL_KEY_COLUMNS = ("series_id", "seq", "ts")


def decode_index_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each index poll into a price per gram, with a fallback flag and reason."""
    return index_prices.decode(Tables(spark, data_dir)["index_polls"]).distinct()


def ounce_to_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate per ounce and price per gram of each valid index poll."""
    valid_df = decode_index_price(spark, data_dir).where("NOT is_fallback")
    return valid_df.select(*_POLL_KEY_COLUMNS, "ounce_rate", "price", "cash_price")


def fallback_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert index polls to tracker ticks, using the fallback price for failed polls."""
    return decode_index_price(spark, data_dir).select(
        *_POLL_KEY_COLUMNS, "price", "is_fallback"
    )


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid ticks, quarantine the rest, and return the counts per series and day."""
    ticks_path = Tables(spark, data_dir).path("ticks")
    return ingest.ingest_ticks(spark, ticks_path, new_scratch_path(spark, "ingest"))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 prices of each series."""
    return ticks.get_recent_history(Tables(spark, data_dir)["ticks"])


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range, average true range and warm-up state for each tick."""
    return indicators.compute_volatility(Tables(spark, data_dir)["ticks"])


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's absolute change from the previous price."""
    return atr(spark, data_dir).select(*ticks.TICK_COLUMNS, "true_range")


def warmup_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history size at each tick and whether it is sufficient for a signal."""
    return atr(spark, data_dir).select(*_POLL_KEY_COLUMNS, "history_size", "is_ready")


def price_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight-tick rolling high and low, including and excluding the current tick."""
    return indicators.compute_price_channel(Tables(spark, data_dir)["ticks"])


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder-smoothed ATR and RSI over the full history of each series."""
    return indicators.compute_wilder_indicators(Tables(spark, data_dir)["ticks"])


def breakout_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ATR, RSI and the breakout signal for each tick."""
    signals = indicators.compute_tick_signals(Tables(spark, data_dir)["ticks"])
    return signals.rows.select(*ticks.TICK_COLUMNS, "atr", "rsi", "signal")


def signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that trigger a signal, enriched with their asset."""
    tables = Tables(spark, data_dir)
    return indicators.alerts(tables["ticks"], tables["feeds"])


def late_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store signals for on-time ticks, merge in late ticks, and return the affected rows."""
    ticks_path = Tables(spark, data_dir).path("ticks")
    table_path = new_scratch_path(spark, "signals")
    late_repair.store_on_time_signals(spark, ticks_path, table_path)
    return late_repair.repair_late_ticks(spark, ticks_path, table_path)


def track_portfolio_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the portfolio log of the watch-only tracker, which never trades."""
    paths = map(Tables(spark, data_dir).path, ("index_polls", "accounts"))
    return tracker.watch_portfolios(spark, *paths, new_scratch_path(spark, "watch-log"))


def track_portfolio_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade on the index polls, write alerts, fills and the portfolio log, and read the log back."""
    paths = map(Tables(spark, data_dir).path, ("index_polls", "accounts"))
    return tracker.trade_portfolios(spark, *paths, new_scratch_path(spark, "tracker"))


def tracker_daily_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly tracker once per date and return each account's persisted state."""
    paths = map(Tables(spark, data_dir).path, ("ticks", "accounts"))
    state_df = nightly.catch_up(spark, *paths, new_scratch_path(spark, "nightly"))
    renamed_df = state_df.withColumnsRenamed(
        {"seen": "ticks_seen", "recent": "recent_prices"}
    )
    return renamed_df.select(
        "account_id", "cash", "units", "ticks_seen", "last_seq", "recent_prices"
    )


def tracker_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each account from its archived log, trade on index polls, and read the new log back."""
    table_names = ("portfolio_archive", "index_polls", "accounts", "feeds")
    paths = map(Tables(spark, data_dir).path, table_names)
    return cutover.take_over(spark, *paths, new_scratch_path(spark, "cutover"))
