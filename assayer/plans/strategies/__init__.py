"""Strategy evaluation queries: signal outcomes and parameter backtests."""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import backtests, exits
from assayer.operators.follow_through import compute_follow_through
from assayer.operators.indicators import compute_wilder_indicators, compute_tick_signals
from assayer.operators.rsi_trial import compare_rsi_variants
from assayer.sources.tables import Tables
from assayer.strategy import BRACKET, TRAILING_STOP

_EXIT_COLUMNS = (
    "series_id",
    "seq",
    "signal",
    "entry_price",
    "atr",
    "outcome",
    "exit_seq",
    "exit_price",
)


def bracket_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each signal's exit with a 1 ATR stop-loss and a 3 ATR take-profit."""
    signals = compute_tick_signals(Tables(spark, data_dir)["ticks"])
    return exits.simulate_positions(signals, BRACKET).rows.select(
        *_EXIT_COLUMNS, "ticks_held"
    )


def trailing_stop_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each signal's exit with a 1 ATR trailing stop that activates at a 1.5 ATR gain."""
    signals = compute_tick_signals(Tables(spark, data_dir)["ticks"])
    return exits.simulate_positions(signals, TRAILING_STOP).rows.select(*_EXIT_COLUMNS)


def signal_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and typical gain after a signal, by asset, side and horizon."""
    tables = Tables(spark, data_dir)
    return compute_follow_through(tables["ticks"], tables["feeds"])


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid parameter set on every series, logging rejected sets with the reason."""
    tables = Tables(spark, data_dir)
    return backtests.run_parameter_sweep(tables["ticks"], tables["strategy_settings"])


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best parameter set per series and day, and evaluate it on the next day."""
    tables = Tables(spark, data_dir)
    return backtests.run_walk_forward(tables["ticks"], tables["strategy_settings"])


def own_rsi_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's signals and final value under simple and Wilder-smoothed RSI."""
    tables = Tables(spark, data_dir)
    smoothed_rsi_df = compute_wilder_indicators(tables["ticks"]).withColumnRenamed(
        "smooth_rsi", "rsi"
    )
    return compare_rsi_variants(tables["ticks"], smoothed_rsi_df, tables["accounts"])
