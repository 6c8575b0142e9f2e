"""Technical indicators: volatility (ATR), RSI, the price channel and the breakout signal.

Windows are row-based rather than time-based, and span data gaps and date boundaries.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least, lit, row_number, when

from assayer.functions.numeric import is_finite
from assayer.operators.ticks import TICK_COLUMNS, get_finite_ticks
from assayer.strategy import (
    BREAKOUT,
    BUY,
    HISTORY_LIMIT,
    NEUTRAL_RSI,
    SELL,
    TOLERANCE,
    Strategy,
)
from assayer.timelines import Timeline
from assayer.timelines.blocks import SegmentBlock
from assayer.timelines.decay import DecayingSums
from assayer.timelines.memory import HistoryState

# A smoothed ATR below this threshold is treated as zero when computing RSI.
_FLAT_ATR_THRESHOLD = 1e-12


def with_window_aggregates(
    df: DataFrame, window: WindowSpec, strategies: Iterable[Strategy]
) -> DataFrame:
    """Add the window aggregates used by `atr`, `rsi` and `signal`, once per distinct window size."""
    change = col("change")
    aggregates = {}
    for strategy in strategies:
        atr_window = window.rowsBetween(1 - strategy.atr_period, 0)
        aggregates[f"moved_{strategy.atr_period}"] = F.sum(F.abs(change)).over(
            atr_window
        )
        aggregates[f"risen_{strategy.atr_period}"] = F.sum(_gain(change)).over(
            atr_window
        )
        frame_end = 0 if strategy.channel_includes_current else -1
        channel_window = window.rowsBetween(
            frame_end + 1 - strategy.lookback, frame_end
        )
        aggregates[_channel_column_name("high", strategy)] = F.max("price").over(
            channel_window
        )
        aggregates[_channel_column_name("low", strategy)] = F.min("price").over(
            channel_window
        )
    return _with_price_change(df, window).withColumns(aggregates)


def atr(strategy: Strategy) -> Column:
    """Return the mean absolute price change over the ATR period, or 0 until the period is full."""
    period = strategy.atr_period
    return when(col("known") > period, col(f"moved_{period}") / period).otherwise(0.0)


def rsi(strategy: Strategy) -> Column:
    """Return gains as a percentage of absolute change over the period; neutral in warm-up or if flat."""
    if strategy.fixed_rsi is not None:
        return lit(strategy.fixed_rsi)
    period = strategy.atr_period
    gain_pct = 100 * col(f"risen_{period}") / col(f"moved_{period}")
    return when(atr(strategy) > 0, gain_pct).otherwise(NEUTRAL_RSI)


def is_ready(strategy: Strategy) -> Column:
    """Check whether a signal is possible: the channel window is full and the ATR is positive."""
    return (col("known") > strategy.lookback) & (atr(strategy) > 0)


def signal(strategy: Strategy, rsi_override: Column | None = None) -> Column:
    """Return BUY above the channel with a high RSI, SELL below it with a low RSI, otherwise null.

    `rsi_override` replaces the computed RSI. Rows where it is null or non-finite get no signal.
    """
    is_above_channel = col("price") > col(_channel_column_name("high", strategy))
    is_below_channel = col("price") < col(_channel_column_name("low", strategy))
    can_signal = is_ready(strategy)
    rsi_value = (
        rsi(strategy)
        if rsi_override is None
        else when(is_finite(rsi_override), rsi_override)
    )
    is_buy = is_above_channel & can_signal & (rsi_value > strategy.rsi_long + TOLERANCE)
    is_sell = (
        is_below_channel & can_signal & (rsi_value < strategy.rsi_short - TOLERANCE)
    )
    return when(is_buy, BUY).when(is_sell, SELL)


def with_signal_columns(
    df: DataFrame,
    window: WindowSpec,
    strategy: Strategy,
    rsi_override: Column | None = None,
) -> DataFrame:
    """Add atr, rsi and signal. Call within `Timeline.sliding` with `strategy.warmup` preceding rows."""
    rsi_value = rsi(strategy) if rsi_override is None else rsi_override
    return with_window_aggregates(df, window, [strategy]).withColumns(
        {
            "atr": atr(strategy),
            "rsi": rsi_value,
            "signal": signal(strategy, rsi_override),
        }
    )


def with_signals(
    prices: Timeline, strategy: Strategy = BREAKOUT, rsi_override: Column | None = None
) -> Timeline:
    """Add atr, rsi and signal to a price timeline; `rsi_override` is any expression on its columns."""

    def add_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        signals = with_signal_columns(df, window, strategy, rsi_override)
        return signals.select(*dict.fromkeys([*df.columns, "atr", "rsi", "signal"]))

    return prices.sliding(add_signals, before=strategy.warmup)


def compute_tick_signals(
    ticks: DataFrame, strategy: Strategy = BREAKOUT, rsi_override: Column | None = None
) -> Timeline:
    """Return the deduplicated, finite-priced ticks with their atr, rsi and signal."""
    return with_signals(get_finite_ticks(ticks), strategy, rsi_override)


def price_history_state(strategy: Strategy) -> HistoryState:
    """Define the per-series state a job must persist to resume generating signals in its next run."""
    return HistoryState("price", HISTORY_LIMIT, strategy.warmup)


def alerts(
    ticks: DataFrame, feeds: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Return the ticks that trigger a signal, with the asset if their series is in `feeds`."""
    signals = compute_tick_signals(ticks, strategy).where("signal IS NOT NULL")
    signals_with_asset = signals.join(feeds.select("series_id", "asset"), "left")
    return signals_with_asset.rows.select(
        "series_id", "seq", "ts", "asset", "signal", "price", "atr"
    )


def compute_volatility(ticks: DataFrame, strategy: Strategy = BREAKOUT) -> DataFrame:
    """Compute each tick's true range, ATR, price history size and signal readiness."""

    def add_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_window_aggregates(df, window, [strategy])

    windowed_ticks = get_finite_ticks(ticks).sliding(
        add_aggregates, before=HISTORY_LIMIT - 1
    )
    return windowed_ticks.rows.select(
        *TICK_COLUMNS,
        F.abs("change").alias("true_range"),
        atr(strategy).alias("atr"),
        least("known", lit(HISTORY_LIMIT)).alias("history_size"),
        is_ready(strategy).alias("is_ready"),
    )


def compute_price_channel(ticks: DataFrame, strategy: Strategy = BREAKOUT) -> DataFrame:
    """Compute the rolling high and low including the current tick, and over the full prior window."""
    lookback = strategy.lookback

    def add_channel_bounds(df: DataFrame, window: WindowSpec) -> DataFrame:
        current_window = window.rowsBetween(1 - lookback, 0)
        prior_window = window.rowsBetween(-lookback, -1)
        is_full = row_number().over(window) > lookback
        return df.withColumns(
            {
                "high": F.max("price").over(current_window),
                "low": F.min("price").over(current_window),
                "prior_high": when(is_full, F.max("price").over(prior_window)),
                "prior_low": when(is_full, F.min("price").over(prior_window)),
            }
        )

    channel = get_finite_ticks(ticks).sliding(add_channel_bounds, before=lookback)
    return channel.rows.select(*TICK_COLUMNS, "high", "low", "prior_high", "prior_low")


def compute_wilder_indicators(
    ticks: DataFrame, strategy: Strategy = BREAKOUT
) -> DataFrame:
    """Compute ATR and RSI with Wilder's recursive smoothing over each series' full history.

    The averages are seeded with simple means at the first tick with a full period. Each later tick
    decays them by `1 / atr_period` and adds its own gain or loss with that weight.
    """
    period = strategy.atr_period

    def add_smoothing_inputs(df: DataFrame, window: WindowSpec) -> DataFrame:
        def compute_increment(move: Column) -> Column:
            seed = F.sum(move).over(window.rowsBetween(1 - period, 0))
            return when(col("known") == period + 1, seed).otherwise(move) / period

        change = col("change")
        increments = {
            "rise": compute_increment(_gain(change)),
            "fall": compute_increment(_gain(-change)),
        }
        return _with_price_change(df, window).withColumns(increments)

    averages = DecayingSums({name: (name, 1 - 1 / period) for name in ("rise", "fall")})

    def compute_smoothed_indicators(block: SegmentBlock) -> pa.Table:
        avg_gain = averages.evaluate(block, "rise")
        smooth_atr = avg_gain + averages.evaluate(block, "fall")
        neutral_rsi = np.full(len(block), NEUTRAL_RSI)
        smooth_rsi = np.divide(
            100 * avg_gain,
            smooth_atr,
            out=neutral_rsi,
            where=smooth_atr >= _FLAT_ATR_THRESHOLD,
        )
        return block.extended(smooth_atr=smooth_atr, smooth_rsi=smooth_rsi)

    inputs = (
        get_finite_ticks(ticks)
        .sliding(add_smoothing_inputs, before=period + 1)
        .where(col("known") > period)
    )
    return (
        averages.prepare(inputs.select("rise", "fall"))
        .map_apart(
            compute_smoothed_indicators,
            ["seq", "ts"],
            "smooth_atr double, smooth_rsi double",
        )
        .select("series_id", "seq", "ts", "smooth_atr", "smooth_rsi")
    )


def _with_price_change(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `change` from the previous price and `known`, the running row count in the partition."""
    change = col("price") - lag("price").over(window)
    return df.withColumns({"change": change, "known": row_number().over(window)})


def _gain(change: Column) -> Column:
    return greatest(change, lit(0.0))


def _channel_column_name(bound: str, strategy: Strategy) -> str:
    prefix = "current" if strategy.channel_includes_current else "prior"
    return f"{prefix}_{bound}_{strategy.lookback}"
