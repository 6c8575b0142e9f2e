"""Measure price follow-through after breakout signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead

from assayer.functions.columns import explode_cases
from assayer.functions.trading import signal_direction
from assayer.operators.indicators import with_signal_columns
from assayer.operators.ticks import get_finite_ticks, with_asset
from assayer.strategy import BREAKOUT, Strategy
from assayer.timelines.medians import with_median


def compute_follow_through(
    ticks: DataFrame,
    feeds: DataFrame,
    horizons: Sequence[int] = (1, 8, 60),
    strategy: Strategy = BREAKOUT,
) -> DataFrame:
    """Compute wins, losses, and mean and median gain in ATRs at each tick horizon after a signal."""

    def add_forward_prices_and_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        forward_prices = {
            f"price_{horizon}": lead("price", horizon).over(window)
            for horizon in horizons
        }
        return with_signal_columns(df.withColumns(forward_prices), window, strategy)

    def build_gain_fields(horizon: int) -> dict:
        price_change = col(f"price_{horizon}") - col("price")
        return {"gain": signal_direction("signal") * price_change / col("atr")}

    enriched_ticks = get_finite_ticks(ticks).sliding(
        add_forward_prices_and_signals, strategy.warmup, max(horizons)
    )
    signals = with_asset(enriched_ticks.where("signal IS NOT NULL"), feeds).rows
    group_keys = ("asset", "signal", "horizon")
    gains = signals.select(
        "asset",
        "signal",
        explode_cases(
            "horizon", {horizon: build_gain_fields(horizon) for horizon in horizons}
        ),
    )
    return (
        with_median(gains.where("gain IS NOT NULL"), group_keys, "gain", "median")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("signals"),
            count_if(col("gain") > 0).alias("wins"),
            count_if(col("gain") < 0).alias("losses"),
            avg("gain").alias("mean_gain"),
            F.max("median").alias("median_gain"),
        )
    )
