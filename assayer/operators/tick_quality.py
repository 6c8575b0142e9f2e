"""Detect tick quality issues that distort indicators: gaps, frozen prices, spikes and fallbacks."""

import math

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    when,
)

from assayer.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    seconds,
    seconds_between,
)
from assayer.functions.columns import with_pushdown_barrier
from assayer.functions.joins import lookup_join
from assayer.functions.numeric import is_finite
from assayer.operators.index_prices import FALLBACK_PRICE
from assayer.operators.ticks import TICK_COLUMNS, get_finite_ticks
from assayer.strategy import BREAKOUT
from assayer.timelines import Timeline
from assayer.timelines.runs import summarise_runs

DEFAULT_POLL_SECONDS = 60


def find_polling_gaps(
    ticks: DataFrame, feeds: DataFrame, max_intervals: int = 3
) -> DataFrame:
    """Find gaps between ticks longer than `max_intervals` times the feed's polling interval."""

    def with_gap_start(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("gap_start", lag("ts").over(window))

    poll_interval = when(col("poll_seconds") > 0, col("poll_seconds"))
    gaps = (
        Timeline.of(ticks.select("series_id", "seq", "ts"))
        .distinct()
        .sliding(with_gap_start, before=1)
        .join(feeds.select("series_id", "poll_seconds"), "left")
        .with_columns(pause=poll_interval.otherwise(DEFAULT_POLL_SECONDS).cast("long"))
        .where(col("ts") - col("gap_start") > seconds(max_intervals) * col("pause"))
        .with_columns(gap=micros_between("gap_start", "ts"))
    )
    return gaps.rows.select(
        "series_id",
        "seq",
        "gap_start",
        col("ts").alias("gap_end"),
        seconds_between("gap_start", "ts").alias("gap_seconds"),
        expr(f"gap DIV (pause * {MICROS_PER_SECOND}) - 1").alias("missed_polls"),
    )


def frozen_prices(
    ticks: DataFrame, min_ticks: int = BREAKOUT.atr_period + 1
) -> DataFrame:
    """Find runs of an unchanged price, by default those long enough to drive the ATR to zero."""
    runs = summarise_runs(get_finite_ticks(ticks), "price")
    return runs.where(col("length") >= min_ticks).select(
        "series_id",
        "first_seq",
        "started_at",
        "ended_at",
        col("length").alias("tick_count"),
        "price",
        (col("price") == FALLBACK_PRICE).alias("is_stand_in"),
        col("followed_at").isNull().alias("is_open"),
    )


def find_price_spikes(
    ticks: DataFrame, lookback: int = 15, tolerance: float = 0.03
) -> DataFrame:
    """Find ticks whose relative deviation from the trailing median price exceeds `tolerance`."""

    def with_previous_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_prices = (
            lag("price", offset).over(window) for offset in range(lookback, 0, -1)
        )
        return df.withColumn("earlier", array(*lagged_prices))

    sorted_prices = col("ranked")
    baseline = col("baseline")
    middle = sorted_prices[lookback // 2]
    median = middle if lookback % 2 else (sorted_prices[lookback // 2 - 1] + middle) / 2
    return (
        get_finite_ticks(ticks)
        .sliding(with_previous_prices, before=lookback)
        .rows.where("earlier[0] IS NOT NULL")
        .withColumn("ranked", sort_array("earlier"))
        .select(*TICK_COLUMNS, with_pushdown_barrier(baseline=median))
        .where((baseline > 0) & (F.abs(col("price") - baseline) > tolerance * baseline))
        .withColumn("factor", col("price") / baseline)
    )


def find_frequent_prices(
    ticks: DataFrame, feeds: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the prices that make up at least `min_share` of an asset's rows, with exact counts.

    A frequent-items sketch selects the candidates and a second scan counts only those, so shuffle
    size does not grow with the number of distinct prices.
    """
    # Adding 0 normalises -0.0 to 0.0, which the sketch would otherwise count separately.
    prices = ticks.where(is_finite("price")).select(
        "series_id", (col("price") + 0).alias("price")
    )
    prices = lookup_join(prices, feeds.select("series_id", "asset"), ["series_id"])
    # With m counters, the sketch error is under 3.5 / m of the rows: here at most min_share / 3.
    n_candidates = math.ceil(2 / min_share)
    n_counters = math.ceil(12 / min_share)
    sketch = call_function(
        "approx_top_k", col("price"), lit(n_candidates), lit(n_counters)
    )
    candidates = (
        prices.groupBy("asset")
        .agg(sketch.alias("top"), count("*").alias("asset_ticks"))
        .select("asset", "asset_ticks", explode("top.item").alias("price"))
    )
    return (
        lookup_join(prices, candidates, ["asset", "price"])
        .groupBy("asset", "price", "asset_ticks")
        .agg(count("*").alias("est_ticks"))
        .where(col("est_ticks") / col("asset_ticks") >= min_share)
    )
