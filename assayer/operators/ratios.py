"""Trading research on the two cross ratios, using only polls with valid quotes for both assets."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    isnan,
    lag,
    lead,
    least,
    lit,
    ln,
    row_number,
    try_divide,
    var_pop,
    when,
)

from assayer.formats import TOKEN_KEYS, QuoteKeys
from assayer.functions.clock import to_local_date, seconds, seconds_between
from assayer.functions.columns import first_by_time, last_by_time, explode_cases
from assayer.operators import quotes
from assayer.strategy import BUY, SELL
from assayer.timelines import Timeline, latest
from assayer.timelines.medians import with_median

FAST_MA_POLLS = 5
SLOW_MA_POLLS = 20

# Relative differences below this tolerance are treated as floating-point noise.
NOISE_TOLERANCE = 1e-9

# A longer gap between polls means that the feed was not being monitored.
MAX_GAP_SECONDS = 300

CROSSOVER_COLUMNS = (
    "series_id",
    "pair",
    "seq",
    "ts",
    "ratio",
    "fast_ma",
    "slow_ma",
    "signal",
)

_MIN_FIT_SAMPLES = 30
# At or above this slope, a ratio is effectively a random walk and has no half-life.
_RANDOM_WALK_SLOPE = 0.9999


def compute_pair_ratios(polls: DataFrame, keys: QuoteKeys = TOKEN_KEYS) -> DataFrame:
    """Return one unrounded ratio per poll and pair where both assets have a positive price."""
    cases = {
        pair: {"ratio": when(col(metal) > 0, col("kvt") / col(metal))}
        for pair, metal in quotes.PAIRS.items()
    }
    valid_quotes = quotes.decode(polls, keys.entries).where("kvt > 0")
    ratios = valid_quotes.select("series_id", "seq", "ts", explode_cases("pair", cases))
    return ratios.where("ratio IS NOT NULL")


def build_ratio_timeline(polls: DataFrame) -> Timeline:
    """Build a deduplicated ratio timeline, partitioned by series and pair and ordered by (ts, seq)."""
    return (
        Timeline.of(compute_pair_ratios(polls), measured_on=polls)
        .per("pair")
        .distinct()
    )


def with_ma_signals(ratios: Timeline) -> Timeline:
    """Add `fast_ma`, `slow_ma` and `signal`: BUY if the fast MA is above the slow, SELL if below."""

    def with_moving_averages(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_window_full = row_number().over(window) >= SLOW_MA_POLLS
        return df.withColumns(
            {
                name: when(
                    is_window_full, avg("ratio").over(window.rowsBetween(1 - size, 0))
                )
                for name, size in (
                    ("fast_ma", FAST_MA_POLLS),
                    ("slow_ma", SLOW_MA_POLLS),
                )
            }
        )

    ma_diff = col("fast_ma") - col("slow_ma")
    tolerance = NOISE_TOLERANCE * col("slow_ma")
    signal = when(ma_diff > tolerance, BUY).when(-ma_diff > tolerance, SELL)
    moving_averages = ratios.sliding(with_moving_averages, before=SLOW_MA_POLLS - 1)
    return moving_averages.with_columns(signal=when(~isnan(ma_diff), signal))


def find_crossovers(polls: DataFrame) -> DataFrame:
    """Find the polls where a ratio's fast moving average crosses its slow moving average."""
    signals = with_ma_signals(build_ratio_timeline(polls)).running(
        previous=latest("signal").before()
    )
    return signals.rows.where("signal <> previous").select(*CROSSOVER_COLUMNS)


def run_swap_backtest(polls: DataFrame) -> DataFrame:
    """Backtest swapping metal for the token when the signal turns BUY and back when it turns SELL."""
    is_entry = (col("signal") == BUY) & ~col("previous").eqNullSafe(BUY)
    is_exit = (col("signal") == SELL) & (col("previous") == BUY)
    positions = (
        with_ma_signals(build_ratio_timeline(polls))
        .select("ratio", "signal")
        .pinned()
        .running(previous=latest("signal").before())
        .running(opened_at=latest(when(is_entry, col("ratio"))))
    )
    log_return = when(is_exit, ln(try_divide("ratio", "opened_at"))).otherwise(0.0)
    return positions.rows.groupBy("series_id", "pair").agg(
        count_if(is_exit).alias("trips"),
        count_if(is_exit & (col("ratio") > col("opened_at"))).alias("wins"),
        F.sum(log_return).alias("log_growth"),
    )


def build_daily_summary(polls: DataFrame) -> DataFrame:
    """Compute the daily range, median and time-weighted mean ratio per series and pair.

    Each ratio is weighted by the seconds until the next one that day, capped at `MAX_GAP_SECONDS`.
    """

    def with_next_ts(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_ts", lead("ts").over(window))

    ratios = build_ratio_timeline(polls).sliding(with_next_ts, after=1)
    capped_duration = least(seconds_between("ts", "next_ts"), lit(MAX_GAP_SECONDS))
    weight = when(
        to_local_date("next_ts") == to_local_date("ts"), capped_duration
    ).otherwise(0.0)
    group_keys = ("series_id", "pair", "day")
    weighted_ratios = ratios.rows.withColumns(
        {"day": to_local_date("ts"), "weight": weight}
    )
    weighted_mean = F.sum(col("ratio") * col("weight")) / F.sum("weight")
    clamped_mean = least(greatest(weighted_mean, F.min("ratio")), F.max("ratio"))
    return (
        with_median(
            weighted_ratios,
            group_keys,
            "ratio",
            "median",
            known_small=not ratios.is_cut,
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("polls"),
            first_by_time("ratio").alias("first_ratio"),
            last_by_time("ratio").alias("last_ratio"),
            F.min("ratio").alias("low"),
            F.max("ratio").alias("high"),
            F.max("median").alias("median_ratio"),
            when(F.sum("weight") > 0, clamped_mean).alias("weighted_ratio"),
        )
    )


def fit_mean_reversion(polls: DataFrame) -> DataFrame:
    """Fit an AR(1) model to each pair's log ratio and report the half-life in polls."""

    def with_lagged_log_ratio(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_recent = lag("ts").over(window) >= col("ts") - seconds(MAX_GAP_SECONDS)
        return df.withColumn("x", when(is_recent, lag("y").over(window)))

    log_ratios = build_ratio_timeline(polls).with_columns(y=ln("ratio"))
    slope = col("slope")
    fits = (
        log_ratios.sliding(with_lagged_log_ratio, before=1)
        .rows.where("x IS NOT NULL")
        .groupBy("series_id", "pair")
        .agg(
            count("*").alias("samples"),
            (F.max("x") - F.min("x")).alias("span"),
            try_divide(covar_pop("x", "y"), var_pop("x")).alias("slope"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
        )
        .where((col("samples") >= _MIN_FIT_SAMPLES) & (col("span") > NOISE_TOLERANCE))
    )
    return fits.select(
        *("series_id", "pair", "samples", "slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        _half_life(slope).alias("half_life"),
    )


def _half_life(slope: Column) -> Column:
    return when((slope > 0) & (slope < _RANDOM_WALK_SLOPE), math.log(0.5) / ln(slope))
