"""Resample ticks to regular intervals: OHLC bars and a one-minute grid."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from assayer.functions.clock import floor_to_minutes, minutes_interval, seconds_between
from assayer.functions.columns import explode_cases
from assayer.operators.ticks import get_positive_ticks


def one_tick_bars(ticks: DataFrame, bar_minutes: int) -> DataFrame:
    """Convert each tick to its own bar. `opening` and `closing` are (ts, seq, price) structs."""
    tick = struct("ts", "seq", "price")
    return ticks.select(
        "series_id",
        floor_to_minutes("ts", bar_minutes).alias("bar_start"),
        tick.alias("opening"),
        col("price").alias("high"),
        col("price").alias("low"),
        tick.alias("closing"),
        lit(1).cast("long").alias("tick_count"),
        col("seq").alias("last_seq"),
    )


def merge_bars(
    bars: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge bars by `keys`. The result does not depend on input order or batching."""
    return bars.groupBy(*keys).agg(
        F.min("opening").alias("opening"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("closing").alias("closing"),
        F.sum("tick_count").alias("tick_count"),
        F.max("last_seq").alias("last_seq"),
        *extra_aggs,
    )


def bar_output_columns() -> list[Column]:
    """Return the output columns of a merged bar."""
    open_price = col("opening.price")
    close_price = col("closing.price")
    high = col("high")
    low = col("low")
    count = col("tick_count")
    return [
        open_price.alias("open_price"),
        high,
        low,
        close_price.alias("close_price"),
        count,
    ]


def build_price_bars(
    ticks: DataFrame, bar_sizes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Build OHLC bars for each bar size in minutes, with the standard true range."""
    valid_ticks = get_positive_ticks(ticks).rows
    base_bars = merge_bars(
        one_tick_bars(valid_ticks, gcd(*bar_sizes)), ["series_id", "bar_start"]
    )
    # After pre-aggregation a series has one row per time bucket, regardless of its tick volume.
    buckets = {
        size: {"slot": floor_to_minutes("bar_start", size)} for size in bar_sizes
    }
    exploded = base_bars.repartition("series_id").select(
        "*", explode_cases("bar_minutes", buckets)
    )
    bars = merge_bars(
        exploded, ["series_id", "bar_minutes", col("slot").alias("bar_start")]
    )
    bar_window = Window.partitionBy("series_id", "bar_minutes").orderBy("bar_start")
    previous_close = lag("closing.price").over(bar_window)
    true_range = greatest("high", previous_close) - least("low", previous_close)
    return bars.select(
        "series_id",
        "bar_minutes",
        "bar_start",
        *bar_output_columns(),
        true_range.alias("true_range"),
    )


def resample_to_minutes(ticks: DataFrame, max_age_minutes: int = 5) -> DataFrame:
    """Forward-fill each series onto whole minutes while its latest tick is under the max age."""

    def add_next_ts(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_ts", lead("ts").over(window))

    floor = col("floor")
    first_minute = when(floor == col("ts"), floor).otherwise(
        floor + minutes_interval(1)
    )
    grid_minutes = array(
        *(
            col("first_minute") + minutes_interval(offset)
            for offset in range(max_age_minutes)
        )
    )
    return (
        get_positive_ticks(ticks)
        .sliding(add_next_ts, after=1)
        .rows.withColumn("floor", floor_to_minutes("ts"))
        .withColumn("first_minute", first_minute)
        .withColumn("grid_ts", explode(grid_minutes))
        .where("next_ts IS NULL OR grid_ts < next_ts")
        .select(
            "series_id",
            "grid_ts",
            col("seq").alias("source_seq"),
            "price",
            seconds_between("ts", "grid_ts").alias("age_seconds"),
        )
    )
