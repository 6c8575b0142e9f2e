"""Asset-level aggregations across feeds: consensus prices, correlations and top movers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    lag,
    ln,
    posexplode,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from assayer.functions.clock import to_local_date, floor_to_minutes, minutes_interval
from assayer.functions.columns import last_by_time
from assayer.functions.numeric import is_positive
from assayer.operators.ticks import get_positive_ticks
from assayer.timelines.cuts import keys_fit_one_task
from assayer.timelines.medians import with_median

ASSET_MINUTE_KEYS = ("asset", "minute_start")

_MIN_CORRELATION_SAMPLES = 3


def votes(ticks: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each listed feed's last positive price per minute, so feeds are weighted equally."""
    return (
        ticks.where(is_positive("price"))
        .groupBy("series_id", floor_to_minutes("ts").alias("minute_start"))
        .agg(last_by_time("price").alias("vote"))
        .join(feeds.select("series_id", "asset"), "series_id")
    )


def has_few_feeds_per_asset(feeds: DataFrame) -> bool:
    """Check whether each asset's votes per minute, bounded by its feed count, fit in one task."""
    return keys_fit_one_task(feeds, ["asset"])


def consensus(ticks: DataFrame, feeds: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the median, low and high vote per asset and minute, and count outliers beyond `tolerance`."""
    median_price = col("consensus")
    return (
        with_median(
            votes(ticks, feeds),
            ASSET_MINUTE_KEYS,
            "vote",
            "consensus",
            has_few_feeds_per_asset(feeds),
        )
        .groupBy(*ASSET_MINUTE_KEYS)
        .agg(
            count("*").alias("feed_count"),
            F.max(median_price).alias("consensus"),
            F.min("vote").alias("low"),
            F.max("vote").alias("high"),
            count_if(
                F.abs(col("vote") - median_price) > tolerance * median_price
            ).alias("outliers"),
        )
    )


def correlations(ticks: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the daily Pearson correlation of one-minute consensus log returns per asset pair.

    The output is inherently pairwise, but pairs are generated only after the ticks have been
    aggregated to one return per asset and minute.
    """
    asset_window = Window.partitionBy("asset").orderBy("minute_start")
    is_consecutive = lag("minute_start").over(asset_window) == col(
        "minute_start"
    ) - minutes_interval(1)
    log_return = ln(col("consensus") / lag("consensus").over(asset_window))
    returns_by_minute = (
        consensus(ticks, feeds)
        .withColumn("change", when(is_consecutive, log_return))
        .where("change IS NOT NULL")
        .groupBy("minute_start")
        .agg(sort_array(collect_list(struct("asset", "change"))).alias("returns"))
    )
    pairs = returns_by_minute.select(
        "*", posexplode("returns").alias("place", "a")
    ).withColumn("b", explode(F.slice("returns", col("place") + 2, size("returns"))))
    return_a = col("a.change")
    return_b = col("b.change")
    is_defined = (
        (count("*") >= _MIN_CORRELATION_SAMPLES)
        & (F.min(return_a) < F.max(return_a))
        & (F.min(return_b) < F.max(return_b))
    )
    pearson = try_divide(
        covar_pop(return_a, return_b), stddev_pop(return_a) * stddev_pop(return_b)
    )
    return pairs.groupBy(
        to_local_date("minute_start").alias("day"),
        col("a.asset").alias("asset_a"),
        col("b.asset").alias("asset_b"),
    ).agg(count("*").alias("samples"), when(is_defined, pearson).alias("correlation"))


def find_top_movers(
    ticks: DataFrame, feeds: DataFrame, top_n: int = 10, min_ticks: int = 15
) -> DataFrame:
    """Return the `top_n` feeds with the largest high-to-low price ratio per asset and day."""
    rank_window = Window.partitionBy("asset", "day").orderBy(
        desc("range_factor"), "series_id"
    )
    return (
        get_positive_ticks(ticks, is_read_once=True)
        .rows.groupBy("series_id", to_local_date("ts").alias("day"))
        .agg(
            count("*").alias("tick_count"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .where(col("tick_count") >= min_ticks)
        .join(feeds.select("series_id", "asset"), "series_id")
        .withColumn("range_factor", col("high") / col("low"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "asset",
            "day",
            "place",
            "series_id",
            "tick_count",
            "low",
            "high",
            "range_factor",
        )
    )
