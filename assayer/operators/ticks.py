"""Filter and deduplicate ticks for analysis, and enrich them with metadata from `feeds`."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lit, when

from assayer.functions.numeric import is_finite, is_positive
from assayer.strategy import HISTORY_LIMIT
from assayer.timelines import Timeline, highest
from assayer.timelines.timeline import ARRIVAL_ORDER

TICK_COLUMNS = ("series_id", "seq", "ts", "price")


def get_finite_ticks(ticks: DataFrame, is_read_once: bool = False) -> Timeline:
    """Return deduplicated ticks with a finite price (even zero or negative), ordered by (ts, seq)."""
    valid_ticks = Timeline.of(
        ticks.where(is_finite("price")), is_read_once=is_read_once
    )
    return valid_ticks.sized_by(ticks).distinct()


def get_positive_ticks(ticks: DataFrame, is_read_once: bool = False) -> Timeline:
    """Return deduplicated ticks with a finite, positive price, ordered by (ts, seq)."""
    valid_ticks = Timeline.of(
        ticks.where(is_positive("price")), is_read_once=is_read_once
    )
    return valid_ticks.sized_by(ticks).distinct()


def with_lagged_price(ticks: DataFrame, offset: int) -> Timeline:
    """Return positive ticks with the price (`earlier`) and ts (`since`) lagged by `offset` ticks."""

    def with_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "earlier": lag("price", offset).over(window),
                "since": lag("ts", offset).over(window),
            }
        )

    return (
        get_positive_ticks(ticks)
        .sliding(with_lag_columns, before=offset)
        .where("earlier IS NOT NULL")
    )


def build_arrival_timeline(ticks: DataFrame) -> Timeline:
    """Return deduplicated ticks ordered by seq, with each tick's occurrence count in `copies`.

    Among ticks with a finite price, `is_late` flags those that arrived after one with a later ts.
    """
    valid_ts = when(is_finite("price"), col("ts"))
    deduplicated = Timeline.of(ticks, order=ARRIVAL_ORDER).distinct(copies="copies")
    with_max_ts = deduplicated.running(seen_ts=highest(valid_ts))
    is_late = coalesce(valid_ts < col("seen_ts"), lit(False))
    return with_max_ts.select("ts", "price", "copies", is_late.alias("is_late"))


def get_recent_history(ticks: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return the latest `limit` finite prices of each series, with `age` 0 for the most recent."""
    return (
        get_finite_ticks(ticks, is_read_once=True)
        .last(limit)
        .select(*TICK_COLUMNS, "age")
    )


def coalesce_to_unknown(col_name: str) -> Column:
    """Default a left-joined feed attribute to 'unknown' if it is null or the feed is unmatched."""
    return coalesce(col(col_name), lit("unknown")).alias(col_name)


def with_asset(timeline: Timeline, feeds: DataFrame) -> Timeline:
    """Add each series' asset, defaulting to 'unknown' for series missing from `feeds`."""
    joined = timeline.join(feeds.select("series_id", "asset"), "left")
    return joined.with_columns(asset=coalesce_to_unknown("asset"))
