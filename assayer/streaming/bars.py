"""Aggregate streaming ticks into OHLC bars, using a separate watermark for each series.

Spark's watermark is global across keys, so a fast feed would make a slow feed's ticks look late.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from assayer.functions.clock import to_local_date, minutes_interval, seconds
from assayer.functions.numeric import is_positive
from assayer.operators.bars import bar_output_columns, merge_bars, one_tick_bars
from assayer.sources.scratch import cached
from assayer.sources.stored_table import UpsertTable
from assayer.streaming.micro_batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)
from assayer.timelines import Timeline, highest
from assayer.timelines.timeline import ARRIVAL_ORDER

_TICK_TYPE = "struct<ts: timestamp_ntz, seq: bigint, price: double>"
_OPEN_BARS_SCHEMA = (
    f"series_id bigint, bar_start timestamp_ntz, opening {_TICK_TYPE}, high double, low double, "
    f"closing {_TICK_TYPE}, tick_count bigint, last_seq bigint"
)
_TABLE_SCHEMA = (
    "series_id bigint, bar_start timestamp_ntz, open_price double, high double, low double, "
    "close_price double, tick_count bigint, batch bigint, day date"
)


def start_bars(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    bar_minutes: int = 5,
    lateness_seconds: int = 600,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert bars into the output table as ticks arrive.

    The state holds only the bars that are still open. These always include the series' latest ts
    and latest accepted seq, which are used to detect late and duplicate ticks.
    """
    allowed_lateness = seconds(lateness_seconds)

    def process_batch(batch: MicroBatch) -> None:
        high_water_marks = batch.state.groupBy("series_id").agg(
            F.max("last_seq").alias("stored_seq"),
            F.max("closing.ts").alias("stored_ts"),
        )
        valid_ticks = (
            Timeline.of(batch.rows.where(is_positive("price")), order=ARRIVAL_ORDER)
            .sized_by(batch.rows)
            .distinct()
            .join(high_water_marks, "left")
            .where("stored_seq IS NULL OR seq > stored_seq")
            .running(seen_ts=highest("ts"))
            .rows.where(
                col("ts") >= greatest("seen_ts", "stored_ts") - allowed_lateness
            )
        )
        partial_bars = one_tick_bars(valid_ticks, bar_minutes).withColumn(
            "is_new", lit(True)
        )
        bars = merge_bars(
            partial_bars.unionByName(batch.state.withColumn("is_new", lit(False))),
            ["series_id", "bar_start"],
            F.max("is_new").alias("changed"),
        )
        with cached(bars):
            day = to_local_date("bar_start").alias("day")
            changed_bars = bars.where("changed").select(
                "series_id", "bar_start", *bar_output_columns(), day
            )
            batch.upsert(bars_table(spark, output), changed_bars)
            watermark = (
                F.max("closing.ts").over(Window.partitionBy("series_id"))
                - allowed_lateness
            )
            flagged_bars = bars.withColumn(
                "is_open", col("bar_start") + minutes_interval(bar_minutes) > watermark
            )
            batch.save_state(flagged_bars.where("is_open").drop("is_open", "changed"))

    ticks = pace.read(spark, source, "ticks")
    return start_foreach_batch(
        ticks, process_batch, _OPEN_BARS_SCHEMA, output, checkpoint, pace
    )


def bars_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of `start_bars`."""
    return UpsertTable(
        spark, output, _TABLE_SCHEMA, ("series_id", "bar_start"), ("batch",), ("day",)
    )


def read_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of each bar, including bars that are still open."""
    return bars_table(spark, output).read().drop("batch", "day")
