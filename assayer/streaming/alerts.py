"""Streaming alerts for index feed outages and gold token premiums or discounts to the metal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from assayer.formats import GOLD_PER_GRAM, TOKEN_KEYS, IndexRate, QuoteKeys
from assayer.functions.clock import as_utc, floor_to_minutes
from assayer.functions.columns import make_struct
from assayer.operators import index_prices
from assayer.operators.cross_source import gold_quotes, metal_prices
from assayer.sources.scratch import cached
from assayer.sources.stored_table import UpsertTable
from assayer.streaming.micro_batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_appended,
    with_batch_version,
    start_foreach_batch,
)
from assayer.timelines import Timeline, highest, total
from assayer.timelines.timeline import ARRIVAL_ORDER

# Inclusive range of token-to-metal price ratios that do not trigger an alert.
FAIR_PREMIUM_BOUNDS = (0.995, 1.005)

_MINUTE_KEYS = ("series_id", "minute_start")
_READING_TYPE = "struct<ts: timestamp_ntz, seq: bigint, price: double>"


def start_outage_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    down_after: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
    rate: IndexRate = GOLD_PER_GRAM,
) -> StreamingQuery:
    """Append 'down' after `down_after` consecutive failed index polls, and 'up' on recovery."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(_with_failure_streaks(batch.rows, batch.state, rate)) as polls:
            is_outage_start = col("streak") == down_after
            is_recovery = (col("streak") == 0) & (col("streak_before") >= down_after)
            alerts = polls.where(is_outage_start | is_recovery).select(
                *("series_id", "seq", "ts"),
                when(is_outage_start, "down").otherwise("up").alias("alert"),
                greatest("streak", "streak_before").alias("failures"),
            )
            batch.append(output, alerts.write.parquet)
            by_series = (
                polls.select(batch.state.columns)
                .unionByName(batch.state)
                .groupBy("series_id")
            )
            batch.save_state(
                by_series.agg(
                    F.max("seq").alias("seq"), max_by("streak", "seq").alias("streak")
                )
            )

    polls = pace.read(spark, source, "index_polls")
    state_schema = "series_id bigint, seq bigint, streak bigint"
    return start_foreach_batch(
        polls, process_batch, state_schema, output, checkpoint, pace
    )


def read_outage_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts written by `start_outage_alerts`."""
    schema = (
        "series_id bigint, seq bigint, ts timestamp_ntz, alert string, failures bigint"
    )
    return read_appended(spark, output, schema)


def _with_failure_streaks(
    polls: DataFrame, state: DataFrame, rate: IndexRate
) -> DataFrame:
    """Return unprocessed polls with the consecutive failure count before and after each one."""
    is_failure = col("is_fallback")
    decoded = index_prices.decode(polls, rate).select(
        "series_id", "seq", "ts", "is_fallback"
    )
    numbered = (
        Timeline.of(decoded, order=ARRIVAL_ORDER, measured_on=polls)
        .join(
            state.select("series_id", struct("seq", "streak").alias("stored")), "left"
        )
        .where("stored IS NULL OR seq > stored.seq")
        .distinct()
        .running(place=total(lit(1)))
        .running(last_good=highest(when(~is_failure, col("place"))).before())
    )
    streak_before = (
        col("place") - 1 - coalesce("last_good", -col("stored.streak"), lit(0))
    )
    return numbered.rows.select(
        *("series_id", "seq", "ts"),
        streak_before.alias("streak_before"),
        when(is_failure, streak_before + 1).otherwise(0).alias("streak"),
    )


def start_premium_alerts(
    spark: SparkSession,
    quote_source: str,
    index_source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    keys: QuoteKeys = TOKEN_KEYS,
    rate: IndexRate = GOLD_PER_GRAM,
) -> StreamingQuery:
    """Maintain a table of the minutes when a feed's gold token is rich or cheap against its index.

    Arbitrarily late rows can still update or retract an alert. A watermark cannot support that,
    so each minute's latest readings are stored in a table partitioned by hour instead of Spark's
    state store. Each batch scans only the affected partitions and reads only its own minutes.
    """

    def to_readings(df: DataFrame, price_col: str, side: str) -> DataFrame:
        reading = make_struct(ts="ts", seq="seq", price=price_col).alias(side)
        return df.select(
            "series_id", floor_to_minutes("ts").alias("minute_start"), reading
        )

    quotes_df = gold_quotes(pace.read(spark, quote_source, "quote_polls"), keys)
    token_df = to_readings(quotes_df, "kau_usd", "token")
    metal_df = metal_prices(pace.read(spark, index_source, "index_polls"), rate)
    readings = token_df.unionByName(
        to_readings(metal_df, "index_price", "metal"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table = _readings_table(
            batch_df.sparkSession, f"{checkpoint}/readings"
        )
        with cached(_get_last_readings(batch_df)) as new_df:
            history_df = readings_table.history_near(new_df, "minute_no").where(
                col("batch") < batch_id
            )
            old_df = _get_last_readings(
                history_df.join(new_df, list(_MINUTE_KEYS), "left_semi")
            )
            premium_alerts_table(spark, output).upsert(
                with_batch_version(_compute_alert_changes(new_df, old_df), batch_id)
            )
            readings_table.upsert(with_batch_version(new_df, batch_id))

    return pace.writer(readings, output, checkpoint).foreachBatch(process_batch).start()


def premium_alerts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of `start_premium_alerts`. A null stance marks a retracted alert."""
    schema = (
        "series_id bigint, minute_start timestamp_ntz, kau_usd double, index_price double, "
        "premium_factor double, stance string, batch bigint"
    )
    return UpsertTable(spark, output, schema, _MINUTE_KEYS, version=("batch",))


def read_premium_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the premium alerts that have not been retracted."""
    return (
        premium_alerts_table(spark, output)
        .read()
        .where("stance IS NOT NULL")
        .drop("batch")
    )


def _readings_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        f"series_id bigint, minute_start timestamp_ntz, token {_READING_TYPE}, metal {_READING_TYPE}, "
        "batch bigint, minute_no bigint, hour_no bigint"
    )
    return UpsertTable(
        spark, path, schema, (*_MINUTE_KEYS, "batch"), partition_by=("hour_no",)
    )


def _get_last_readings(readings: DataFrame) -> DataFrame:
    """Return the latest readings per series and minute, with the epoch minute and epoch hour."""
    latest_aggs = (F.max(side).alias(side) for side in ("token", "metal"))
    epoch_seconds = unix_seconds(as_utc("minute_start"))
    epoch_cols = {
        "minute_no": floor(epoch_seconds / 60),
        "hour_no": floor(epoch_seconds / 3600),
    }
    return readings.groupBy(*_MINUTE_KEYS).agg(*latest_aggs).withColumns(epoch_cols)


def _compute_alert_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the updated minutes that trigger an alert now or did before this batch."""
    previous_df = old_df.select(
        *_MINUTE_KEYS,
        make_struct(token="token", metal="metal", stance=_classify_premium()).alias(
            "old"
        ),
    )
    merged_df = new_df.join(previous_df, list(_MINUTE_KEYS), "left").withColumns(
        {side: greatest(side, f"old.{side}") for side in ("token", "metal")}
    )
    return merged_df.where(
        coalesce(_classify_premium(), "old.stance").isNotNull()
    ).select(
        *_MINUTE_KEYS,
        col("token.price").alias("kau_usd"),
        col("metal.price").alias("index_price"),
        _premium().alias("premium_factor"),
        _classify_premium().alias("stance"),
    )


def _premium() -> Column:
    return try_divide("token.price", "metal.price")


def _classify_premium() -> Column:
    low, high = FAIR_PREMIUM_BOUNDS
    return when(_premium() > high, "rich").when(_premium() < low, "cheap")
