"""Streaming jobs that collect ratio history and maintain the latest quote for each feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from assayer.formats import TOKEN_KEYS, QuoteKeys
from assayer.operators import quotes
from assayer.sources import json_lines
from assayer.sources.stored_table import UpsertTable
from assayer.streaming.micro_batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    with_batch_version,
)

_LATEST_SCHEMA = (
    "series_id bigint, last_seq bigint, last_ts timestamp_ntz, last_ok boolean, "
    "quote_ts timestamp_ntz, kvt_usd double, kau_usd double, kag_usd double, "
    "kvt_kau_ratio double, kvt_kag_ratio double, batch bigint"
)


def start_ratio_history(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    keys: QuoteKeys = TOKEN_KEYS,
) -> StreamingQuery:
    """Append exactly one ratio history line per incoming quote response."""
    history_df = quotes.ratio_history(pace.read(spark, source, "quote_polls"), keys)
    writer = pace.writer(json_lines.RATIO_HISTORY.lines(history_df), output, checkpoint)
    return writer.format("json").options(**json_lines.OPTIONS).start(output)


def start_latest_quotes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    keys: QuoteKeys = TOKEN_KEYS,
) -> StreamingQuery:
    """Maintain a table of the latest poll and latest complete quote for each feed.

    Both are max aggregates over (ts, seq), so late and duplicate responses have no effect, and
    partial aggregation reduces each task's rows to one per feed before the shuffle.
    """
    is_complete = expr("kvt > 0 AND kau > 0 AND kag > 0")
    latest_df = (
        quotes.decode(pace.read(spark, source, "quote_polls"), keys.entries)
        .groupBy("series_id")
        .agg(
            F.max(struct("ts", "seq", "outcome")).alias("poll"),
            F.max(when(is_complete, struct("ts", "seq", *quotes.TOKENS))).alias(
                "quote"
            ),
        )
        .select(
            "series_id",
            col("poll.seq").alias("last_seq"),
            col("poll.ts").alias("last_ts"),
            (col("poll.outcome") == "ok").alias("last_ok"),
            col("quote.ts").alias("quote_ts"),
            *(col("quote")[token].alias(f"{token}_usd") for token in quotes.TOKENS),
            *(
                (col("quote.kvt") / col("quote")[metal]).alias(f"{pair}_ratio")
                for pair, metal in quotes.PAIRS.items()
            ),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_quotes_table(batch_df.sparkSession, output).upsert(
            with_batch_version(batch_df, batch_id)
        )

    return (
        pace.writer(latest_df, output, checkpoint)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def latest_quotes_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of `start_latest_quotes`. Each batch adds a row per feed in it."""
    return UpsertTable(
        spark, output, _LATEST_SCHEMA, ("series_id",), version=("batch",)
    )


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """Read the current row for each feed from the latest quotes table."""
    return latest_quotes_table(spark, output).read().drop("batch")
