"""Streaming trading signals: price breakouts and ratio crossovers.

Rows are processed in arrival order. A row with a duplicate seq, or a timestamp older than a
previous row of its series, produces no output and does not update the state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from assayer.formats import TOKEN_KEYS, QuoteKeys
from assayer.functions.numeric import is_finite
from assayer.operators import ratios
from assayer.operators.indicators import price_history_state, with_signals
from assayer.operators.ticks import TICK_COLUMNS
from assayer.sources.scratch import cached
from assayer.sources.tables import SCHEMAS
from assayer.strategy import BREAKOUT, Strategy
from assayer.streaming.micro_batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_appended,
    start_foreach_batch,
)
from assayer.timelines import latest
from assayer.timelines.memory import HISTORY_STATE_SCHEMA, HistoryState

_LOOKBACK_POLLS = ratios.SLOW_MA_POLLS - 1
_RATIO_HISTORY_STATE = HistoryState(
    "ratio", _LOOKBACK_POLLS, _LOOKBACK_POLLS, per=("pair",), carried=("side",)
)


def start_breakouts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    strategy: Strategy = BREAKOUT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each incoming tick with its ATR, RSI and signal."""
    history_state = price_history_state(strategy)

    def process_batch(batch: MicroBatch) -> None:
        valid_ticks = batch.rows.where(is_finite("price"))
        prices = history_state.resume_by_arrival(batch.state, valid_ticks, batch.rows)
        signals = with_signals(prices, strategy).where("is_new")
        with cached(signals.rows) as signals_df:
            batch.append(
                output,
                signals_df.select(*TICK_COLUMNS, "atr", "rsi", "signal").write.parquet,
            )
            batch.save_state(history_state.updated(batch.state, signals))

    ticks = pace.read(spark, source, "ticks")
    return start_foreach_batch(
        ticks,
        process_batch,
        f"series_id bigint, {HISTORY_STATE_SCHEMA}",
        output,
        checkpoint,
        pace,
    )


def read_breakouts(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written by `start_breakouts`."""
    return read_appended(
        spark, output, f"{SCHEMAS['ticks']}, atr double, rsi double, signal string"
    )


def start_crossovers(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    keys: QuoteKeys = TOKEN_KEYS,
) -> StreamingQuery:
    """Append moving-average crossovers for both ratios as quote responses arrive."""

    def process_batch(batch: MicroBatch) -> None:
        new_ratios = ratios.compute_pair_ratios(batch.rows, keys)
        timeline = _RATIO_HISTORY_STATE.resume_by_arrival(
            batch.state, new_ratios, batch.rows
        )
        # The stored history is too short to produce a signal, so its rows use the stored side.
        side = coalesce("signal", "side")
        signals = ratios.with_ma_signals(timeline).running(
            previous=latest(side).before(), side=latest(side)
        )
        with cached(signals.rows):
            crossovers = signals.rows.where("signal <> previous")
            batch.append(
                output, crossovers.select(*ratios.CROSSOVER_COLUMNS).write.parquet
            )
            batch.save_state(_RATIO_HISTORY_STATE.updated(batch.state, signals))

    polls = pace.read(spark, source, "quote_polls")
    state_schema = f"series_id bigint, pair string, {HISTORY_STATE_SCHEMA}, side string"
    return start_foreach_batch(
        polls, process_batch, state_schema, output, checkpoint, pace
    )


def read_crossovers(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written by `start_crossovers`."""
    schema = (
        "series_id bigint, pair string, seq bigint, ts timestamp_ntz, ratio double, "
        "fast_ma double, slow_ma double, signal string"
    )
    return read_appended(spark, output, schema)
