"""Streaming job for the portfolio tracker."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayer.operators import ledger
from assayer.operators.account_state import STATE_SCHEMA, IncrementalBatch
from assayer.sources.json_lines import PORTFOLIO_LOG
from assayer.sources.scratch import cached
from assayer.sources.tables import read_table
from assayer.strategy import BREAKOUT, Strategy
from assayer.streaming.micro_batches import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    start_foreach_batch,
)


def start_portfolio_log(
    spark: SparkSession,
    source: str,
    accounts_path: str,
    output: str,
    checkpoint: str,
    strategy: Strategy = BREAKOUT,
    pace: TriggerConfig = AVAILABLE_NOW,
    compressed: bool = False,
) -> StreamingQuery:
    """Paper-trade incoming ticks, appending one JSON line per account and tick.

    Late and duplicate ticks are dropped. Balance state never expires. The accounts table is
    reloaded for every batch, so new accounts are picked up with their opening balances. Set
    `compressed` to write gzip files, which is useful for a large backlog.
    """

    def process_batch(batch: MicroBatch) -> None:
        accounts = read_table(batch.rows.sparkSession, accounts_path, "accounts")
        increment = IncrementalBatch(
            batch.state, batch.rows, accounts, strategy, by_arrival=True
        )
        with increment.held():
            ticks = ledger.fan_out_by_account(increment.signals, increment.balances)
            fills = ledger.compute_fills(ticks)
            with cached(fills.rows):
                log_df = ledger.build_portfolio_log(
                    ledger.forward_fill_balances(ticks, fills)
                )
                batch.append(
                    output, lambda path: PORTFOLIO_LOG.append(log_df, path, compressed)
                )
                batch.save_state(increment.next_state(fills.rows))

    tick_stream = pace.read(spark, source, "ticks")
    return start_foreach_batch(
        tick_stream, process_batch, STATE_SCHEMA, output, checkpoint, pace
    )
