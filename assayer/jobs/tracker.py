"""Tracker jobs that derive prices, signals, paper trades and a portfolio log from index polls."""

from pyspark.sql import DataFrame, SparkSession

from assayer.formats import GOLD_PER_GRAM, IndexRate
from assayer.operators import ledger
from assayer.operators.index_prices import build_price_timeline
from assayer.operators.indicators import with_signals
from assayer.sources.json_lines import ALERT_LOG, FILL_LOG, PORTFOLIO_LOG, WATCH_LOG
from assayer.sources.scratch import cached
from assayer.sources.tables import read_table
from assayer.strategy import BREAKOUT, Strategy


def watch_portfolios(
    spark: SparkSession,
    polls_path: str,
    accounts_path: str,
    log_folder: str,
    strategy: Strategy = BREAKOUT,
    rate: IndexRate = GOLD_PER_GRAM,
) -> DataFrame:
    """Log each account's value at every poll without trading, then read and return the log."""
    polls, accounts = _read_inputs(spark, polls_path, accounts_path)
    prices = build_price_timeline(ledger.filter_traded_series(polls, accounts), rate)
    signals = with_signals(prices, strategy.watch_only())
    ticks = ledger.build_untraded_ticks(
        signals, ledger.get_opening_balances(accounts, strategy)
    )
    WATCH_LOG.append(ledger.build_portfolio_log(ticks, "is_fallback"), log_folder)
    return WATCH_LOG.read(spark, log_folder)


def trade_portfolios(
    spark: SparkSession,
    polls_path: str,
    accounts_path: str,
    output_folder: str,
    strategy: Strategy = BREAKOUT,
    rate: IndexRate = GOLD_PER_GRAM,
) -> DataFrame:
    """Paper-trade each signal, append to alerts/, fills/ and log/, and return the portfolio log."""
    polls, accounts = _read_inputs(spark, polls_path, accounts_path)
    signals = with_signals(build_price_timeline(polls, rate), strategy)
    with cached(signals.rows):
        ALERT_LOG.append(
            signals.rows.where("signal IS NOT NULL"), f"{output_folder}/alerts"
        )
        ticks = ledger.fan_out_by_account(
            signals, ledger.get_opening_balances(accounts, strategy)
        )
        fills = ledger.compute_fills(ticks)
        with cached(fills.rows):
            FILL_LOG.append(fills.rows, f"{output_folder}/fills")
            log_df = ledger.build_portfolio_log(
                ledger.forward_fill_balances(ticks, fills)
            )
            PORTFOLIO_LOG.append(log_df, f"{output_folder}/log")
    return PORTFOLIO_LOG.read(spark, f"{output_folder}/log")


def _read_inputs(
    spark: SparkSession, polls_path: str, accounts_path: str
) -> tuple[DataFrame, DataFrame]:
    polls = read_table(spark, polls_path, "index_polls")
    return polls, read_table(spark, accounts_path, "accounts")
