"""Order, ledger and account reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import books, exit_ledger, ledger, orders, risk, statements
from assayer.sources.json_lines import PORTFOLIO_LOG
from assayer.sources.scratch import new_scratch_path
from assayer.sources.tables import Tables
from assayer.timelines import Timeline


def position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested quantity of each independent order, or null if it is malformed."""
    sized_orders_df = orders.size_orders(Tables(spark, data_dir)["order_requests"])
    return sized_orders_df.select("account_id", "seq", "signal", "wanted")


def order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each independent order by risk, then fill, cap or reject it."""
    return orders.filled(Tables(spark, data_dir)["order_requests"])


def buy_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy order fills, capped by available cash."""
    return orders.filled(
        Tables(spark, data_dir)["order_requests"].where("signal = 'BUY'")
    )


def sell_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell order fills, capped by the units held."""
    return orders.filled(
        Tables(spark, data_dir)["order_requests"].where("signal = 'SELL'")
    )


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's fills, sizing each from the balances after the previous fill."""
    return ledger.fills(*_load_signals_and_balances(spark, data_dir)).rows.select(
        *ledger.FILL_COLUMNS
    )


def portfolio_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balances and portfolio value at every tick of its series."""
    return ledger.build_portfolio_log(
        ledger.build_account_ticks(*_load_signals_and_balances(spark, data_dir))
    )


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's pre-trade holding value and portfolio value at every tick."""
    return portfolio_log(spark, data_dir).select(
        "account_id",
        "seq",
        "timestamp",
        "kau_price",
        "holding_value",
        "portfolio_value",
    )


def write_portfolio_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tick-level portfolio log as gzipped JSON Lines and read it back."""
    output_path = new_scratch_path(spark, "portfolio-log")
    PORTFOLIO_LOG.append(portfolio_log(spark, data_dir), output_path, compressed=True)
    return PORTFOLIO_LOG.read(spark, output_path)


def ledger_with_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fills for signal entries and their stop-loss, take-profit or trailing-stop exits."""
    tables = Tables(spark, data_dir)
    return exit_ledger.build_ledger_with_exits(tables["ticks"], tables["accounts"])


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's closing balances, performance versus buy-and-hold and max drawdown."""
    tables = Tables(spark, data_dir)
    return statements.compute_performance(tables["ticks"], tables["accounts"])


def daily_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades, turnover, closing balances and closing value per account and day."""
    tables = Tables(spark, data_dir)
    return statements.build_daily_statements(tables["ticks"], tables["accounts"])


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's units sold, proceeds and FIFO cost basis."""
    tables = Tables(spark, data_dir)
    return statements.realized_gains(tables["ticks"], tables["accounts"])


def asset_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate end-of-day cash, units and market value per asset across all accounts."""
    tables = Tables(spark, data_dir)
    return statements.compute_asset_exposure(
        tables["ticks"], tables["accounts"], tables["feeds"]
    )


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% historical value at risk of each opening holding over a 60-tick horizon."""
    tables = Tables(spark, data_dir)
    return risk.value_at_risk(tables["ticks"], tables["accounts"])


def execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each account's buy and sell volume the order books could have filled."""
    snapshots_df = Tables(spark, data_dir)["book_snapshots"]
    return books.compute_execution_costs(
        *_load_signals_and_balances(spark, data_dir), snapshots_df
    )


def _load_signals_and_balances(
    spark: SparkSession, data_dir: str
) -> tuple[Timeline, DataFrame]:
    tables = Tables(spark, data_dir)
    accounts_df = tables["accounts"]
    return ledger.compute_traded_signals(
        tables["ticks"], accounts_df
    ), ledger.get_opening_balances(accounts_df)
