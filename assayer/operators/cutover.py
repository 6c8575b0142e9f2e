"""Migrate from single-machine trackers: recover their state from logs and resume trading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
    when,
)

from assayer.functions.clock import minutes_interval
from assayer.operators import ledger
from assayer.operators.audits import assign_run_numbers
from assayer.operators.indicators import with_signals
from assayer.strategy import BREAKOUT, HISTORY_LIMIT, Strategy
from assayer.timelines import Timeline

RECOVERED_STATE_SCHEMA = (
    "account_id bigint, series_id bigint, cash double, units double, "
    "recent_prices array<double>, handover_at timestamp_ntz"
)


def recover_account_states(
    lines: DataFrame, accounts: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Recover the state of each account in `accounts` as of its last valid log line.

    The result follows `RECOVERED_STATE_SCHEMA`. `recent_prices` covers only the last run, oldest
    first, and `handover_at` is in UTC.
    """
    recent_lines = assign_run_numbers(lines).last(HISTORY_LIMIT).groupBy("account_id")
    log_tails = recent_lines.agg(
        F.min(struct("age", "run_no", "c1usd", "kau_grams", "timestamp")).alias("last"),
        sort_array(collect_list(struct("line_no", "run_no", "kau_price"))).alias(
            "lines"
        ),
    )
    last_run = F.filter("lines", lambda line: line.run_no == col("last.run_no"))
    utc_offset = minutes_interval(coalesce("utc_offset_minutes", lit(0)))
    return (
        log_tails.join(accounts.select("account_id", "series_id"), "account_id")
        .join(feeds.select("series_id", "utc_offset_minutes"), "series_id", "left")
        .select(
            "account_id",
            "series_id",
            col("last.c1usd").alias("cash"),
            col("last.kau_grams").alias("units"),
            last_run["kau_price"].alias("recent_prices"),
            (col("last.timestamp") - utc_offset).alias("handover_at"),
        )
    )


def find_rejected_logs(
    lines: DataFrame, accounts: DataFrame, states: DataFrame
) -> DataFrame:
    """Return (account_id, reason) for each log from which no state was recovered."""
    reason = when(isnull("series_id"), "the account is not listed")
    return (
        lines.select("account_id")
        .distinct()
        .join(states, "account_id", "anti")
        .join(accounts, "account_id", "left")
        .select("account_id", reason.otherwise("no line is valid").alias("reason"))
    )


def resume_portfolio_log(
    states: DataFrame,
    prices: Timeline,
    accounts: DataFrame,
    strategy: Strategy = BREAKOUT,
) -> DataFrame:
    """Build the portfolio log for the prices after each account's `handover_at`.

    Indicators are computed per account, because accounts on the same series have different price
    histories.
    """
    account_risks = ledger.get_opening_balances(accounts, strategy).select(
        "account_id", "risk"
    )
    opening_balances = states.drop("recent_prices").join(account_risks, "account_id")
    warmup_prices = posexplode(F.slice(reverse("recent_prices"), 1, strategy.warmup))
    history = states.select(
        "series_id", "account_id", "handover_at", warmup_prices.alias("age", "price")
    )
    history = history.withColumns(
        {"ts": col("handover_at"), "seq": -col("age").cast("long")}
    )
    is_after_handover = col("ts") > col("handover_at")
    resumed = (
        prices.fan_out(opening_balances, "account_id")
        .where(is_after_handover)
        .including(history)
        .pinned()
    )
    ticks = with_signals(resumed, strategy).where(is_after_handover).pinned()
    return ledger.build_portfolio_log(
        ledger.forward_fill_balances(ticks, ledger.compute_fills(ticks).pinned())
    )
