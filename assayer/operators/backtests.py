"""Backtest a table of candidate strategy settings against every series."""

import logging
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lag, lit, posexplode

from assayer.functions.clock import to_local_date
from assayer.functions.trading import portfolio_value
from assayer.operators import indicators, ledger
from assayer.operators.statements import get_closing_prices
from assayer.operators.ticks import get_finite_ticks
from assayer.sources.scratch import new_scratch_path
from assayer.strategy import BREAKOUT, Strategy

_log = logging.getLogger(__name__)

# Number of settings evaluated per pass over the ticks. Each is inlined in the plan as literals.
SETTINGS_PER_PASS = 32

# Scores within this tolerance of the best are treated as ties.
SCORE_TOLERANCE = 0.0001


def iter_valid_settings(settings: DataFrame) -> Iterator[tuple[int, Strategy]]:
    """Yield the valid settings one partition at a time, logging why any others are rejected."""
    for row in settings.toLocalIterator():
        params = row.asDict()
        setting_id = params.pop("setting_id")
        try:
            strategy = Strategy(**params)
        except ValueError as exc:
            _log.warning("setting %d is refused: %s", setting_id, exc)
        else:
            yield setting_id, strategy


def run_parameter_sweep(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Return trade counts and closing balances per valid setting over each series' full history."""
    return _scores(ticks, settings).select(
        "setting_id", "series_id", "buys", "sells", "cash", "units", "final_value"
    )


def run_walk_forward(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Select each series' best setting on one day, and evaluate it on the series' next day.

    Each day is backtested independently, with no price history and the default balances.
    """
    setting_window = Window.partitionBy("series_id", "setting_id").orderBy("day")
    lag_columns = {"trained_on": lag("day"), "train_value": lag("final_value")}
    day_window = Window.partitionBy("series_id", "day")
    hold_value = portfolio_value(
        lit(BREAKOUT.opening_cash), lit(BREAKOUT.opening_units), "closing_price"
    )
    return (
        _scores(ticks, settings, day=to_local_date("ts"))
        .withColumns(
            {name: value.over(setting_window) for name, value in lag_columns.items()}
        )
        .withColumn("best", F.max("train_value").over(day_window))
        .where(col("train_value") >= col("best") - SCORE_TOLERANCE)
        .withColumn("choice", F.min("setting_id").over(day_window))
        .where(col("setting_id") == col("choice"))
        .select(
            *("series_id", "day", "trained_on", "setting_id", "train_value"),
            col("final_value").alias("test_value"),
            hold_value.alias("hold_value"),
        )
    )


def _scores(ticks: DataFrame, settings: DataFrame, **per: Column) -> DataFrame:
    """Run one backtest per setting, series and `per` group, including those with no trades.

    Every batch but the last is materialized to Parquet, so that the query plan does not grow with
    the number of settings.
    """
    spark = ticks.sparkSession
    batches = map(dict, batched(iter_valid_settings(settings), SETTINGS_PER_PASS))
    current_batch = next(batches, {})
    scratch_path = None
    for next_batch in batches:
        scratch_path = scratch_path or new_scratch_path(spark, "scores")
        _score_strategies(ticks, current_batch, per).write.mode("append").parquet(
            scratch_path
        )
        current_batch = next_batch
    scores = _score_strategies(ticks, current_batch, per)
    if scratch_path is None:
        return scores
    return scores.unionByName(spark.read.schema(scores.schema).parquet(scratch_path))


def _score_strategies(
    ticks: DataFrame, strategies: dict[int, Strategy], per: dict[str, Column]
) -> DataFrame:
    setting_ids = array(*map(lit, strategies)).cast("array<bigint>")
    closing_prices = get_closing_prices(
        ticks, *(value.alias(name) for name, value in per.items())
    )
    defaults = {
        "buys": lit(0).cast("long"),
        "sells": lit(0).cast("long"),
        "cash": lit(BREAKOUT.opening_cash),
        "units": lit(BREAKOUT.opening_units),
    }
    scores = closing_prices.withColumn("setting_id", explode(setting_ids))
    if strategies:
        closing_balances = _simulate_trades(ticks, strategies, per)
        scores = scores.join(
            closing_balances, ["series_id", *per, "setting_id"], "left"
        )
        defaults = {name: coalesce(name, value) for name, value in defaults.items()}
    final_value = portfolio_value("cash", "units", "closing_price")
    return scores.withColumns(defaults).withColumn("final_value", final_value)


def _simulate_trades(
    ticks: DataFrame, strategies: dict[int, Strategy], per: dict[str, Column]
) -> DataFrame:
    """Simulate all settings with one shuffle and sort of the ticks, fanning out only the signals."""

    def add_window_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        return indicators.with_window_aggregates(df, window, strategies.values())

    warmup = max(strategy.warmup for strategy in strategies.values())
    windowed = (
        get_finite_ticks(ticks)
        .with_columns(**per)
        .per(*per)
        .sliding(add_window_aggregates, before=warmup)
    )
    # Project each signal as a separate column to keep the generated code small enough to compile.
    signal_columns = {
        f"side_{i}": indicators.signal(strategy)
        for i, strategy in enumerate(strategies.values())
    }
    signals = (
        windowed.rows.withColumns(signal_columns)
        .select("*", posexplode(array(*signal_columns)).alias("at", "signal"))
        .where("signal IS NOT NULL")
    )

    def get_setting_value(values: Iterable[Column]) -> Column:
        return array(*values)[col("at")]

    orders = windowed.with_rows(signals).with_columns(
        setting_id=get_setting_value(map(lit, strategies)).cast("long"),
        atr=get_setting_value(map(indicators.atr, strategies.values())),
        risk=get_setting_value(lit(strategy.risk) for strategy in strategies.values()),
        cash=lit(BREAKOUT.opening_cash),
        units=lit(BREAKOUT.opening_units),
    )
    return ledger.compute_closing_balances(orders.per("setting_id"))
