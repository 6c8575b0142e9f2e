"""Forecast the next period's ATR, improving on the current ATR as a baseline.

A single spike inflates the ATR for a whole period even if the market has not changed. The model
therefore adjusts the log ATR using features that are robust to spikes: the geometric mean move size
and the fraction of ticks with a price change, each over the period and over the series to date.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lag,
    lead,
    lit,
    ln,
    row_number,
    sqrt,
    when,
)

from assayer.functions.numeric import is_positive
from assayer.models.linear import LinearModel, fit_least_squares
from assayer.operators.ticks import get_finite_ticks
from assayer.strategy import BREAKOUT
from assayer.timelines import total

FEATURES = ("recent_size", "recent_activity", "usual_size", "usual_activity")


@dataclass(frozen=True)
class ForecastReport:
    """Root mean squared log errors on the test set. Errors are None if the test set is empty."""

    test_examples: int
    forecast_error: float | None
    current_atr_error: float | None


def examples(ticks: DataFrame, period: int = BREAKOUT.atr_period) -> DataFrame:
    """Return `FEATURES` for each tick with a positive ATR, plus `next_atr` and `next_ts` if known."""

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rowsBetween(1 - period, 0)
        abs_change = F.abs(col("price") - lag("price").over(window))
        return (
            df.withColumns({"move": abs_change, "known": row_number().over(window)})
            .withColumn("log_move", when(is_positive("move"), ln("move")))
            .withColumns(
                {
                    "atr": when(
                        col("known") > period, avg("move").over(trailing_window)
                    ),
                    "recent_log": avg("log_move").over(trailing_window),
                    "recent_moves": count("log_move").over(trailing_window),
                }
            )
            .withColumns(
                {
                    f"next_{name}": lead(name, period).over(window)
                    for name in ("atr", "ts")
                }
            )
        )

    tick_stats = (
        get_finite_ticks(ticks)
        .sliding(add_window_columns, before=period, after=period)
        .running(
            all_logs=total("log_move"),
            all_moves=total(when(col("log_move").isNotNull(), 1)),
            all_ticks=total(lit(1)),
        )
    )
    features = (
        col("recent_log") - ln("atr"),
        ln(col("recent_moves") / period),
        col("all_logs") / col("all_moves") - ln("atr"),
        ln(col("all_moves") / col("all_ticks")),
    )
    return tick_stats.rows.where(is_positive("atr")).select(
        *("series_id", "seq", "ts", "atr", "next_atr", "next_ts"),
        *(feature.alias(name) for feature, name in zip(features, FEATURES)),
    )


def has_label() -> Column:
    """Return a predicate for `examples` rows that have a valid label for training or testing."""
    return is_positive("next_atr")


def fit(train_df: DataFrame) -> LinearModel:
    """Regress log ATR growth on `FEATURES`. With no examples, the model predicts no change."""
    return fit_least_squares(train_df, FEATURES, ln("next_atr") - ln("atr"))


def apply(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add a finite, positive `forecast` of `next_atr` to `examples` output."""
    estimate = col("atr") * exp(model.score())
    valid_estimate = when(is_positive(estimate), estimate)
    return df.withColumn("forecast", valid_estimate.otherwise(col("atr")))


def report(predictions: DataFrame) -> ForecastReport:
    """Compute the error of the forecast and of the current-ATR baseline."""
    errors = (
        sqrt(avg((ln(name) - ln("next_atr")) ** 2)) for name in ("forecast", "atr")
    )
    return ForecastReport(*predictions.agg(count("*"), *errors).first())
