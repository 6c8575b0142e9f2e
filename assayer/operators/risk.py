"""Approximate quantiles of price moves, computed from mergeable per-partition sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from assayer.functions.clock import to_local_date
from assayer.functions.columns import last_by_time
from assayer.operators.ledger import get_opening_balances
from assayer.operators.ticks import with_asset, with_lagged_price

# The relative rank error of a quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

MOVE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_move_quantiles(ticks: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute approximate quantiles of absolute tick-to-tick returns per asset and day."""
    abs_return = F.abs(col("price") - col("earlier")) / col("earlier")
    percentiles = percentile_approx(
        abs_return, list(MOVE_QUANTILES.values()), SKETCH_ACCURACY
    )
    quantile_cols = (
        col("sketch")[i].alias(name) for i, name in enumerate(MOVE_QUANTILES)
    )
    return (
        with_asset(with_lagged_price(ticks, 1), feeds)
        .rows.groupBy("asset", to_local_date("ts").alias("day"))
        .agg(count("*").alias("moves"), percentiles.alias("sketch"))
        .select("asset", "day", "moves", *quantile_cols)
    )


def value_at_risk(
    ticks: DataFrame,
    accounts: DataFrame,
    horizon: int = 60,
    level: float = 0.05,
    min_samples: int = 100,
) -> DataFrame:
    """Compute the historical value at risk (VaR) of each account's opening holding.

    This is the loss exceeded in a fraction `level` of past windows of `horizon` ticks.
    """
    gross_return = col("price") / col("earlier")
    series_stats = (
        with_lagged_price(ticks, horizon)
        .rows.groupBy("series_id")
        .agg(
            count("*").alias("samples"),
            last_by_time("price").alias("last_price"),
            percentile_approx(gross_return, level, SKETCH_ACCURACY).alias("low_factor"),
        )
        .where(col("samples") >= min_samples)
    )
    holding_value = col("units") * col("last_price")
    return (
        get_opening_balances(accounts)
        .join(series_stats, "series_id")
        .select(
            "account_id",
            "samples",
            holding_value.alias("holding_value"),
            "low_factor",
            (holding_value * (1 - col("low_factor"))).alias("value_at_risk"),
        )
    )
