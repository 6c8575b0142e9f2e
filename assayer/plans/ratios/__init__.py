"""Analytical queries on each feed's quotes and cross ratios."""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import cross_source, quote_history, ratios, zscores
from assayer.sources.tables import Tables


def ratio_ma_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the moving-average crossovers of both cross ratios."""
    return ratios.find_crossovers(Tables(spark, data_dir)["quote_polls"])


def ratio_swap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest swapping between metal and the token on moving-average crossovers."""
    return ratios.run_swap_backtest(Tables(spark, data_dir)["quote_polls"])


def ratio_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls where a ratio has an extreme z-score relative to its trailing hour."""
    return zscores.ratio_zscores(Tables(spark, data_dir)["quote_polls"])


def ratio_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily range, median and time-weighted mean of each feed's ratios."""
    return ratios.build_daily_summary(Tables(spark, data_dir)["quote_polls"])


def ratio_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-reversion speed of each feed's ratios."""
    return ratios.fit_mean_reversion(Tables(spark, data_dir)["quote_polls"])


def last_good_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the ratio history, replacing failed polls' zeros with the last valid prices."""
    return quote_history.forward_fill_quotes(Tables(spark, data_dir)["quote_polls"])


def change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's 24-hour change from feed history, alongside the provider's value."""
    return quote_history.compute_change_24h(Tables(spark, data_dir)["quote_polls"])


def peg_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the cash asset deviated from its peg."""
    return quote_history.find_peg_breaks(Tables(spark, data_dir)["quote_polls"])


def gold_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gold token quote with the feed's latest index price per gram."""
    tables = Tables(spark, data_dir)
    return cross_source.gold_premium(tables["quote_polls"], tables["index_polls"])


def source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available price and its source for each index poll."""
    tables = Tables(spark, data_dir)
    return cross_source.resolve_failover_prices(
        tables["index_polls"], tables["quote_polls"]
    )
