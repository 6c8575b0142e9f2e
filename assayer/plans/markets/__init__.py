"""Market data queries: price bars, order books and cross-feed aggregates per asset."""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import bars, books, market, risk
from assayer.sources.tables import Tables


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute, hourly and daily bars with the standard true range."""
    return bars.build_price_bars(Tables(spark, data_dir)["ticks"])


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each feed to one-minute intervals, filling only short gaps."""
    return bars.resample_to_minutes(Tables(spark, data_dir)["ticks"])


def consensus_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus price and cross-feed dispersion per asset and minute."""
    tables = Tables(spark, data_dir)
    return market.consensus(tables["ticks"], tables["feeds"])


def asset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily correlations between assets."""
    tables = Tables(spark, data_dir)
    return market.correlations(tables["ticks"], tables["feeds"])


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten feeds with the widest price range per asset and day."""
    tables = Tables(spark, data_dir)
    return market.find_top_movers(tables["ticks"], tables["feeds"])


def move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of tick-to-tick moves per asset and day."""
    tables = Tables(spark, data_dir)
    return risk.compute_move_quantiles(tables["ticks"], tables["feeds"])


def book_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each ratio observation to the feed's latest order book."""
    tables = Tables(spark, data_dir)
    return books.join_ratios_to_books(tables["quote_polls"], tables["book_snapshots"])


def book_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slippage of trading the default cash and holding against each order book."""
    return books.compute_slippage(Tables(spark, data_dir)["book_snapshots"])


def cross_feed_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the times when an asset's ask on one feed is below its bid on another."""
    tables = Tables(spark, data_dir)
    return books.find_cross_feed_arbitrage(tables["book_snapshots"], tables["feeds"])
