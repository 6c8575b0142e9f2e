"""Model training queries. Models that can score new data are saved to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs import training
from assayer.models.feed_bias import fit_feed_bias
from assayer.models.garch import fit_garch
from assayer.sources.scratch import new_scratch_path
from assayer.sources.tables import Tables


def feed_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's systematic price bias relative to the market."""
    tables = Tables(spark, data_dir)
    return fit_feed_bias(tables["ticks"], tables["feeds"])


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) volatility model to each series."""
    return fit_garch(Tables(spark, data_dir)["ticks"])


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed-hour to a regime by volatility and trend strength."""
    ticks_path = Tables(spark, data_dir).path("ticks")
    return training.train_regimes(spark, ticks_path, new_scratch_path(spark, "regimes"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 14 ticks' ATR for the last three days, training on earlier days."""
    ticks_path = Tables(spark, data_dir).path("ticks")
    return training.train_forecast(
        spark, ticks_path, new_scratch_path(spark, "forecast")
    )


def breakout_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict signal follow-through probability for the last three days, training on earlier days."""
    paths = map(Tables(spark, data_dir).path, ("ticks", "feeds"))
    return training.train_success(spark, *paths, new_scratch_path(spark, "success"))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and the top contributing asset for each well-formed poll."""
    paths = map(Tables(spark, data_dir).path, ("quote_polls", "feeds"))
    return training.train_anomalies(spark, *paths, new_scratch_path(spark, "anomalies"))
