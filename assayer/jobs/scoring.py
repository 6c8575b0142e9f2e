"""Batch scoring jobs that load a trained model and write its predictions to a new Parquet path."""

from pyspark.sql import SparkSession

from assayer.models import anomalies, breakout_success, forecast, regimes
from assayer.models.linear import LinearModel
from assayer.models.records import load_record
from assayer.sources.tables import read_table
from assayer.strategy import BREAKOUT, Strategy

_TICK_COLUMNS = ("series_id", "seq", "ts")


def score_regimes(
    spark: SparkSession, ticks_path: str, model_path: str, output: str
) -> None:
    """Assign each feed hour to the nearest regime in the saved model."""
    model = load_record(spark, regimes.RegimeModel, model_path)
    features_df = regimes.compute_hourly_features(
        read_table(spark, ticks_path, "ticks")
    )
    features_df.withColumn("regime", model.regime()).write.parquet(output)


def score_forecast(
    spark: SparkSession, ticks_path: str, model_path: str, output: str
) -> None:
    """Forecast the next ATR for each tick with a positive ATR, including the latest tick."""
    model = load_record(spark, LinearModel, model_path)
    scored_df = forecast.apply(
        model, forecast.examples(read_table(spark, ticks_path, "ticks"))
    )
    scored_df.select(*_TICK_COLUMNS, "atr", "forecast").write.parquet(output)


def score_success(
    spark: SparkSession,
    ticks_path: str,
    feeds_path: str,
    model_path: str,
    output: str,
    strategy: Strategy = BREAKOUT,
) -> None:
    """Predict the win probability of each signal, including unlabeled signals."""
    model = breakout_success.SuccessModel.load(spark, model_path)
    ticks = read_table(spark, ticks_path, "ticks")
    feeds = read_table(spark, feeds_path, "feeds")
    scored_df = model.apply(breakout_success.build_examples(ticks, feeds, strategy))
    scored_df.select(*_TICK_COLUMNS, "signal", "probability").write.parquet(output)


def score_anomalies(
    spark: SparkSession, polls_path: str, model_path: str, output: str
) -> None:
    """Compute an anomaly score for each poll that has at least one quote."""
    model = load_record(spark, anomalies.AnomalyModel, model_path)
    scored_df = model.apply(
        anomalies.deviations(read_table(spark, polls_path, "quote_polls"))
    )
    scored_df.select(*_TICK_COLUMNS, "score", "is_anomaly", "suspect").write.parquet(
        output
    )
