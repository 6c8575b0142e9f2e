"""Training jobs that fit a model, save it for later scoring, and return the scored rows.

Each job writes `model/` to its output folder for the corresponding scoring job to load. Jobs that
evaluate on a holdout period also write `report/`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.functions.joins import lookup_join
from assayer.models import anomalies, breakout_success, forecast, regimes
from assayer.models.linear import holdout_start
from assayer.models.records import save_record
from assayer.operators.ticks import coalesce_to_unknown
from assayer.sources.scratch import checkpointed
from assayer.sources.tables import read_table
from assayer.strategy import BREAKOUT, Strategy

_log = logging.getLogger(__name__)


def train_regimes(
    spark: SparkSession, ticks_path: str, output_folder: str
) -> DataFrame:
    """Cluster all feed hours into volatility regimes."""
    hourly = checkpointed(
        regimes.compute_hourly_features(read_table(spark, ticks_path, "ticks"))
    )
    model = regimes.fit(hourly)
    _save_records(spark, output_folder, model=model)
    return hourly.withColumn("regime", model.regime())


def train_forecast(
    spark: SparkSession, ticks_path: str, output_folder: str
) -> DataFrame:
    """Fit the next-ATR model on labels known before the holdout period and score the holdout."""
    ticks = read_table(spark, ticks_path, "ticks")
    cutoff = holdout_start(ticks)
    labeled_df = checkpointed(forecast.examples(ticks).where(forecast.has_label()))
    model = forecast.fit(labeled_df.where(col("next_ts") < cutoff))
    scored_df = forecast.apply(model, labeled_df.where(col("ts") >= cutoff))
    _save_records(spark, output_folder, model=model, report=forecast.report(scored_df))
    return scored_df.select("series_id", "seq", "atr", "next_atr", "forecast")


def train_success(
    spark: SparkSession,
    ticks_path: str,
    feeds_path: str,
    output_folder: str,
    strategy: Strategy = BREAKOUT,
) -> DataFrame:
    """Fit the win classifier on signals labeled before the holdout period and score the holdout."""
    ticks = read_table(spark, ticks_path, "ticks")
    feeds = read_table(spark, feeds_path, "feeds")
    cutoff = holdout_start(ticks)
    signals = breakout_success.build_examples(ticks, feeds, strategy)
    labeled_df = checkpointed(signals.where("won IS NOT NULL"))
    model = breakout_success.fit(labeled_df.where(col("judged_at") < cutoff))
    scored_df = model.apply(labeled_df.where(col("ts") >= cutoff))
    model.save(f"{output_folder}/model")
    _save_records(spark, output_folder, report=breakout_success.report(scored_df))
    return scored_df.select("series_id", "seq", "signal", "won", "probability")


def train_anomalies(
    spark: SparkSession, polls_path: str, feeds_path: str, output_folder: str
) -> DataFrame:
    """Fit the typical deviations of the four quotes and score each poll with at least one quote."""
    features_df = checkpointed(
        anomalies.deviations(read_table(spark, polls_path, "quote_polls"))
    )
    model = anomalies.fit(features_df)
    _save_records(spark, output_folder, model=model)
    providers = read_table(spark, feeds_path, "feeds").select("series_id", "provider")
    scored_df = lookup_join(model.apply(features_df), providers, ["series_id"], "left")
    return scored_df.select(
        "series_id",
        "seq",
        "ts",
        coalesce_to_unknown("provider"),
        "score",
        "is_anomaly",
        "suspect",
    )


def _save_records(spark: SparkSession, folder: str, **records: object) -> None:
    for name, record in records.items():
        save_record(spark, record, f"{folder}/{name}")
        _log.info("stored %s in %s/%s", record, folder, name)
