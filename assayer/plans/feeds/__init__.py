"""Feed health and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import feed_health, tick_quality
from assayer.sources.tables import Tables


def feed_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quote polls by outcome per provider and day, with subtotals."""
    tables = Tables(spark, data_dir)
    return feed_health.build_health_rollup(tables["quote_polls"], tables["feeds"])


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed quote polls, with each run's rate-limited share and end."""
    return feed_health.find_outages(Tables(spark, data_dir)["quote_polls"])


def provider_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider-wide outages across quote and index polls."""
    tables = Tables(spark, data_dir)
    polls = tables["quote_polls"], tables["index_polls"]
    return feed_health.find_provider_incidents(*polls, tables["feeds"])


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each provider's payload keys, value types and first-seen times."""
    tables = Tables(spark, data_dir)
    return feed_health.detect_payload_drift(tables["quote_polls"], tables["feeds"])


def fallback_signal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals that the fallback price triggers or suppresses in each series."""
    return feed_health.compute_fallback_signal_impact(
        Tables(spark, data_dir)["index_polls"]
    )


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a feed sent no ticks."""
    tables = Tables(spark, data_dir)
    return tick_quality.find_polling_gaps(tables["ticks"], tables["feeds"])


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of an unchanged price that are long enough to suppress all signals."""
    return tick_quality.frozen_prices(Tables(spark, data_dir)["ticks"])


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that deviate more than 3% from the median of the previous 15 ticks."""
    return tick_quality.find_price_spikes(Tables(spark, data_dir)["ticks"])


def frequent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact prices that recur unusually often across an asset's feeds."""
    tables = Tables(spark, data_dir)
    return tick_quality.find_frequent_prices(tables["ticks"], tables["feeds"])
