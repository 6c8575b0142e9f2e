"""Queries that decode quote responses and build the ratio history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from assayer.formats import IndexRate, QuoteEntry
from assayer.jobs import history_merge, price_ingest
from assayer.jobs.collector import collect_history
from assayer.operators import quotes
from assayer.sources.scratch import new_scratch_path
from assayer.sources.tables import Tables

_POLL_KEY_COLUMNS = ("series_id", "seq", "ts")
_PRICE_COLUMNS = [f"{asset}_usd" for asset in quotes.ASSET_ENTRIES]

METAL_PRICE_MAPPING = {
    "gold": QuoteEntry("gold-token"),
    "silver": QuoteEntry("silver-token"),
    "platinum": QuoteEntry("platinum-token"),
    "index_kilo": IndexRate(
        "bpi.USD.rate_float", divisor=0.0311035, fallback_price=155140.0
    ),
    "index_eur": IndexRate("bpi.EUR.rate_float", divisor=31.1035, fallback_price=140.0),
}


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unrounded price per poll and asset, marked as quoted, absent or failed."""
    return quotes.extract_asset_prices(Tables(spark, data_dir)["quote_polls"])


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each quote poll's outcome as ok, rate_limited, http_error or unexpected."""
    return (
        _load_priced_polls(spark, data_dir)
        .select(*_POLL_KEY_COLUMNS, "outcome")
        .distinct()
    )


def default_missing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four prices of each successful poll and how many were filled with defaults."""
    defaulted_count = sum(
        col(asset).isNull().cast("int") for asset in quotes.ASSET_ENTRIES
    )
    ok_polls = _load_priced_polls(spark, data_dir).where("outcome = 'ok'")
    return ok_polls.select(
        *_POLL_KEY_COLUMNS, *_PRICE_COLUMNS, defaulted_count.alias("defaulted")
    ).distinct()


def fallback_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four prices of every poll, flagging failed polls that fell back to defaults."""
    is_fallback = (col("outcome") != "ok").alias("is_fallback")
    return (
        _load_priced_polls(spark, data_dir)
        .select(*_POLL_KEY_COLUMNS, *_PRICE_COLUMNS, is_fallback)
        .distinct()
    )


def cross_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded token-to-gold and token-to-silver ratios of every poll."""
    ratios = quotes.with_cross_ratios(_load_priced_polls(spark, data_dir))
    return ratios.select(
        *_POLL_KEY_COLUMNS, *(f"{pair}_ratio" for pair in quotes.PAIRS)
    ).distinct()


def ratio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio history row for every quote response without writing it to storage."""
    return quotes.ratio_history(Tables(spark, data_dir)["quote_polls"])


def collect_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratio history as JSON Lines and read it back."""
    polls_path = Tables(spark, data_dir).path("quote_polls")
    return collect_history(spark, polls_path, new_scratch_path(spark, "ratio-history"))


def ratio_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a history table from the archive, merge all quote polls into it and read it back.

    Polls are merged in two batches, simulating a twice-daily job with one hour of overlap.
    """
    tables = Tables(spark, data_dir)
    table_path = new_scratch_path(spark, "merged-history")
    history_merge.merge_archive(tables["ratio_archive"], table_path)
    for batch_filter in (hour("ts") <= 12, hour("ts") >= 12):
        history_merge.merge_polls(tables["quote_polls"].where(batch_filter), table_path)
    return history_merge.read_history(spark, table_path)


def mapped_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three metals' quotes and the index (per kilogram and in euros) into one price table."""
    input_paths = map(Tables(spark, data_dir).path, ("quote_polls", "index_polls"))
    return price_ingest.ingest_prices(
        spark, *input_paths, new_scratch_path(spark, "prices"), METAL_PRICE_MAPPING
    )


def _load_priced_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.with_default_prices(
        quotes.decode(Tables(spark, data_dir)["quote_polls"])
    )
