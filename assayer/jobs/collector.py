"""Collector job that builds a history of prices and cross ratios from stored quote responses."""

from pyspark.sql import DataFrame, SparkSession

from assayer.formats import TOKEN_KEYS, QuoteKeys
from assayer.operators.quotes import ratio_history
from assayer.sources.json_lines import RATIO_HISTORY
from assayer.sources.tables import read_table


def collect_history(
    spark: SparkSession,
    polls_path: str,
    history_folder: str,
    keys: QuoteKeys = TOKEN_KEYS,
) -> DataFrame:
    """Append one JSON line per quote response to the history and return the full stored history."""
    polls_df = read_table(spark, polls_path, "quote_polls")
    RATIO_HISTORY.append(ratio_history(polls_df, keys), history_folder)
    return RATIO_HISTORY.read(spark, history_folder)
