"""Load stored responses from any provider into one table of labelled prices."""

import json

from pyspark.sql import DataFrame, SparkSession

from assayer.formats import IndexRate, QuoteEntry
from assayer.functions.clock import to_local_date
from assayer.operators.mapped_prices import PriceMapping, extract_mapped_prices
from assayer.sources.stored_table import UpsertTable
from assayer.sources.tables import read_table

_SCHEMA = (
    "label string, series_id bigint, seq bigint, ts timestamp_ntz, state string, price double, "
    "day date"
)


def ingest_prices(
    spark: SparkSession,
    quote_polls_path: str,
    index_polls_path: str,
    table_path: str,
    mapping: PriceMapping,
) -> DataFrame:
    """Upsert one price per label and poll, partitioned by day, and return the stored table.

    On the command line the mapping is JSON, such as
    {"gold": {"key": "gold-token"}, "kilo": {"rate_path": "bpi.USD.rate_float", "divisor": 0.0311}}.
    """
    quote_polls_df = read_table(spark, quote_polls_path, "quote_polls")
    prices_df = extract_mapped_prices(
        quote_polls_df, read_table(spark, index_polls_path, "index_polls"), mapping
    )
    key_cols = ("label", "series_id", "seq")
    table = UpsertTable(spark, table_path, _SCHEMA, key_cols, partition_by=("day",))
    table.upsert_unseen(prices_df.withColumn("day", to_local_date("ts")))
    return table.read().drop("day")


def parse_mapping(text: str) -> PriceMapping:
    """Parse a JSON price mapping. Labels with a `key` read quote polls; others read index polls."""
    return {
        label: (QuoteEntry if "key" in fields else IndexRate)(**fields)
        for label, fields in json.loads(text).items()
    }
