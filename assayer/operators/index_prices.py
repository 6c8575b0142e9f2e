"""Decode stored index responses, which price gold per ounce, into prices per gram."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from assayer.formats import GOLD_PER_GRAM, IndexRate
from assayer.functions import json_values as json
from assayer.functions.columns import with_pushdown_barrier
from assayer.timelines import Timeline

FALLBACK_PRICE = GOLD_PER_GRAM.fallback_price
# Fixed unit price used to value cash.
CASH_PRICE = 1.0


def extract_valid_rate(rate: IndexRate) -> Column:
    """Extract the rate from the parsed `document`; null if it is invalid or the status is not 200."""
    value = json.member("document", *rate.rate_path.split("."))
    return when(col("status") == 200, json.coerce_number(value))


def decode(polls: DataFrame, rate: IndexRate = GOLD_PER_GRAM) -> DataFrame:
    """Decode each poll's ounce_rate and price per gram, marking failures with is_fallback and cause.

    The transformation is stateless, so it also works on streaming DataFrames.
    """
    status = col("status")
    rates_df = json.with_parsed_json(polls, "body", "document").select(
        "series_id",
        "seq",
        "ts",
        "status",
        with_pushdown_barrier(ounce_rate=extract_valid_rate(rate)),
    )
    price = coalesce(col("ounce_rate") / rate.divisor, lit(float(rate.fallback_price)))
    is_fallback = col("ounce_rate").isNull()
    cause = (
        when(status.isNull(), "transport")
        .when(status != 200, "status")
        .when(is_fallback, "body")
    )
    return rates_df.select(
        "series_id",
        "seq",
        "ts",
        "ounce_rate",
        price.alias("price"),
        lit(CASH_PRICE).alias("cash_price"),
        is_fallback.alias("is_fallback"),
        cause.alias("cause"),
    )


def build_price_timeline(polls: DataFrame, rate: IndexRate = GOLD_PER_GRAM) -> Timeline:
    """Return deduplicated polls as ticks with price and is_fallback, including failed polls."""
    prices = decode(polls, rate).select(
        "series_id", "seq", "ts", "price", "is_fallback"
    )
    return Timeline.of(prices, measured_on=polls).distinct()
