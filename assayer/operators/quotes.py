"""Decode stored quote responses into four prices and two cross ratios."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from assayer.formats import TOKEN_KEYS, QuoteKeys
from assayer.functions import json_values as json
from assayer.functions.clock import as_utc
from assayer.functions.columns import with_pushdown_barrier, explode_cases
from assayer.functions.numeric import round_exact

# Each asset's JSON key in the response, and its default price when it is not quoted.
ASSET_ENTRIES = TOKEN_KEYS.entries
DEFAULT_PRICES = {"kvt": 0.0, "kau": 0.0, "kag": 0.0, "c1usd": 1.0}

TOKENS = ("kvt", "kau", "kag")

# Maps each pair to its metal. The cross ratio is the kvt price divided by the metal's price.
PAIRS = {"kvt_kau": "kau", "kvt_kag": "kag"}

OUTCOMES = ("ok", "rate_limited", "http_error", "unexpected")

PRICE_DECIMALS = 4
RATIO_DECIMALS = 6


def decode(
    polls: DataFrame,
    asset_keys: Mapping[str, str] = ASSET_ENTRIES,
    with_changes: bool = False,
) -> DataFrame:
    """Parse each poll into an `outcome` and a nullable price for each asset in `asset_keys`.

    A missing entry or `usd` field nulls only that asset's price. A malformed one fails the whole
    poll and nulls every price. `with_changes` adds `<asset>_change`, the 24-hour change reported
    by the provider. The transformation is stateless, so it also supports streaming DataFrames.
    """

    def is_valid_entry(asset: str) -> Column:
        entry = json.member("document", asset_keys[asset])
        is_absent = col(f"{asset}_value").isNull() & (
            entry.isNull() | json.is_object(entry)
        )
        return col(asset).isNotNull() | is_absent

    # A non-null price implies the body is a JSON object, so most polls skip the type check.
    is_object = coalesce(*asset_keys).isNotNull() | json.is_object(
        json.member("document")
    )
    raw_values = {
        f"{asset}_value": json.member("document", key, "usd")
        for asset, key in asset_keys.items()
    }
    classified = (
        json.with_parsed_json(polls, "body", "document")
        .withColumns(raw_values)
        .withColumns(
            {asset: json.coerce_number(f"{asset}_value") for asset in asset_keys}
        )
        .withColumn(
            "outcome",
            _classify_outcome(reduce(and_, map(is_valid_entry, asset_keys), is_object)),
        )
    )
    quote_cols = {
        asset: when(col("outcome") == "ok", col(asset)) for asset in asset_keys
    }
    if with_changes:
        for asset, key in asset_keys.items():
            change = json.member("document", key, "usd_24h_change")
            quote_cols[f"{asset}_change"] = json.strict_number(change)
    return classified.select(
        "series_id", "seq", "ts", with_pushdown_barrier(outcome="outcome", **quote_cols)
    )


def _classify_outcome(is_valid_body: Column) -> Column:
    status = col("status")
    return (
        when(status == 429, "rate_limited")
        .when(status.between(400, 599), "http_error")
        .when(status.isNotNull() & is_valid_body, "ok")
        .otherwise("unexpected")
    )


def price_or_default(asset: str) -> Column:
    """Return the asset's decoded price, or its default price if it is not quoted."""
    return coalesce(col(asset), lit(DEFAULT_PRICES[asset]))


def with_default_prices(decoded: DataFrame) -> DataFrame:
    """Add a non-null `<asset>_usd` column per asset, filling missing quotes with defaults."""
    return decoded.withColumns(
        {f"{asset}_usd": price_or_default(asset) for asset in ASSET_ENTRIES}
    )


def with_cross_ratios(prices: DataFrame) -> DataFrame:
    """Add a rounded `<pair>_ratio` from unrounded prices, or 0 if the metal price is not positive."""
    ratios = {
        f"{pair}_ratio": when(
            col(f"{metal}_usd") > 0, col("kvt_usd") / col(f"{metal}_usd")
        ).otherwise(0.0)
        for pair, metal in PAIRS.items()
    }
    rounded = {name: round_exact(name, RATIO_DECIMALS) for name in ratios}
    return prices.withColumns(ratios).withColumns(rounded)


def ratio_history(polls: DataFrame, keys: QuoteKeys = TOKEN_KEYS) -> DataFrame:
    """Return one history row per poll, including duplicates and failures, with no shuffle or state."""
    return with_cross_ratios(with_default_prices(decode(polls, keys.entries))).select(
        "series_id",
        "seq",
        as_utc("ts").alias("timestamp"),
        *(
            round_exact(f"{asset}_usd", PRICE_DECIMALS).alias(f"{asset}_usd")
            for asset in ASSET_ENTRIES
        ),
        *(f"{pair}_ratio" for pair in PAIRS),
        "outcome",
    )


def extract_asset_prices(polls: DataFrame) -> DataFrame:
    """Return one unrounded price per distinct poll and asset, marked as quoted, absent or failed."""

    def classify_state(asset: str) -> Column:
        when_failed = when(col("outcome") != "ok", "failed")
        return when_failed.when(col(asset).isNull(), "absent").otherwise("quoted")

    cases = {
        asset: {"state": classify_state(asset), "price": price_or_default(asset)}
        for asset in ASSET_ENTRIES
    }
    exploded = (
        decode(polls)
        .distinct()
        .select("series_id", "seq", "ts", explode_cases("asset", cases))
    )
    return exploded.select("series_id", "seq", "asset", "ts", "state", "price")
