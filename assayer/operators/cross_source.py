"""Join a feed's gold token quotes and index prices to compute premiums and failover prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, try_divide, when

from assayer.formats import GOLD_PER_GRAM, TOKEN_KEYS, IndexRate, QuoteKeys
from assayer.functions.columns import ColumnOrName, make_struct
from assayer.operators import index_prices, quotes
from assayer.timelines import latest
from assayer.timelines.asof import PolledSource, asof_join

# As-of join tolerance: older records from another source are considered stale.
MAX_QUOTE_AGE_SECONDS = 300


def gold_quotes(quote_polls: DataFrame, keys: QuoteKeys = TOKEN_KEYS) -> DataFrame:
    """Return the polls with a positive gold token price, as kau_usd."""
    valid_quotes = quotes.decode(quote_polls, keys.entries).where("kau > 0")
    return valid_quotes.select("series_id", "seq", "ts", col("kau").alias("kau_usd"))


def metal_prices(index_polls: DataFrame, rate: IndexRate = GOLD_PER_GRAM) -> DataFrame:
    """Return the valid index polls with a positive rate, with the price per gram as index_price."""
    valid_polls = index_prices.decode(index_polls, rate).where("ounce_rate > 0")
    return valid_polls.select(
        "series_id", "seq", "ts", col("price").alias("index_price")
    )


def gold_premium(quote_polls: DataFrame, index_polls: DataFrame) -> DataFrame:
    """Divide each gold token quote by its feed's latest fresh index price, if there is one."""
    matched = asof_join(
        PolledSource(quote_polls, gold_quotes),
        PolledSource(index_polls, metal_prices),
        MAX_QUOTE_AGE_SECONDS,
    )
    return matched.rows.select(
        *("series_id", "seq", "ts", "kau_usd"),
        col("match.seq").alias("index_seq"),
        "match.index_price",
        try_divide("kau_usd", "match.index_price").alias("premium_factor"),
    )


def resolve_failover_prices(
    index_polls: DataFrame, quote_polls: DataFrame
) -> DataFrame:
    """Price each index poll, falling back to a fresh quote, the last valid price, or a constant."""

    def decode_index_prices(df: DataFrame) -> DataFrame:
        return index_prices.decode(df).select(
            "series_id", "seq", "ts", "price", "is_fallback"
        )

    def build_price_struct(
        source: str, price: ColumnOrName, ts: ColumnOrName
    ) -> Column:
        return make_struct(source=lit(source), price=price, price_ts=ts)

    is_valid = ~col("is_fallback")
    matched = asof_join(
        PolledSource(index_polls, decode_index_prices),
        PolledSource(quote_polls, gold_quotes),
        MAX_QUOTE_AGE_SECONDS,
    )
    polls = matched.pinned().running(good=latest(when(is_valid, struct("price", "ts"))))
    resolved_price = (
        when(is_valid, build_price_struct("index", "price", "ts"))
        .when(
            col("match").isNotNull(),
            build_price_struct("quote", "match.kau_usd", "match.ts"),
        )
        .when(
            col("good").isNotNull(),
            build_price_struct("carried", "good.price", "good.ts"),
        )
        .otherwise(
            build_price_struct("constant", lit(index_prices.FALLBACK_PRICE), lit(None))
        )
    )
    return polls.rows.withColumn("best", resolved_price).select(
        "series_id", "seq", "ts", "best.*"
    )
