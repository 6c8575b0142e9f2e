"""Analyses that compare a feed's current quotes with its quote history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from assayer.functions.clock import minutes_interval, seconds_between
from assayer.functions.columns import explode_cases, make_struct
from assayer.operators import quotes
from assayer.operators.quotes import TOKENS
from assayer.timelines import Timeline, latest
from assayer.timelines.runs import summarise_runs

# Inclusive price range within which the cash asset is considered pegged.
PEG_BOUNDS = (0.995, 1.005)

# The base quote for a 24-hour change must be between 24 and 25 hours old.
_MINUTES_PER_DAY = 24 * 60
_TOLERANCE_MINUTES = 60


def forward_fill_quotes(polls: DataFrame) -> DataFrame:
    """Forward-fill each token's last positive price across polls.

    `carried` counts the filled prices, and `age_seconds` is the age of the oldest price used.
    """
    last_valid_scans = {
        token: latest(
            when(col(token) > 0, make_struct(price=token, ts="ts", seq="seq"))
        )
        for token in TOKENS
    }
    decoded = quotes.decode(polls).select("series_id", "seq", "ts", *TOKENS)
    filled = (
        Timeline.of(decoded, measured_on=polls)
        .distinct()
        .running(**{f"real_{token}": scan for token, scan in last_valid_scans.items()})
        .rows
    )
    last_quotes = [col(f"real_{token}") for token in TOKENS]
    filled_count = sum(
        when(quote.seq != col("seq"), 1).otherwise(0) for quote in last_quotes
    )
    return filled.select(
        *("series_id", "seq", "ts"),
        *(
            quote.price.alias(f"{token}_usd")
            for token, quote in zip(TOKENS, last_quotes)
        ),
        *(
            (col("real_kvt.price") / col(f"real_{metal}.price")).alias(f"{pair}_ratio")
            for pair, metal in quotes.PAIRS.items()
        ),
        filled_count.alias("carried"),
        seconds_between(least(*(quote.ts for quote in last_quotes)), "ts").alias(
            "age_seconds"
        ),
    )


def compute_change_24h(polls: DataFrame) -> DataFrame:
    """Compute each quote's 24-hour change from the feed's history, alongside the reported change.

    This is an as-of self-join on a single timeline. Each poll appears twice: as a probe row at its
    own timestamp and as a base row one day later. Responses are therefore decoded once, and all
    four assets share one shuffle.
    """

    def explode_roles(df: DataFrame) -> DataFrame:
        role_times = {
            False: {"at": col("ts") + minutes_interval(_MINUTES_PER_DAY)},
            True: {"at": "ts"},
        }
        return df.select("*", explode_cases("is_probe", role_times))

    def build_base_quote(asset: str) -> Column:
        return when(
            ~col("is_probe") & (col(asset) > 0), make_struct(at="at", price=asset)
        )

    def build_quote_fields(asset: str) -> dict:
        base = col(f"{asset}_base")
        is_recent = base.at >= col("at") - minutes_interval(_TOLERANCE_MINUTES)
        return {
            "price": asset,
            "base_price": when(is_recent, base.price),
            "reported_pct": f"{asset}_change",
        }

    timeline = Timeline.of(
        explode_roles(quotes.decode(polls, with_changes=True)),
        order=("at", "is_probe", "seq"),
        measured_on=explode_roles(polls),
    )
    base_scans = {
        f"{asset}_base": latest(build_base_quote(asset))
        for asset in quotes.ASSET_ENTRIES
    }
    matched = timeline.distinct().running(**base_scans).rows.where("is_probe")
    by_asset = explode_cases(
        "asset", {asset: build_quote_fields(asset) for asset in quotes.ASSET_ENTRIES}
    )
    change_pct = 100 * (col("price") - col("base_price")) / col("base_price")
    return (
        matched.select("series_id", "seq", "ts", by_asset)
        .where("price > 0")
        .select(
            *("series_id", "seq", "asset", "ts", "price", "base_price"),
            change_pct.alias("change_pct"),
            "reported_pct",
        )
    )


def find_peg_breaks(polls: DataFrame) -> DataFrame:
    """Find runs of consecutive polls that quote the cash asset outside `PEG_BOUNDS`."""
    cash_quotes = (
        quotes.decode(polls)
        .where("c1usd > 0")
        .select("series_id", "seq", "ts", "c1usd")
    )
    prices = Timeline.of(cash_quotes, measured_on=polls).distinct()
    runs = summarise_runs(
        prices.with_columns(is_off=~col("c1usd").between(*PEG_BOUNDS)),
        "is_off",
        F.min("c1usd").alias("low"),
        F.max("c1usd").alias("high"),
    )
    return runs.where("is_off").select(
        *("series_id", "first_seq", "started_at"),
        col("followed_at").alias("restored_at"),
        col("length").alias("polls"),
        *("low", "high"),
    )
