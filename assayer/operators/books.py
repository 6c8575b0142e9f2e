"""Order book analytics: ratio enrichment, slippage, execution costs and cross-feed arbitrage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from assayer.functions import levels
from assayer.functions.clock import floor_to_minutes
from assayer.functions.columns import last_by_time, explode_cases, make_struct
from assayer.operators import ledger, quotes
from assayer.operators.cross_source import MAX_QUOTE_AGE_SECONDS
from assayer.sources.scratch import checkpointed
from assayer.strategy import BREAKOUT, BUY, SELL
from assayer.timelines import Timeline
from assayer.timelines.asof import PolledSource, asof_join

_SNAPSHOT_KEY_COLUMNS = ("series_id", "seq", "ts")


def join_ratios_to_books(quote_polls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each token-to-gold ratio to the top and depth of its feed's latest fresh book."""

    def compute_gold_ratios(polls: DataFrame) -> DataFrame:
        ratio = (col("kvt") / col("kau")).alias("kvt_kau_ratio")
        return (
            quotes.decode(polls)
            .where("kvt > 0 AND kau > 0")
            .select(*_SNAPSHOT_KEY_COLUMNS, ratio)
        )

    def summarize_books(books: DataFrame) -> DataFrame:
        return _clean_book_levels(books).select(
            *_SNAPSHOT_KEY_COLUMNS,
            "best_bid",
            "best_ask",
            levels.total_depth("bids").alias("bid_qty"),
            levels.total_depth("asks").alias("ask_qty"),
        )

    matched = asof_join(
        PolledSource(quote_polls, compute_gold_ratios),
        PolledSource(snapshots, summarize_books),
        MAX_QUOTE_AGE_SECONDS,
    )
    return matched.rows.select(
        *_SNAPSHOT_KEY_COLUMNS,
        "kvt_kau_ratio",
        col("match.seq").alias("book_seq"),
        *("match.best_bid", "match.best_ask", "match.bid_qty", "match.ask_qty"),
    )


def compute_slippage(
    snapshots: DataFrame,
    cash: float = BREAKOUT.opening_cash,
    units: float = BREAKOUT.opening_units,
) -> DataFrame:
    """Simulate a market buy with `cash` and a market sell of `units` against each order book."""
    simulated_fills = _clean_book_levels(snapshots).select(
        *_SNAPSHOT_KEY_COLUMNS,
        "best_ask",
        "best_bid",
        levels.buy_with_budget("asks", cash).alias("bought"),
        levels.sell_units("bids", units).alias("sold"),
    )
    sides = {
        BUY: {
            "best_price": "best_ask",
            "fill": "bought",
            "share": col("bought.notional") / cash,
        },
        SELL: {
            "best_price": "best_bid",
            "fill": "sold",
            "share": col("sold.qty") / units,
        },
    }
    return (
        simulated_fills.distinct()
        .select(*_SNAPSHOT_KEY_COLUMNS, explode_cases("side", sides))
        .where("best_price IS NOT NULL")
        .select(
            *(
                "series_id",
                "seq",
                "side",
                "ts",
                "best_price",
                "fill.qty",
                "fill.notional",
            ),
            try_divide("fill.notional", "fill.qty").alias("avg_price"),
            col("share").alias("filled_share"),
        )
    )


def compute_execution_costs(
    signals: Timeline, balances: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Price paper fills against their feed's latest fresh book, aggregated by account and side.

    Fills do not deplete the book, and the ledger is not adjusted. A book is looked up once per
    signal, regardless of how many accounts trade on it.
    """
    signal_rows = checkpointed(
        signals.where("signal IS NOT NULL").select("signal", "price", "atr").rows
    )
    matched = asof_join(
        PolledSource(
            signal_rows, lambda df: df.select(*_SNAPSHOT_KEY_COLUMNS, "signal")
        ),
        PolledSource(
            snapshots,
            lambda books: _clean_book_levels(books).select(
                *_SNAPSHOT_KEY_COLUMNS, "bids", "asks"
            ),
        ),
        MAX_QUOTE_AGE_SECONDS,
    )
    is_buy = col("signal") == BUY
    offers = (
        when(is_buy, col("match.asks")).otherwise(col("match.bids")).alias("offers")
    )
    signal_books = matched.rows.where("match IS NOT NULL").select(
        "series_id", "seq", offers
    )
    fills = ledger.fills(signals.with_rows(signal_rows), balances).rows
    order_qty = when(isnotnull("offers"), greatest("qty", lit(0.0)))
    buy_fill = levels.buy_units("offers", order_qty)
    sell_fill = levels.sell_units("offers", order_qty)
    sum_columns = {
        "paper_qty": order_qty,
        "book_qty": col("taken.qty"),
        "book_notional": col("taken.notional"),
        "paper_notional": col("taken.qty") * col("price"),
    }
    return (
        fills.join(signal_books, ["series_id", "seq"], "left")
        .withColumn("taken", when(is_buy, buy_fill).otherwise(sell_fill))
        .groupBy("account_id", "signal")
        .agg(
            count("*").alias("fills"),
            count("offers").alias("booked_fills"),
            *(
                coalesce(F.sum(value), lit(0.0)).alias(name)
                for name, value in sum_columns.items()
            ),
        )
    )


def find_cross_feed_arbitrage(
    snapshots: DataFrame, feeds: DataFrame, slot_minutes: int = 5
) -> DataFrame:
    """Find the time slots in which an asset's best bid exceeds the best ask of another feed.

    The feed with the best bid can hold at most one of the two best asks, so the top two offers per
    side are enough and no self-join is needed. Spark applies that limit within each task before
    the shuffle.
    """
    top_of_book = make_struct(
        bid="best_bid",
        bid_qty=levels.depth_at_price("bids", col("best_bid")),
        ask="best_ask",
        ask_qty=levels.depth_at_price("asks", col("best_ask")),
    )
    sides = {
        True: {"rank_by": -col("top.bid"), "price": "top.bid", "qty": "top.bid_qty"},
        False: {"rank_by": "top.ask", "price": "top.ask", "qty": "top.ask_qty"},
    }
    rank_window = Window.partitionBy("asset", "slot_start", "is_bid").orderBy(
        "rank_by", "series_id"
    )
    top_offers = (
        _clean_book_levels(snapshots)
        .withColumn("top", top_of_book)
        .groupBy("series_id", floor_to_minutes("ts", slot_minutes).alias("slot_start"))
        .agg(last_by_time("top").alias("top"))
        .join(feeds.select("series_id", "asset"), "series_id")
        .select("asset", "slot_start", "series_id", explode_cases("is_bid", sides))
        .where("price IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .where("place <= 2")
    )

    def get_offer(is_bid: bool, rank: int) -> Column:
        is_match = (col("is_bid") == is_bid) & (col("place") == rank)
        return F.max(when(is_match, struct("series_id", "price", "qty")))

    best_bid = get_offer(True, 1)
    best_ask = get_offer(False, 1)
    other_feed_ask = when(best_ask.series_id != best_bid.series_id, best_ask).otherwise(
        get_offer(False, 2)
    )
    qty = least("buy.qty", "sell.qty")
    return (
        top_offers.groupBy("asset", "slot_start")
        .agg(best_bid.alias("sell"), other_feed_ask.alias("buy"))
        .where("sell.price > buy.price")
        .select(
            "asset",
            "slot_start",
            col("buy.series_id").alias("buy_series"),
            col("sell.series_id").alias("sell_series"),
            col("buy.price").alias("ask"),
            col("sell.price").alias("bid"),
            qty.alias("qty"),
            (qty * (col("sell.price") - col("buy.price"))).alias("profit"),
        )
    )


def _clean_book_levels(snapshots: DataFrame) -> DataFrame:
    """Drop invalid price levels from each book and add best_bid and best_ask."""
    cleaned = snapshots.withColumns(
        {side: levels.filter_valid_levels(side) for side in ("bids", "asks")}
    )
    return cleaned.withColumns(
        {"best_bid": array_max("bids.price"), "best_ask": array_min("asks.price")}
    )
