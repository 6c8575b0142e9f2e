"""Estimate each feed's systematic price bias against the market using Tukey's median polish."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, exp, expr, ln, median

from assayer.functions.joins import is_broadcastable, salted_join
from assayer.operators import market
from assayer.operators.market import ASSET_MINUTE_KEYS
from assayer.sources.scratch import cached, checkpointed
from assayer.timelines.medians import compute_median_by_rank


def fit_feed_bias(
    ticks: DataFrame, feeds: DataFrame, passes: int = 5, min_votes: int = 3
) -> DataFrame:
    """Estimate each feed's `bias_factor` (1 is unbiased) from minutes with at least `min_votes`.

    Each pass sets every minute's level to the median of its log votes minus their feed biases, then
    sets every feed's bias to the median of its log votes minus those levels. The votes are cached
    twice, by minute and by feed, so only the levels and biases are exchanged between passes.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    has_few_feeds = market.has_few_feeds_per_asset(feeds)
    votes = _with_vote_counts(market.votes(ticks, feeds), has_few_feeds).where(
        col("count") >= min_votes
    )
    votes = votes.select(
        *ASSET_MINUTE_KEYS, "series_id", "count", ln("vote").alias("vote")
    )
    with cached(votes) as by_minute, cached(
        by_minute.repartition("series_id")
    ) as by_feed:
        broadcast_levels = is_broadcastable(
            by_minute.select(*ASSET_MINUTE_KEYS).distinct()
        )
        broadcast_biases = is_broadcastable(by_feed.select("series_id").distinct())
        debiased = by_minute
        for _ in range(passes):
            # A feed has at most one vote per minute, so group size is bounded by the time range.
            biases = checkpointed(
                _join_votes(
                    by_feed,
                    _compute_median_levels(debiased, has_few_feeds),
                    ASSET_MINUTE_KEYS,
                    broadcast_levels,
                )
                .groupBy("series_id", "asset")
                .agg(
                    count("*").alias("votes"),
                    median(expr("vote - level")).alias("bias"),
                )
            )
            debiased = _join_votes(
                by_minute,
                biases.select("series_id", "bias"),
                ["series_id"],
                broadcast_biases,
            )
            debiased = debiased.withColumn("vote", expr("vote - bias"))
    return biases.select(
        "series_id", "asset", "votes", exp("bias").alias("bias_factor")
    )


def _with_vote_counts(votes: DataFrame, has_few_feeds: bool) -> DataFrame:
    """Add the vote `count` per asset and minute, partitioning by those keys if groups are small."""
    if has_few_feeds:
        return votes.withColumn(
            "count", count("*").over(Window.partitionBy(*ASSET_MINUTE_KEYS))
        )
    counts = votes.groupBy(*ASSET_MINUTE_KEYS).count()
    return salted_join(votes, counts, ASSET_MINUTE_KEYS, n_rows="count")


def _compute_median_levels(votes: DataFrame, has_few_feeds: bool) -> DataFrame:
    if has_few_feeds:
        return votes.groupBy(*ASSET_MINUTE_KEYS).agg(median("vote").alias("level"))
    return compute_median_by_rank(votes, ASSET_MINUTE_KEYS, "vote", "level")


def _join_votes(
    votes: DataFrame, lookup_df: DataFrame, keys: Sequence[str], use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return votes.join(broadcast(lookup_df), list(keys))
    return salted_join(votes, lookup_df, keys)
