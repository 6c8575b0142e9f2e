"""Detect quote polls that decode successfully but contain implausible prices.

Each token's log price is compared with the hourly market level, which removes market drift, and
cash is compared with its peg. The covariance of these four deviations is estimated from polls with
no outlier in any single asset. A poll's score is its Mahalanobis distance over the assets it
quotes, so individually plausible prices can still be anomalous in combination. Each feed is counted
once per hour throughout, regardless of its polling rate.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    rank,
    sequence,
    sqrt,
    when,
)

from assayer.functions.clock import floor_to_minutes, minutes_interval
from assayer.functions.columns import ColumnOrName, explode_cases, make_struct
from assayer.functions.joins import lookup_join
from assayer.operators import quotes
from assayer.sources.scratch import checkpointed

ASSETS = tuple(quotes.ASSET_ENTRIES)

# Normally distributed data would exceed this distance in fewer than one in a million polls.
ANOMALY_THRESHOLD = 6.0

# Minimum feeds for a market level, and how many hours either side to search for additional feeds.
_MIN_FEEDS = 3
_FALLBACK_WINDOW_HOURS = 12
# Log price deviations are clipped to this magnitude, which also applies to non-positive prices.
_MAX_DEVIATION = 10.0
# Minimum standard deviation in any direction, roughly the rounding error of a quote.
_MIN_SCALE = 1e-4
# Deviation always tolerated in a single asset, however low the observed variance: tokens move
# within the hour, and cash drifts from its peg.
_PLAUSIBLE_DEVIATIONS = {"kvt": 0.03, "kau": 0.03, "kag": 0.03, "c1usd": 0.01}
# 75th percentile of the absolute value of a standard normal variable.
_ABS_NORMAL_P75 = 1.15
# Deviations beyond this many robust standard deviations are excluded from the covariance.
_OUTLIER_THRESHOLD = 5.0


@dataclass(frozen=True)
class AnomalyModel:
    """Per-asset deviation scales and their correlation matrix, in `ASSETS` order."""

    scales: list[float]
    correlations: list[list[float]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `score`, `is_anomaly` and each anomaly's `suspect` asset to `deviations` output."""
        z_scores = [
            coalesce(col(a) / scale, lit(0.0)) for a, scale in zip(ASSETS, self.scales)
        ]
        bitmask = sum(
            col(a).isNotNull().cast("int") * 2**bit for bit, a in enumerate(ASSETS)
        )
        precision = from_json(
            lit(json.dumps(self._precisions())), "array<array<double>>"
        )[bitmask]
        products = (z_i * z_j for z_i, z_j in product(z_scores, repeat=2))
        squared_distance = sum(
            col("precision")[i] * term for i, term in enumerate(products)
        )
        magnitudes = (
            when(col(asset).isNotNull(), make_struct(size=F.abs(z), asset=lit(asset)))
            for asset, z in zip(ASSETS, z_scores)
        )
        return (
            df.withColumn("precision", precision)
            .withColumn("score", sqrt(squared_distance))
            .withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)
            .withColumn("suspect", when(col("is_anomaly"), greatest(*magnitudes).asset))
            .drop("precision")
        )

    def _precisions(self) -> list[list[float]]:
        """Return the flattened inverse correlation matrix per asset subset, indexed by bitmask."""
        n_assets = len(ASSETS)
        correlations = np.array(self.correlations)
        precisions = np.zeros((2**n_assets, n_assets, n_assets))
        for bitmask, precision in enumerate(precisions):
            quoted = [bit for bit in range(n_assets) if bitmask >> bit & 1]
            precision[np.ix_(quoted, quoted)] = np.linalg.inv(
                correlations[np.ix_(quoted, quoted)]
            )
        return precisions.reshape(2**n_assets, -1).tolist()


def deviations(polls: DataFrame) -> DataFrame:
    """Return distinct non-empty polls with each asset's log deviation from its market level or peg."""
    quotes_df = (
        quotes.decode(polls).drop("outcome").dropna(how="all", subset=ASSETS).distinct()
    )
    with_hour_df = checkpointed(
        quotes_df.withColumn("hour", floor_to_minutes("ts", 60))
    )

    def compute_deviation(asset: str) -> Column:
        deviation = ln(asset) - (
            col(f"{asset}_level") if asset in quotes.TOKENS else 0.0
        )
        clipped = least(greatest(deviation, lit(-_MAX_DEVIATION)), lit(_MAX_DEVIATION))
        return when(col(asset).isNotNull(), clipped).alias(asset)

    with_levels_df = lookup_join(
        with_hour_df, _compute_market_levels(with_hour_df), ["hour"], "left"
    )
    return with_levels_df.select(
        "series_id", "seq", "ts", "hour", *map(compute_deviation, ASSETS)
    )


def _compute_market_levels(polls: DataFrame) -> DataFrame:
    """Return each token's hourly median vote, where a vote is one feed's hourly median log price.

    Hours with too few feeds also use the votes of other feeds from the nearest hours.
    """
    medians = {
        token: {"vote": percentile_approx(ln(token), 0.5)} for token in quotes.TOKENS
    }
    votes = polls.groupBy("series_id", "hour").agg(explode_cases("asset", medians))
    votes = checkpointed(votes.where("vote IS NOT NULL"))
    keys = ["asset", "hour"]
    sparse_hours = checkpointed(
        votes.groupBy(*keys).count().where(col("count") < _MIN_FEEDS)
    )
    hour_offsets = explode(
        sequence(lit(-_FALLBACK_WINDOW_HOURS), lit(_FALLBACK_WINDOW_HOURS))
    ).alias("shift")
    nearby_hours = sparse_hours.select(
        "asset", col("hour").alias("thin_hour"), hour_offsets
    )
    nearby_hours = nearby_hours.withColumn(
        "hour", col("thin_hour") + minutes_interval(60 * col("shift"))
    )
    fallback_votes = (
        votes.join(nearby_hours, keys)
        .groupBy("asset", col("thin_hour").alias("hour"), "series_id")
        .agg(
            F.min(
                make_struct(distance=F.abs("shift"), shift="shift", vote="vote")
            ).alias("nearest")
        )
        .withColumn(
            "place", rank().over(Window.partitionBy(*keys).orderBy("nearest.distance"))
        )
        .where(col("place") <= _MIN_FEEDS)
        .select(*keys, "nearest.vote")
    )
    all_votes = (
        votes.join(sparse_hours, keys, "anti")
        .select(*keys, "vote")
        .union(fallback_votes)
    )
    by_token = all_votes.groupBy("hour").pivot("asset", list(quotes.TOKENS))
    levels = by_token.agg(percentile_approx("vote", 0.5))
    return levels.withColumnsRenamed(
        {token: f"{token}_level" for token in quotes.TOKENS}
    )


def fit(df: DataFrame) -> AnomalyModel:
    """Fit the model to `deviations` output in two passes: robust scales, then trimmed moments."""

    def aggregate_feed_hours(
        polls: DataFrame, hourly_aggs: list[Column], combine: Callable
    ) -> Row:
        aggs = {f"measure_{i}": agg for i, agg in enumerate(hourly_aggs)}
        hourly_df = polls.groupBy("series_id", "hour").agg(
            *(aggs[name].alias(name) for name in aggs)
        )
        return hourly_df.agg(*map(combine, aggs)).first()

    def abs_p75(column: ColumnOrName) -> Column:
        return percentile_approx(F.abs(column), 0.75)

    spreads = aggregate_feed_hours(df, [abs_p75(asset) for asset in ASSETS], abs_p75)
    limits = (
        _OUTLIER_THRESHOLD * max((spread or 0.0) / _ABS_NORMAL_P75, _MIN_SCALE)
        for spread in spreads
    )
    inliers_df = df
    for asset, limit in zip(ASSETS, limits):
        inliers_df = inliers_df.where(col(asset).isNull() | (F.abs(asset) <= limit))
    pairs = list(combinations_with_replacement(range(len(ASSETS)), 2))
    products = [avg(col(ASSETS[i]) * col(ASSETS[j])) for i, j in pairs]
    moments = aggregate_feed_hours(inliers_df, products, avg)
    covariance = np.zeros((len(ASSETS), len(ASSETS)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0.0

    # Floor the eigenvalues at the minimum variance, which also makes the matrix invertible.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    covariance = eigenvectors * np.maximum(eigenvalues, _MIN_SCALE**2) @ eigenvectors.T
    scales = np.sqrt(covariance.diagonal())
    floored_scales = np.maximum(
        scales, [_PLAUSIBLE_DEVIATIONS[asset] / ANOMALY_THRESHOLD for asset in ASSETS]
    )
    return AnomalyModel(
        floored_scales.tolist(), (covariance / np.outer(scales, scales)).tolist()
    )
