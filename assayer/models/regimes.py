"""Cluster feed hours into regimes by volatility and trend strength using k-means.

Centroids are initialized from the best of several k-means runs on a fixed-size histogram of all
hours. Unlike a random sample, the histogram does not depend on how the rows are partitioned. The
centroids are then refined on the full hourly data.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    ln,
    rint,
    stddev_pop,
)

from assayer.functions.clock import floor_to_minutes
from assayer.functions.columns import first_by_time, last_by_time, make_struct
from assayer.operators.ticks import with_lagged_price

_log = logging.getLogger(__name__)

FEATURES = ("log_volatility", "trend")

_N_BINS = 128
_N_INITS = 12
_MAX_ITERATIONS = 30
# Centroids have converged once they move by less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.002
# Round to this many decimals, since the last digits of distributed sums vary between runs.
_CENTROID_PLACES = 9


@dataclass(frozen=True)
class RegimeModel:
    """Scaling parameters for `FEATURES`, and scaled centroids in ascending order of volatility."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        """Return the standardized feature columns."""
        scaling = zip(FEATURES, self.means, self.deviations)
        return [(col(name) - mean) / stddev for name, mean, stddev in scaling]

    def regime(self) -> Column:
        """Return the 1-based index of the nearest centroid."""
        point = self.scaled()
        candidates = (
            make_struct(
                distance=sum((x - c) ** 2 for x, c in zip(point, centroid)),
                regime=lit(regime_id),
            )
            for regime_id, centroid in enumerate(self.centres, start=1)
        )
        return array_min(array(*candidates)).regime


def compute_hourly_features(ticks: DataFrame, min_returns: int = 14) -> DataFrame:
    """Compute the log mean absolute return and net-to-total move ratio per series and clock hour."""
    hour = floor_to_minutes("ts", 60)
    net_return = ln(last_by_time("price") / first_by_time("earlier"))
    return (
        with_lagged_price(ticks, 1)
        .rows.where(col("since") >= hour)
        .groupBy("series_id", hour.alias("hour_start"))
        .agg(
            count("*").alias("returns"),
            F.sum(F.abs(ln(col("price") / col("earlier")))).alias("moved"),
            F.abs(net_return).alias("net"),
        )
        .where((col("returns") >= min_returns) & (col("moved") > 0))
        .select(
            "series_id",
            "hour_start",
            ln(col("moved") / col("returns")).alias("log_volatility"),
            (col("net") / col("moved")).alias("trend"),
        )
    )


def fit(hourly_df: DataFrame, n_regimes: int = 4) -> RegimeModel:
    """Fit the feature scaling and centroids to `compute_hourly_features` output."""
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    stats = hourly_df.agg(
        *(agg_func(name) for agg_func in agg_funcs for name in FEATURES)
    ).first()
    means, stddevs, mins, maxs = np.array([value or 0.0 for value in stats]).reshape(
        4, -1
    )
    stddevs[mins == maxs] = 1.0
    bin_widths = np.where(mins == maxs, 1.0, maxs - mins) / _N_BINS

    bins = (
        rint((col(name) - low) / width)
        for name, low, width in zip(FEATURES, mins, bin_widths)
    )
    histogram = np.array(
        sorted(hourly_df.groupBy(*bins).count().collect()) or [(0, 0, 1)], dtype=float
    )
    points = (mins + histogram[:, :-1] * bin_widths - means) / stddevs
    centroids = _fit_weighted_kmeans(
        points, histogram[:, -1], min(n_regimes, len(points))
    )

    for _ in range(_MAX_ITERATIONS):
        model = RegimeModel(means.tolist(), stddevs.tolist(), centroids.tolist())
        regime_means = hourly_df.groupBy(model.regime()).agg(*map(avg, model.scaled()))
        for regime, *mean in regime_means.collect():
            centroids[regime - 1] = np.round(mean, _CENTROID_PLACES)
        if np.abs(centroids - model.centres).max() < _CONVERGENCE_TOLERANCE:
            break
    else:
        _log.warning(
            "the centres of the regimes still moved after %d passes", _MAX_ITERATIONS
        )
    # Order regimes by the mean volatility of the hours this model assigns, not by its centroids.
    return replace(model, centres=[model.centres[i] for i in centroids[:, 0].argsort()])


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Fit weighted k-means from several seeded k-means++ starts (Arthur and Vassilvitskii, 2007)."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans(rng: np.random.Generator) -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(n_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            memberships = (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(n_clusters)[:, None]
            ) * weights
            cluster_weights = memberships.sum(axis=1, keepdims=True)
            np.divide(
                memberships @ points,
                cluster_weights,
                out=centroids,
                where=cluster_weights > 0,
            )
        return centroids

    runs = (run_kmeans(np.random.default_rng(seed)) for seed in range(_N_INITS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
