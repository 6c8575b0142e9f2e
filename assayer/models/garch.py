"""Fit a variance-targeted GARCH(1,1) model (Bollerslev, 1986) to every series.

The conditional variance is v + alpha * s, where v is the mean squared return and s is the sum of
past surprises (squared return minus v), exponentially decayed by beta. One such sum per beta is
enough to evaluate the loss for every alpha, and a long series' loss is additive over its segments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, ln, max_by, struct

from assayer.operators.ticks import with_lagged_price
from assayer.timelines.blocks import SegmentBlock
from assayer.timelines.cuts import SEGMENT_COLUMN
from assayer.timelines.decay import DecayingSums

# Parameter grid: steps of 0.1, with finer steps in the ranges typical of market data.
ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
BETAS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.94, 0.97)
MAX_PERSISTENCE = 0.999

_SURPRISE_SUMS = DecayingSums(
    {f"beta{i}": ("surprise", beta) for i, beta in enumerate(BETAS)}
)


def fit_garch(ticks: DataFrame, min_samples: int = 100) -> DataFrame:
    """Return each series' best-fitting alpha and beta, their loss and the next variance forecast."""
    squared_return = ln(col("price") / col("earlier")) ** 2
    returns = (
        with_lagged_price(ticks, 1).select(squared_return.alias("square")).pinned()
    )
    surprises = (
        returns.overall(samples=count("*"), base_variance=avg("square"))
        .where((col("samples") >= min_samples) & (col("base_variance") > 0))
        .with_columns(surprise=expr("square - base_variance"))
    )
    series_cols = ("series_id", "samples", "base_variance")
    grid_results = _SURPRISE_SUMS.prepare(surprises).map_segments(
        _evaluate_parameter_grid,
        series_cols,
        "alpha double, beta double, loss double, next_variance double",
    )
    if not returns.is_cut:
        return grid_results
    series_losses = grid_results.groupBy(*series_cols, "alpha", "beta").agg(
        F.sum("loss").alias("loss"),
        max_by("next_variance", SEGMENT_COLUMN).alias("next_variance"),
    )
    best_fits = series_losses.groupBy(*series_cols).agg(
        F.min(struct("loss", "beta", "alpha", "next_variance")).alias("best")
    )
    return best_fits.select(
        *series_cols, "best.alpha", "best.beta", "best.loss", "best.next_variance"
    )


def _evaluate_parameter_grid(block: SegmentBlock) -> pa.Table:
    """Return each segment's partial loss per (alpha, beta), or just the best for an unsplit series."""
    base_variance = block["base_variance"]
    squared_return = block["square"]
    n_samples = block["samples"][block.starts]
    last_rows = block.ends - 1
    params, losses, forecasts = [], [], []
    for name, (_, beta) in _SURPRISE_SUMS.sums.items():
        surprise_sum = _SURPRISE_SUMS.evaluate(block, name)
        lagged_sum = block.previous(surprise_sum, _SURPRISE_SUMS.inherited(block, name))
        for alpha in ALPHAS:
            if alpha + beta <= MAX_PERSISTENCE and (alpha or not beta):
                variance = base_variance + alpha * lagged_sum
                params.append((alpha, beta))
                losses.append(
                    np.add.reduceat(
                        np.log(variance) + squared_return / variance, block.starts
                    )
                )
                forecasts.append(
                    base_variance[last_rows] + alpha * surprise_sum[last_rows]
                )
    loss = np.array(losses) / n_samples
    output_mask = np.tile(n_samples > block.ends - block.starts, (len(params), 1))
    output_mask[loss.argmin(axis=0), np.arange(len(last_rows))] = True
    param_indices, segment_indices = np.nonzero(output_mask)
    alphas, betas = np.array(params)[param_indices].T
    return block.extended(
        last_rows[segment_indices],
        alpha=alphas,
        beta=betas,
        loss=loss[output_mask],
        next_variance=np.array(forecasts)[output_mask],
    )
